-- Subscribers linked by common handsets, directly or through others.
WITH RECURSIVE v AS (SELECT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
d AS (SELECT DISTINCT SubscriberId AS s, IMEI AS i FROM v WHERE regexp_matches(IMEI, '[^ \t\n\v\f\r]')),
l AS (SELECT DISTINCT a.s AS a, b.s AS b FROM d a JOIN d b ON a.i = b.i),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS s, min(b) AS group_id FROM r GROUP BY a HAVING COUNT(*) > 1),
n AS (SELECT group_id, COUNT(DISTINCT s) AS subscribers, COUNT(DISTINCT i) AS handsets FROM g JOIN d USING (s) GROUP BY group_id)
SELECT s AS SubscriberId, group_id, subscribers, handsets FROM g JOIN n USING (group_id)
