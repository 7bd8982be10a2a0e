-- Distinct subscribers active on each usage day, and in the 7 and 30 days ending with it.
WITH v AS (SELECT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
d AS (SELECT DISTINCT SubscriberId AS s, CAST(substr(StartTime, 1, 10) AS DATE) AS day FROM v WHERE (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) IS NOT NULL)
SELECT a.day AS usage_date,
       COUNT(DISTINCT CASE WHEN b.day = a.day THEN b.s END) AS active_1d,
       COUNT(DISTINCT CASE WHEN b.day > a.day - 7 THEN b.s END) AS active_7d,
       COUNT(DISTINCT b.s) AS active_30d
FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day <= a.day AND b.day > a.day - 30
GROUP BY a.day
