-- Usage records, subscribers and bytes at the location of the subscriber's latest ping.
WITH v AS (SELECT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
r AS (SELECT SubscriberId AS s, CASE WHEN (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) IS NOT NULL THEN CAST(substr(StartTime, 1, 19) AS TIMESTAMP) END AS t,
             (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) AS b, row_number() OVER () AS n
      FROM (SELECT DISTINCT * FROM v)),
p AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL),
placed AS (SELECT r.n, any_value(r.s) AS s, any_value(r.b) AS b, max({'t': p.start_date_time, 'id': p.id, 'l': p.location_id}) FILTER (p.id IS NOT NULL) AS last
           FROM r LEFT JOIN p ON p.sub_id = r.s AND p.start_date_time <= r.t GROUP BY r.n)
SELECT last.l AS location_id, COUNT(*) AS records, COUNT(DISTINCT s) AS subscribers, TRY_CAST(SUM(b) AS BIGINT) AS total_bytes
FROM placed GROUP BY last.l
