-- Bytes per location and hour of day, each record's spread evenly over the time it ran.
WITH v AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
t AS (SELECT SubscriberId AS s,
  CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?') THEN TRY_CAST(substr(StartTime, 1, 19) AS TIMESTAMP) END AS a,
  CASE WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?') THEN TRY_CAST(substr(EndTime, 1, 19) AS TIMESTAMP) END AS b,
  CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS bytes FROM v),
r AS (SELECT s, epoch_us(a) AS a, CASE WHEN b > a THEN epoch_us(b) ELSE epoch_us(a) + 1 END AS b, bytes FROM t WHERE bytes IS NOT NULL),
k AS (SELECT DISTINCT id, sub_id, epoch_us(start_date_time) AS moment, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL),
p AS (SELECT sub_id, location_id, moment AS since, COALESCE(LEAD(moment) OVER (PARTITION BY sub_id ORDER BY moment, id), 9000000000000000000) AS until FROM k
  UNION ALL SELECT x.s, NULL, -9000000000000000000, COALESCE((SELECT MIN(moment) FROM k WHERE k.sub_id = x.s), 9000000000000000000) FROM (SELECT DISTINCT s FROM r) x),
h AS (SELECT r.*, u.h FROM r, LATERAL (SELECT unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h) u WHERE a IS NOT NULL),
o AS (SELECT location_id, (h % 24)::INT AS hour_of_day, bytes, b - a AS n, LEAST(b, until, (h + 1) * 3600000000) - GREATEST(a, since, h * 3600000000) AS shared
  FROM h JOIN p ON p.sub_id = h.s AND p.since < b AND p.until > a)
SELECT location_id, hour_of_day, SUM(bytes * (shared / n)) AS total_bytes FROM o WHERE shared > 0 GROUP BY ALL
UNION ALL SELECT NULL, NULL, SUM(bytes)::DOUBLE FROM r WHERE a IS NULL HAVING COUNT(*) > 0
