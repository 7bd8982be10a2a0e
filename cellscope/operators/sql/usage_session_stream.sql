-- Usage sessions: a record opens a new one if it starts over 30 minutes after the latest end so far.
WITH v AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
t AS (SELECT SubscriberId AS s,
  CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?') THEN TRY_CAST(substr(StartTime, 1, 19) AS TIMESTAMP) END AS a,
  CASE WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?') THEN TRY_CAST(substr(EndTime, 1, 19) AS TIMESTAMP) END AS b,
  CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS bytes FROM v),
r AS (SELECT s, a, greatest(a, COALESCE(b, a)) AS e, bytes FROM t WHERE a IS NOT NULL),
o AS (SELECT *, CASE WHEN a > max(e) OVER (PARTITION BY s ORDER BY a, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM r),
g AS (SELECT *, sum(new) OVER (PARTITION BY s ORDER BY a, e ROWS UNBOUNDED PRECEDING) AS n FROM o)
SELECT s AS SubscriberId, min(a) AS session_start, max(e) AS session_end, count(*)::BIGINT AS records, TRY_CAST(sum(bytes::HUGEINT) AS BIGINT) AS total_bytes
FROM g GROUP BY s, n
