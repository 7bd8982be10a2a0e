-- Usage sessions per subscriber and service: one starting over 30 minutes after all earlier records ended is new.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
r AS (SELECT SubscriberId, ServiceName, s_ts, COALESCE(e_ts, s_ts) AS e_ts, bytes
      FROM (SELECT SubscriberId, ServiceName, (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS s_ts, (CASE WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(EndTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(EndTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS e_ts,
                   (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) AS bytes FROM dv)
      WHERE s_ts IS NOT NULL),
q AS (SELECT *, epoch(s_ts)::BIGINT AS s, epoch(e_ts)::BIGINT AS e FROM r),
w AS (SELECT *, MAX(e) OVER (PARTITION BY SubscriberId, ServiceName ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM q),
x AS (SELECT *, SUM(CASE WHEN pe IS NOT NULL AND s - pe > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY SubscriberId, ServiceName ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS session FROM w)
SELECT SubscriberId, ServiceName, session::BIGINT AS session, MIN(s_ts) AS first_start, MAX(e_ts) AS last_end,
       COUNT(*)::BIGINT AS records, SUM(bytes)::BIGINT AS total_bytes, (MAX(e) - MIN(s)) / 60.0 AS minutes
FROM x GROUP BY ALL
