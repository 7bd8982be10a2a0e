-- Each subscriber's two services with the most readable bytes.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)), f AS (SELECT SubscriberId, ServiceName, IMEI, TotalBytes, (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) AS b,
                 (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS s, (CASE WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(EndTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(EndTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS e FROM dv),
sb AS (SELECT SubscriberId, ServiceName, SUM(b) AS bytes FROM f GROUP BY ALL),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SubscriberId ORDER BY bytes DESC, ServiceName ASC NULLS LAST) AS r FROM sb WHERE bytes IS NOT NULL),
subs AS (SELECT DISTINCT SubscriberId FROM f)
SELECT subs.SubscriberId,
       CASE WHEN r1.r IS NULL THEN '' ELSE r1.ServiceName END AS Top_Bytes_Service_1, r1.bytes::BIGINT AS Top_Bytes_1,
       CASE WHEN r2.r IS NULL THEN '' ELSE r2.ServiceName END AS Top_Bytes_Service_2, r2.bytes::BIGINT AS Top_Bytes_2
FROM subs LEFT JOIN rk r1 ON r1.SubscriberId = subs.SubscriberId AND r1.r = 1
          LEFT JOIN rk r2 ON r2.SubscriberId = subs.SubscriberId AND r2.r = 2
