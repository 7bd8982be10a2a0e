-- Subscribers with two or more distinct IMEIs.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)), f AS (SELECT SubscriberId, ServiceName, IMEI, TotalBytes, (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) AS b,
                 (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS s, (CASE WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(EndTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(EndTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS e FROM dv), dev AS (SELECT SubscriberId, IMEI FROM (SELECT SubscriberId, IMEI, ROW_NUMBER() OVER (PARTITION BY SubscriberId ORDER BY (s IS NULL), s, IMEI) AS r FROM f WHERE IMEI IS NOT NULL) WHERE r = 1)
SELECT c.SubscriberId, c.imei_count, dev.IMEI AS first_imei
FROM (SELECT SubscriberId, COUNT(DISTINCT IMEI)::BIGINT AS imei_count FROM f GROUP BY SubscriberId HAVING COUNT(DISTINCT IMEI) >= 2) c
LEFT JOIN dev USING (SubscriberId)
