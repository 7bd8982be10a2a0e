-- Records and readable bytes per subscriber and usage day.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false))
SELECT SubscriberId, CASE WHEN (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) IS NOT NULL THEN CAST(substr(StartTime, 1, 10) AS DATE) END AS usage_date,
       COUNT(*)::BIGINT AS records, SUM((CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END))::BIGINT AS total_bytes
FROM dv GROUP BY ALL
