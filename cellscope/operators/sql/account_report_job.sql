-- The summary in the account report layout.
WITH s AS (
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)), f AS (SELECT SubscriberId, ServiceName, IMEI, TotalBytes, (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) AS b,
                 (CASE WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(StartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(StartTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS s, (CASE WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(EndTime, '%Y-%m-%d %H:%M:%S %z') WHEN regexp_full_match(EndTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(EndTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) AS e FROM dv), dev AS (SELECT SubscriberId, IMEI FROM (SELECT SubscriberId, IMEI, ROW_NUMBER() OVER (PARTITION BY SubscriberId ORDER BY (s IS NULL), s, IMEI) AS r FROM f WHERE IMEI IS NOT NULL) WHERE r = 1), cnt AS (SELECT SubscriberId, ServiceName, COUNT(*) AS n FROM dv GROUP BY ALL),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SubscriberId ORDER BY n DESC, ServiceName ASC NULLS LAST) AS r FROM cnt),
top AS (SELECT SubscriberId, CASE WHEN COUNT(*) FILTER (WHERE r = 1) = 0 THEN '' ELSE MAX(ServiceName) FILTER (WHERE r = 1) END AS MostUsedServiceName_1, CASE WHEN COUNT(*) FILTER (WHERE r = 2) = 0 THEN '' ELSE MAX(ServiceName) FILTER (WHERE r = 2) END AS MostUsedServiceName_2 FROM rk GROUP BY SubscriberId),
tot AS (SELECT SubscriberId, SUM(b)::BIGINT AS Total_Bytes, COUNT(TotalBytes)::BIGINT AS Total_Count,
               (epoch(MAX(e)) - epoch(MIN(s))) / 60.0 AS Total_Time_In_Mins FROM f GROUP BY SubscriberId)
SELECT tot.SubscriberId, Total_Bytes, Total_Count, current_date AS Insertion_Date, dev.IMEI, Total_Time_In_Mins,
       MostUsedServiceName_1, MostUsedServiceName_2, 'Mobile' AS Event_Type, 'N/A' AS MAC_Address, 'N/A' AS Access_Point
FROM tot JOIN top USING (SubscriberId) LEFT JOIN dev USING (SubscriberId)
)
SELECT SubscriberId AS Account_Number, MostUsedServiceName_1, MostUsedServiceName_2, Event_Type, IMEI, MAC_Address, Access_Point,
       Total_Bytes, Total_Count, Total_Time_In_Mins AS Total_Time, Insertion_Date FROM s
