-- Two most used services per subscriber by record count.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)), cnt AS (SELECT SubscriberId, ServiceName, COUNT(*) AS n FROM dv GROUP BY ALL),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SubscriberId ORDER BY n DESC, ServiceName ASC NULLS LAST) AS r FROM cnt),
top AS (SELECT SubscriberId, CASE WHEN COUNT(*) FILTER (WHERE r = 1) = 0 THEN '' ELSE MAX(ServiceName) FILTER (WHERE r = 1) END AS MostUsedServiceName_1, CASE WHEN COUNT(*) FILTER (WHERE r = 2) = 0 THEN '' ELSE MAX(ServiceName) FILTER (WHERE r = 2) END AS MostUsedServiceName_2 FROM rk GROUP BY SubscriberId)
SELECT * FROM top
