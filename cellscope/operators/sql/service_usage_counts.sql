-- Distinct valid records per subscriber and service.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false))
SELECT SubscriberId, ServiceName, COUNT(*)::BIGINT AS n FROM dv GROUP BY ALL
