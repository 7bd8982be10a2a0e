-- Roaming records, bytes and byte share per subscriber.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)),
t AS (SELECT SubscriberId, COUNT(*)::BIGINT AS records, COUNT(*) FILTER (WHERE Attribute1 = 'roam=1')::BIGINT AS roaming_records,
             SUM((CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END))::BIGINT AS total_bytes,
             SUM(CASE WHEN Attribute1 = 'roam=1' THEN (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) END)::BIGINT AS roaming_bytes
      FROM dv GROUP BY SubscriberId)
SELECT *, CASE WHEN total_bytes <> 0 THEN COALESCE(roaming_bytes, 0) / total_bytes END AS roaming_share FROM t
