-- Distinct valid records whose total bytes differ from transmitted plus received.
WITH dv AS (SELECT DISTINCT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false))
SELECT * FROM dv
WHERE (CASE WHEN regexp_full_match(TransmittedBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TransmittedBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(ReceivedBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(ReceivedBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(TotalBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TotalBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END)::HUGEINT <> (CASE WHEN regexp_full_match(TransmittedBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(TransmittedBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END)::HUGEINT + (CASE WHEN regexp_full_match(ReceivedBytes, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN TRY_CAST(trim(ReceivedBytes, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END)::HUGEINT
