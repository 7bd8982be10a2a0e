-- Ids valid under the any-size rule but not the 32-bit rule, with row counts.
SELECT SubscriberId, COUNT(*)::BIGINT AS records FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false) AND NOT COALESCE(regexp_full_match(SubscriberId, '[+-]?[0-9]+') AND TRY_CAST(SubscriberId AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) GROUP BY SubscriberId
