-- Records failing the 32-bit subscriber id rule, every copy kept.
SELECT * FROM usage_records WHERE NOT COALESCE(regexp_full_match(SubscriberId, '[+-]?[0-9]+') AND TRY_CAST(SubscriberId AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
