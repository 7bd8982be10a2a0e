-- Records whose subscriber id is an unpadded integer within 32 bits.
SELECT * FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[+-]?[0-9]+') AND TRY_CAST(SubscriberId AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
