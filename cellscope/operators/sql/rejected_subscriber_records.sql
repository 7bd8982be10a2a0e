-- Records whose subscriber id is missing or not an integer, every copy kept.
SELECT * FROM usage_records WHERE NOT COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)
