-- Once every row has landed: the rows of the batch job (rejected_subscriber_records).
SELECT * FROM usage_records WHERE NOT COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)
