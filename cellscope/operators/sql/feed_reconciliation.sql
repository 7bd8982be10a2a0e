-- Record counts through validation and deduplication, in one row.
WITH c AS (SELECT SubscriberId, COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false) AS v, COUNT(*) AS n FROM usage_records GROUP BY RecordType, RecordStatus, RecordNumber, StartTime, EndTime, PTSHostname, AcctSessionId, SubscriberId, IMSI, SubscriberIPAddress, NetworkType, APN, RATType, SGSNMCCMNC, SGSNIP, Cell, IMEI, AccessDevice, Tethered, ServiceName, ApplicationType, TransmittedBytes, ReceivedBytes, TotalBytes, SubLatency, IntLatency, Attribute1, Attribute2, Attribute3, Attribute4, Attribute5, Attribute6, Attribute7, Attribute8, Attribute9, Attribute10)
SELECT COALESCE(SUM(n), 0)::BIGINT AS records,
       COALESCE(SUM(n) FILTER (WHERE v), 0)::BIGINT AS valid_records,
       COALESCE(SUM(n) FILTER (WHERE NOT v), 0)::BIGINT AS rejected_records,
       COUNT(*) FILTER (WHERE v)::BIGINT AS distinct_valid_records,
       COUNT(*) FILTER (WHERE v AND n > 1)::BIGINT AS repeated_valid_records,
       COUNT(DISTINCT SubscriberId) FILTER (WHERE v)::BIGINT AS subscribers
FROM c
