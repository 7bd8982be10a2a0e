-- Once every row has landed: the rows of the batch job (duplicate_usage_records).
SELECT RecordType, RecordStatus, RecordNumber, StartTime, EndTime, PTSHostname, AcctSessionId, SubscriberId, IMSI, SubscriberIPAddress, NetworkType, APN, RATType, SGSNMCCMNC, SGSNIP, Cell, IMEI, AccessDevice, Tethered, ServiceName, ApplicationType, TransmittedBytes, ReceivedBytes, TotalBytes, SubLatency, IntLatency, Attribute1, Attribute2, Attribute3, Attribute4, Attribute5, Attribute6, Attribute7, Attribute8, Attribute9, Attribute10 FROM usage_records WHERE COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false) GROUP BY ALL HAVING COUNT(*) > 1
