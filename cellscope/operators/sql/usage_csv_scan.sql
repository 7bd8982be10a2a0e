-- The usage table as read back from CSV: empty strings become null.
SELECT NULLIF(RecordType, '') AS RecordType, NULLIF(RecordStatus, '') AS RecordStatus, NULLIF(RecordNumber, '') AS RecordNumber, NULLIF(StartTime, '') AS StartTime, NULLIF(EndTime, '') AS EndTime, NULLIF(PTSHostname, '') AS PTSHostname, NULLIF(AcctSessionId, '') AS AcctSessionId, NULLIF(SubscriberId, '') AS SubscriberId, NULLIF(IMSI, '') AS IMSI, NULLIF(SubscriberIPAddress, '') AS SubscriberIPAddress, NULLIF(NetworkType, '') AS NetworkType, NULLIF(APN, '') AS APN, NULLIF(RATType, '') AS RATType, NULLIF(SGSNMCCMNC, '') AS SGSNMCCMNC, NULLIF(SGSNIP, '') AS SGSNIP, NULLIF(Cell, '') AS Cell, NULLIF(IMEI, '') AS IMEI, NULLIF(AccessDevice, '') AS AccessDevice, NULLIF(Tethered, '') AS Tethered, NULLIF(ServiceName, '') AS ServiceName, NULLIF(ApplicationType, '') AS ApplicationType, NULLIF(TransmittedBytes, '') AS TransmittedBytes, NULLIF(ReceivedBytes, '') AS ReceivedBytes, NULLIF(TotalBytes, '') AS TotalBytes, NULLIF(SubLatency, '') AS SubLatency, NULLIF(IntLatency, '') AS IntLatency, NULLIF(Attribute1, '') AS Attribute1, NULLIF(Attribute2, '') AS Attribute2, NULLIF(Attribute3, '') AS Attribute3, NULLIF(Attribute4, '') AS Attribute4, NULLIF(Attribute5, '') AS Attribute5, NULLIF(Attribute6, '') AS Attribute6, NULLIF(Attribute7, '') AS Attribute7, NULLIF(Attribute8, '') AS Attribute8, NULLIF(Attribute9, '') AS Attribute9, NULLIF(Attribute10, '') AS Attribute10 FROM usage_records
