"""Column layouts shared by the sources, operators and jobs."""

from pyspark.sql import types as T

# The 36 fields of a DPI usage record, in the order of the feed's CSV header.
USAGE_COLUMNS = [
    "RecordType", "RecordStatus", "RecordNumber", "StartTime", "EndTime",
    "PTSHostname", "AcctSessionId", "SubscriberId", "IMSI", "SubscriberIPAddress",
    "NetworkType", "APN", "RATType", "SGSNMCCMNC", "SGSNIP", "Cell", "IMEI",
    "AccessDevice", "Tethered", "ServiceName", "ApplicationType",
    "TransmittedBytes", "ReceivedBytes", "TotalBytes", "SubLatency", "IntLatency",
    "Attribute1", "Attribute2", "Attribute3", "Attribute4", "Attribute5",
    "Attribute6", "Attribute7", "Attribute8", "Attribute9", "Attribute10",
]

USAGE_HEADER = ",".join(USAGE_COLUMNS)

USAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in USAGE_COLUMNS])

# A location ping: row id assigned on arrival, subscriber, wall-clock time, cell, location.
PING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("sub_id", T.StringType(), True),
    T.StructField("start_date_time", T.TimestampNTZType(), True),
    T.StructField("cell_id", T.IntegerType(), True),
    T.StructField("location_id", T.StringType(), True),
])

PING_DDL = "id BIGINT, sub_id STRING, start_date_time TIMESTAMP_NTZ, cell_id INT, location_id STRING"

# Columns of the per-subscriber usage summary, in output order.
SUMMARY_COLUMNS = [
    "SubscriberId", "Total_Bytes", "Total_Count", "Insertion_Date", "IMEI",
    "Total_Time_In_Mins", "MostUsedServiceName_1", "MostUsedServiceName_2",
    "Event_Type", "MAC_Address", "Access_Point",
]

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])
