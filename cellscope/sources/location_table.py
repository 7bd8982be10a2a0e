"""A typed ping table declared over a folder of delivered files.

``declare_ping_table`` creates the table only if it does not exist, so a
rerun reuses the declaration and its data.  Headerless comma-delimited text
and Parquet deliveries are supported.
"""

from pyspark.sql import DataFrame, SparkSession

from cellscope.schemas import PING_DDL

# Options for headerless comma-delimited ping files: empty fields are null, quoted
# empty ones (`""`) are empty strings,
# times are wall-clock yyyy-MM-dd HH:mm:ss with an optional fraction, and
# surrounding spaces are data.
PING_TEXT_OPTIONS = {
    "header": "false",
    "sep": ",",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # NUL never occurs in delivered text, so it can stand for "no value".
    "nullValue": "\u0000",
    "emptyValue": "",
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_ping_table(spark: SparkSession, name: str, location: str, fmt: str = "csv") -> DataFrame:
    """Declare ``name`` (id, sub_id, start_date_time, cell_id, location_id) over
    ``location`` if absent, and return a scan of it."""
    if fmt == "csv":
        opts = ", ".join(f"{k} {_quote(v)}" for k, v in PING_TEXT_OPTIONS.items())
        using = f"USING csv OPTIONS ({opts})"
    elif fmt == "parquet":
        using = "USING parquet"
    else:
        raise ValueError(f"unsupported ping table format {fmt!r}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({PING_DDL}) {using} LOCATION {_quote(location)}")
    # Files may have landed since the session last looked at the table.
    spark.catalog.refreshTable(name)
    return spark.table(name)
