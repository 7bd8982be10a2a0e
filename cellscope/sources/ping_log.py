"""Positional ping logs: ``sub_id,yyyy MM dd HH mm ss,cell_id,location_id``.

A line is good when it has exactly four comma-separated fields, the second a
real wall-clock time written with single spaces and the third empty or a
32-bit integer.  Empty fields are null; other text is kept exactly.  Blank
lines are skipped; all other lines are rejected and kept for inspection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.lines import is_blank, strip_one_cr

LOG_TIME = r"\A([0-9]{4}) ([0-9]{2}) ([0-9]{2}) ([0-9]{2}) ([0-5][0-9]) ([0-5][0-9])\z"
INT32_TEXT = r"\A[+-]?[0-9]+\z"


def log_time(c: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of ``yyyy MM dd HH mm ss`` text; null unless it
    names a real date and time."""
    part = [F.regexp_extract(c, LOG_TIME, i).try_cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(LOG_TIME),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(8,6)")),
    )


def classify_ping_log(lines: DataFrame) -> DataFrame:
    v = strip_one_cr(F.col("value"))
    parts = F.split(v, ",", -1)
    staged = lines.select("file_name", "line_no", "value", v.alias("_v"), parts.alias("_p"))
    f = [F.get(F.col("_p"), i) for i in range(4)]
    ts = log_time(f[1])
    cell_ok = (f[2] == "") | (f[2].rlike(INT32_TEXT) & f[2].try_cast("int").isNotNull())
    good = (F.size("_p") == 4) & ts.isNotNull() & F.coalesce(cell_ok, F.lit(False))
    return staged.select(
        "file_name", "line_no", "value",
        F.when(is_blank(F.col("_v")), "blank").when(good, "good").otherwise("reject").alias("_kind"),
        F.nullif(f[0], F.lit("")).alias("sub_id"),
        ts.alias("start_date_time"),
        F.nullif(f[2], F.lit("")).try_cast("int").alias("cell_id"),
        F.nullif(f[3], F.lit("")).alias("location_id"),
    )


def parse_ping_log(lines: DataFrame) -> DataFrame:
    """Good lines as typed pings, repeated lines kept."""
    return classify_ping_log(lines).where(F.col("_kind") == "good").select(
        "file_name", "line_no", "sub_id", "start_date_time", "cell_id", "location_id"
    )


def ping_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither good nor blank, as delivered."""
    return classify_ping_log(lines).where(F.col("_kind") == "reject").select("file_name", "line_no", "value")
