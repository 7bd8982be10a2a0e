"""Ping-log jobs: parse, quarantine, sort and total the gaps between pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.times import epoch_seconds
from cellscope.operators.mobility import DEFAULT_TARGET_ROWS, adaptive_buckets, gap_totals, segmented_neighbours
from cellscope.session import new_run_dir
from cellscope.sinks.writers import write_lines, write_parquet
from cellscope.sources import ping_log
from cellscope.sources.raw_lines import read_raw_lines
from cellscope.sources.tables import read_table

LOG = "ping_log_lines"
LOG_ORDER = ["sub_id", "start_date_time", "cell_id", "location_id"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOG)


def sorted_pings(pings: DataFrame) -> DataFrame:
    """Pings ordered by subscriber, time, cell and location, ascending, nulls first."""
    return pings.select(*LOG_ORDER).orderBy(*[F.asc_nulls_first(c) for c in LOG_ORDER])


def log_gaps(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each ping with a subscriber, with whole seconds since that subscriber's
    previous ping in (time, cell, location) order; a repeated line has a zero gap.
    Uses the bucketed neighbour scan, so a busy subscriber is spread over tasks."""
    base = (
        pings.where(F.col("sub_id").isNotNull())
        .select("sub_id", "start_date_time", "cell_id", "location_id", epoch_seconds("start_date_time").alias("sec"))
    )
    base = adaptive_buckets(base, "sub_id", "sec", target_rows)
    seq = segmented_neighbours(base, "sub_id", "_b", ["start_date_time", "cell_id", "location_id"], ["sec"])
    return seq.select(
        "sub_id", "location_id",
        F.when(F.col("has_prev"), F.col("sec") - F.col("prev_sec")).alias("gap_seconds"),
    )


def ingest_ping_log(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the log once: rejected lines go to ``out_dir``/rejected, good ones to
    ``out_dir``/pings, from which the returned pings are read."""
    write_parquet(ping_log.ping_log_rejects(lines), f"{out_dir}/rejected")
    write_parquet(ping_log.parse_ping_log(lines), f"{out_dir}/pings")
    return lines.sparkSession.read.parquet(f"{out_dir}/pings")


def run_ping_gap_totals(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the log, quarantine rejected lines, write the sorted log and return
    gap minutes per subscriber and location of the later ping."""
    pings = ingest_ping_log(lines, out_dir)
    write_sorted_log(pings, f"{out_dir}/sorted")
    return gap_totals(log_gaps(pings))


def write_sorted_log(pings: DataFrame, path: str) -> None:
    """The sorted log in the log's own layout, in order across part files."""
    fields = [F.col("sub_id"), F.date_format("start_date_time", "yyyy MM dd HH mm ss"), F.col("cell_id").cast("string"),
              F.col("location_id")]
    line = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    write_lines(sorted_pings(pings).select(line.alias("value")), path)


def ping_log_file_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """``run_ping_gap_totals`` over the log files delivered at ``path``."""
    return run_ping_gap_totals(read_raw_lines(spark, path, f"{out_dir}/lines"), out_dir)


# ------------------------------------------------------------------ named queries


def ping_log_scan(spark, base_dir):
    """Good ping-log lines as typed pings; rejected lines are quarantined."""
    lines = _log(spark, base_dir)
    write_parquet(ping_log.ping_log_rejects(lines), f"{new_run_dir(spark, 'ping_log_scan')}/rejected")
    return ping_log.parse_ping_log(lines)


def ping_log_rejected_lines(spark, base_dir):
    return ping_log.ping_log_rejects(_log(spark, base_dir))


def sorted_ping_log_job(spark, base_dir):
    lines = _log(spark, base_dir)
    out = new_run_dir(spark, "sorted_ping_log")
    pings = ingest_ping_log(lines, out)
    write_sorted_log(pings, f"{out}/sorted")
    return sorted_pings(pings)


def ping_gap_totals_job(spark, base_dir):
    return run_ping_gap_totals(_log(spark, base_dir), new_run_dir(spark, "ping_gap_totals"))
