"""Usage-feed jobs: validation, deduplication, the subscriber summary and its reports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.times import usage_date
from cellscope.operators import activity, handsets, quality, usage
from cellscope.schemas import USAGE_COLUMNS, USAGE_SCHEMA
from cellscope.session import new_run_dir
from cellscope.sinks.writers import publish_together, read_published, write_csv, written
from cellscope.sources.tables import read_table
from cellscope.sources.usage_csv import read_usage_csv

USAGE = "usage_records"


def run_usage_summary(
    spark: SparkSession,
    records: DataFrame,
    *,
    summary_path: str,
    rejected_path: str,
    duplicates_path: str,
    rule: str = "any_size",
    load_date=None,
    blank_null_names: bool = False,
) -> DataFrame:
    """Validate, deduplicate and summarise ``records``, writing three outputs:

    * the summary as headerless CSV at ``summary_path``;
    * every rejected record (each copy) as CSV with a header at ``rejected_path``;
    * each repeated valid record, once, as CSV with a header at ``duplicates_path``.

    Paths are keyword-only so they cannot be swapped by position, and every
    write fails rather than overwrite an existing path.  Rejected
    records are filtered straight from the feed.  Valid records are grouped into
    a copy-count table written to the shared folder, from which the other two
    outputs derive.  The largest shuffle runs once, and a lost executor
    recomputes from that table rather than from the feed.  The summary is computed
    once, into a typed table there; the CSV and the returned DataFrame read it.
    """
    for path in (summary_path, rejected_path, duplicates_path):
        if _exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")
    copies_path = f"{new_run_dir(spark, 'usage_summary_work')}/record_copies"
    write_csv(quality.rejected_records(records, rule), rejected_path, header=True)
    quality.record_copies(quality.valid_records(records, rule), rule).write.parquet(copies_path)
    valid = spark.read.parquet(copies_path)
    write_csv(valid.where(F.col("_copies") > 1).select(*USAGE_COLUMNS), duplicates_path, header=True)
    summary = written(
        usage.usage_summary(valid.select(*USAGE_COLUMNS), rule, load_date, blank_null_names, deduplicated=True), "usage_summary"
    )
    write_csv(summary, summary_path, header=False)
    return summary


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def summarise_usage_csv(spark: SparkSession, input_path: str, **kwargs) -> DataFrame:
    """``run_usage_summary`` over usage CSV files with a header line; a quoted
    empty field stays an empty string, so it still counts as a byte field."""
    return run_usage_summary(spark, read_usage_csv(spark, input_path, keep_empty_strings=True), **kwargs)


def run_usage_summary_atomic(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    rule: str = "any_size",
    load_date=None,
    blank_null_names: bool = False,
) -> str:
    """The summary job publishing summary, rejected and duplicate outputs all or
    nothing under ``root``.  A rerun after a failure commits a complete new run;
    leftovers of the failed attempt stay uncommitted and unseen.  Returns the run id."""
    outputs = {
        "summary": usage.usage_summary(records, rule, load_date, blank_null_names),
        "rejected": quality.rejected_records(records, rule),
        "duplicates": quality.duplicate_records(records, rule),
    }
    return publish_together(spark, root, outputs)


def published_summary(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, "summary")


def write_account_report(summary: DataFrame, path: str) -> DataFrame:
    """The account report layout written as CSV with a header line."""
    report = usage.account_report_layout(summary)
    write_csv(report, path, header=True)
    return report


# ------------------------------------------------------------------ named queries


def _usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, USAGE)


def valid_subscriber_records(spark, base_dir):
    return quality.valid_records(_usage(spark, base_dir))


def rejected_subscriber_records(spark, base_dir):
    return quality.rejected_records(_usage(spark, base_dir))


def int32_valid_records(spark, base_dir):
    return quality.valid_records(_usage(spark, base_dir), rule="int32")


def int32_rejected_records(spark, base_dir):
    return quality.rejected_records(_usage(spark, base_dir), rule="int32")


def id_rule_disagreements(spark, base_dir):
    return quality.id_rule_disagreements(_usage(spark, base_dir))


def distinct_usage_records(spark, base_dir):
    return quality.distinct_valid_records(_usage(spark, base_dir))


def duplicate_usage_records(spark, base_dir):
    return quality.duplicate_records(_usage(spark, base_dir))


def feed_reconciliation(spark, base_dir):
    return quality.feed_reconciliation(_usage(spark, base_dir))


def unparsed_time_records(spark, base_dir):
    return quality.unparsed_time_records(_usage(spark, base_dir))


def byte_sum_mismatch_records(spark, base_dir):
    return quality.byte_sum_mismatch_records(_usage(spark, base_dir))


def subscriber_usage_totals(spark, base_dir):
    return usage.subscriber_usage_totals(_usage(spark, base_dir))


def subscriber_device(spark, base_dir):
    return usage.subscriber_device(_usage(spark, base_dir))


def subscriber_active_span(spark, base_dir):
    return usage.subscriber_active_span(_usage(spark, base_dir))


def service_usage_counts(spark, base_dir):
    return usage.service_usage_counts(_usage(spark, base_dir))


def top_two_services(spark, base_dir):
    return usage.top_two_services(_usage(spark, base_dir))


def service_popularity(spark, base_dir):
    return usage.service_popularity(_usage(spark, base_dir))


def device_change_subscribers(spark, base_dir):
    return usage.device_change_subscribers(_usage(spark, base_dir))


def daily_subscriber_usage(spark, base_dir):
    return usage.daily_subscriber_usage(_usage(spark, base_dir))


def service_bytes_ranking(spark, base_dir):
    return usage.service_bytes_ranking(_usage(spark, base_dir))


def tethering_usage(spark, base_dir):
    return usage.tethering_usage(_usage(spark, base_dir))


def roaming_usage_share(spark, base_dir):
    return usage.roaming_usage_share(_usage(spark, base_dir))


def subscriber_service_sessions(spark, base_dir):
    return usage.subscriber_service_sessions(_usage(spark, base_dir))


def usage_summary(spark, base_dir):
    """The summary over the usage table, without writing (a read-only view)."""
    return usage.usage_summary(_usage(spark, base_dir))


def account_report_job(spark, base_dir):
    """The summary in the account report layout, written as CSV with a header."""
    report_dir = new_run_dir(spark, "account_report")
    return write_account_report(usage.usage_summary(_usage(spark, base_dir)), f"{report_dir}/report")


def approx_subscribers_per_service(spark, base_dir, rsd: float = 0.01):
    """Estimated distinct subscribers per service (HyperLogLog++, relative
    standard deviation ``rsd``), over valid records; copies do not change it."""
    return (
        quality.valid_records(_usage(spark, base_dir))
        .groupBy("ServiceName")
        .agg(F.approx_count_distinct("SubscriberId", rsd).cast("double").alias("subscribers_estimate"))
    )


def approx_top_services(spark, base_dir, min_share: float = 0.01):
    """Services holding at least ``min_share`` of valid records, copies counted.

    Record counts per service are exact: the per-service count is a tiny,
    map-side combined aggregate, so exact counting costs no more than a sketch.
    The share threshold compares against the total as a scalar subquery.
    """
    valid = quality.valid_records(_usage(spark, base_dir)).select("ServiceName")
    total = valid.agg(F.count(F.lit(1))).scalar()
    return (
        valid.groupBy("ServiceName")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(min_share) * total)
        .select("ServiceName", F.col("n").cast("double").alias("records_estimate"))
    )


def rolling_active_subscribers(spark, base_dir):
    return usage.rolling_active_subscribers(_usage(spark, base_dir))


def byte_weighted_audit_sample(spark, base_dir, n: int = 20, seed: int = 0):
    return usage.byte_weighted_sample(_usage(spark, base_dir), n, seed)


def active_subscribers_any_range(spark, base_dir):
    """Stores a summary of each usage day, then answers every range of days from the summaries."""
    daily = written(activity.daily_activity(_usage(spark, base_dir)), "daily_activity")
    return activity.active_in_ranges(written(activity.activity_blocks(daily), "activity_blocks"))


def shared_handset_groups(spark, base_dir):
    return handsets.shared_handset_groups(_usage(spark, base_dir))


def stored_usage_days(spark: SparkSession, root: str) -> DataFrame:
    """The records stored by ``load_usage_days``, with their usage_date."""
    return spark.read.schema(T.StructType([*USAGE_SCHEMA, T.StructField("usage_date", T.DateType())])).parquet(f"{root}/days")


def load_usage_days(records: DataFrame, root: str) -> None:
    """Add one delivery to the table of usage days under ``root``, each valid record once.

    Records are compared with those stored for the same days only, and new ones are appended,
    so other days stay as they are and loading a delivery again adds nothing.  Rejected
    records go to a folder of their own for every load.  One load runs at a time.
    """
    spark = records.sparkSession
    quality.rejected_records(records).write.parquet(f"{root}/rejected/{uuid.uuid4().hex}")
    day = usage_date("StartTime").alias("usage_date")
    new = quality.distinct_valid_records(records)
    if _exists(spark, f"{root}/days"):
        days = [r.usage_date for r in quality.valid_records(records).select(day).distinct().collect()]
        same_days = F.col("usage_date").isin([d for d in days if d]) | F.col("usage_date").isNull()
        stored = stored_usage_days(spark, root).where(same_days).select(*USAGE_COLUMNS, F.lit(True).alias("_stored"))
        both = new.withColumn("_stored", F.lit(False)).unionByName(stored)
        new = both.groupBy(*USAGE_COLUMNS).agg(F.bool_or("_stored").alias("_stored")).where(~F.col("_stored"))
    new.select(*USAGE_COLUMNS, day).write.mode("append").partitionBy("usage_date").parquet(f"{root}/days")
