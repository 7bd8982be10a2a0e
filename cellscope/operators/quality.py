"""Validation and duplicate handling for usage records.

A usage record has no key: its identity is the whole 36-column row.  These
operators split a feed by the subscriber id rule, keep one copy of each valid
record, and list the records that arrived more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.ids import int32_subscriber_id, subscriber_id_rule, valid_subscriber_id
from cellscope.functions.numbers import whole_long
from cellscope.functions.times import usage_time
from cellscope.schemas import USAGE_COLUMNS


def valid_records(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """Records whose SubscriberId passes the rule, every copy kept."""
    return usage.where(subscriber_id_rule(rule)("SubscriberId"))


def rejected_records(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """The exact complement of ``valid_records``: null ids included, every copy kept."""
    return usage.where(~subscriber_id_rule(rule)("SubscriberId"))


def distinct_valid_records(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """One copy of each valid record, all 36 columns compared, null equal to null.

    The plan aggregates map-side and shuffles on a hash of the whole row, so
    copies meet in one task while a hot subscriber is still spread evenly.
    Idempotent: applying it to its own output changes nothing.
    """
    return valid_records(usage, rule).select(*USAGE_COLUMNS).dropDuplicates()


def record_copies(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """Each distinct record with ``_copies`` (its number of rows) and ``_valid``
    (whether its id passes the rule).  One shuffle on the whole row; every
    validation and deduplication output can be derived from this table."""
    return (
        usage.select(*USAGE_COLUMNS)
        .groupBy(*USAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_valid", subscriber_id_rule(rule)("SubscriberId"))
    )


def duplicate_records(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """Each valid record that occurs two or more times, listed once.
    Rejected records never appear, even when repeated."""
    return (
        valid_records(usage, rule)
        .groupBy(*USAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*USAGE_COLUMNS)
    )


def id_rule_disagreements(usage: DataFrame) -> DataFrame:
    """Ids the any-size rule accepts but the 32-bit rule refuses (padded, too
    large), with the number of input rows carrying exactly that text."""
    sid = F.col("SubscriberId")
    return (
        usage.select("SubscriberId")
        .where(valid_subscriber_id(sid) & ~int32_subscriber_id(sid))
        .groupBy("SubscriberId")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def feed_reconciliation(usage: DataFrame) -> DataFrame:
    """One row reconciling record counts through validation and deduplication.

    A single shuffle groups identical rows (valid or not); one global
    aggregate then derives every count, so the input is read once.
    """
    copies = (
        usage.select(*USAGE_COLUMNS)
        .groupBy(*USAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("SubscriberId", "copies", valid_subscriber_id("SubscriberId").alias("valid"))
    )
    valid = F.col("valid")
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum(F.when(valid, F.col("copies"))), F.lit(0)).cast("long").alias("valid_records"),
        F.coalesce(F.sum(F.when(~valid, F.col("copies"))), F.lit(0)).cast("long").alias("rejected_records"),
        F.count_if(valid).cast("long").alias("distinct_valid_records"),
        F.count_if(valid & (F.col("copies") > 1)).cast("long").alias("repeated_valid_records"),
        F.count_distinct(F.when(valid, F.col("SubscriberId"))).cast("long").alias("subscribers"),
    )


def unparsed_time_records(usage: DataFrame) -> DataFrame:
    """Distinct valid records whose StartTime or EndTime does not parse."""
    return distinct_valid_records(usage).where(
        usage_time("StartTime").isNull() | usage_time("EndTime").isNull()
    )


def byte_sum_mismatch_records(usage: DataFrame) -> DataFrame:
    """Distinct valid records whose three byte fields are readable whole numbers
    and whose TotalBytes differs from TransmittedBytes + ReceivedBytes.
    The sum is taken in a 21-digit decimal, so a sum beyond 64 bits differs."""
    tx, rx, total = (whole_long(c) for c in ("TransmittedBytes", "ReceivedBytes", "TotalBytes"))
    wide = "decimal(21,0)"
    return distinct_valid_records(usage).where(
        tx.isNotNull() & rx.isNotNull() & total.isNotNull()
        & (total.cast(wide) != tx.cast(wide) + rx.cast(wide))
    )
