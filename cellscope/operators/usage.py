"""Per-subscriber usage facts over distinct valid records.

Subscribers are grouped by the exact id text, so ``7``, ``007`` and `` 7``
are three subscribers.  Byte totals add ``TotalBytes`` where it reads as a
whole number within 64 bits, and are null where the total is beyond 64 bits; record counts count non-null byte fields as
delivered.  "Most used" services rank by record count.

Plan shape: every aggregate here is algebraic (sum, count, min, max over
structs), so Spark combines map-side before shuffling and a subscriber that
holds a large share of the feed never lands whole in one task.  The summary
aggregates to (subscriber, service) first; totals, handset, span and the
service ranking all come from that small table, so no join is needed.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.numbers import exact_sum, long_sum, whole_long
from cellscope.functions.times import usage_date, usage_time
from cellscope.operators.quality import distinct_valid_records, valid_records
from cellscope.operators.mobility import DEFAULT_TARGET_ROWS, adaptive_buckets, bucket_key, segmented_neighbours
from cellscope.schemas import USAGE_COLUMNS
from cellscope.sinks.writers import written

SID = "SubscriberId"


def _usage_facts(records: DataFrame) -> DataFrame:
    """The columns the summaries need, parsed once."""
    return records.select(
        SID,
        "ServiceName",
        "IMEI",
        "TotalBytes",
        whole_long("TotalBytes").alias("_bytes"),
        usage_time("StartTime").alias("_start"),
        usage_time("EndTime").alias("_end"),
    )


def _device_key() -> Column:
    """Ordering key for the handset pick: parsed starts first and earliest, unparsed
    starts after all others, then the smallest IMEI text; null IMEIs never win."""
    return F.when(
        F.col("IMEI").isNotNull(),
        F.struct(F.col("_start").isNull().alias("k0"), F.col("_start").alias("k1"), F.col("IMEI").alias("k2")),
    )


def _minutes_between(first: Column, last: Column) -> Column:
    return (F.unix_seconds(last) - F.unix_seconds(first)) / F.lit(60)


def subscriber_usage_totals(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """Total_Bytes (sum of readable TotalBytes, null if none) and Total_Count
    (records whose TotalBytes is not null as delivered) per subscriber."""
    return (
        _usage_facts(distinct_valid_records(usage, rule))
        .groupBy(SID)
        .agg(long_sum("_bytes").alias("Total_Bytes"), F.count("TotalBytes").alias("Total_Count"))
    )


def subscriber_device(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """One IMEI per subscriber: the non-null IMEI with the earliest parsed start."""
    return (
        _usage_facts(distinct_valid_records(usage, rule))
        .groupBy(SID)
        .agg(F.min(_device_key()).alias("_dev"))
        .select(SID, F.col("_dev.k2").alias("IMEI"))
    )


def subscriber_active_span(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """Minutes from the earliest parsed start to the latest parsed end, idle time
    included; the two ends may come from different records."""
    return (
        _usage_facts(distinct_valid_records(usage, rule))
        .groupBy(SID)
        .agg(_minutes_between(F.min("_start"), F.max("_end")).alias("Total_Time_In_Mins"))
    )


def service_usage_counts(usage: DataFrame, rule: str = "any_size") -> DataFrame:
    """Records per subscriber and service name; null is a name of its own."""
    return (
        distinct_valid_records(usage, rule)
        .groupBy(SID, "ServiceName")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _top_two(ranked: DataFrame, rank: str, value: str, blank_nulls: bool) -> list:
    """Pivot ranks 1 and 2 into two columns: a missing slot is '', a ranked
    null name stays null unless ``blank_nulls`` asks for ''."""
    out = []
    for i in (1, 2):
        slot = F.max(F.when(F.col(rank) == i, F.struct(F.col(value).alias("v"))))
        name = F.when(slot.isNull(), F.lit("")).otherwise(slot["v"])
        if blank_nulls:
            name = F.when(name.isNull() | (F.lower(name) == "null"), F.lit("")).otherwise(name)
        out.append(name)
    return out


def _service_rank_window(measure: str) -> Window:
    return Window.partitionBy(SID).orderBy(F.desc(measure), F.asc_nulls_last("ServiceName"))


def top_two_services(usage: DataFrame, rule: str = "any_size", blank_null_names: bool = False) -> DataFrame:
    """Each subscriber's two most used services by record count; ties go to the
    smaller name by code point, null last.  Spark limits each window group to
    two rows before and after the shuffle."""
    counts = service_usage_counts(usage, rule)
    ranked = counts.withColumn("_rank", F.row_number().over(_service_rank_window("n"))).where("_rank <= 2")
    first, second = _top_two(ranked, "_rank", "ServiceName", blank_null_names)
    return ranked.groupBy(SID).agg(first.alias("MostUsedServiceName_1"), second.alias("MostUsedServiceName_2"))


def service_facts(records: DataFrame) -> DataFrame:
    """What the summary needs of distinct valid ``records``, per subscriber and service."""
    return _usage_facts(records).groupBy(SID, "ServiceName").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("_bytes").alias("bytes"),
        F.count("TotalBytes").alias("byte_records"),
        F.min(_device_key()).alias("dev"),
        F.min("_start").alias("first_start"),
        F.max("_end").alias("last_end"),
    )


def merge_service_facts(facts: DataFrame) -> DataFrame:
    """``service_facts`` of several sets of records without a common record, as one."""
    return facts.groupBy(SID, "ServiceName").agg(
        *[F.sum(c).alias(c) for c in ("n", "bytes", "byte_records")],
        *[F.min(c).alias(c) for c in ("dev", "first_start")],
        F.max("last_end").alias("last_end"),
    )


def summary_of_facts(facts: DataFrame, load_date=None, blank_null_names: bool = False) -> DataFrame:
    """The per-subscriber summary from one row per subscriber and service."""
    ranked = facts.withColumn("_rank", F.row_number().over(_service_rank_window("n")))
    first, second = _top_two(ranked, "_rank", "ServiceName", blank_null_names)
    summary = ranked.groupBy(SID).agg(
        F.sum("bytes").try_cast("long").alias("Total_Bytes"),
        F.sum("byte_records").alias("Total_Count"),
        F.min("dev").alias("_dev"),
        _minutes_between(F.min("first_start"), F.max("last_end")).alias("Total_Time_In_Mins"),
        first.alias("MostUsedServiceName_1"),
        second.alias("MostUsedServiceName_2"),
    )
    return add_summary_constants(summary.withColumn("IMEI", F.col("_dev.k2")).drop("_dev"), load_date)


def usage_summary(
    usage: DataFrame,
    rule: str = "any_size",
    load_date=None,
    blank_null_names: bool = False,
    deduplicated: bool = False,
) -> DataFrame:
    """The per-subscriber summary: bytes, byte-carrying records, load date, handset,
    active minutes, two most used services and the constant event columns.

    ``load_date`` (a ``datetime.date`` or ISO text) defaults to the run day.
    ``deduplicated=True`` states that ``usage`` already holds distinct valid records.
    """
    records = usage if deduplicated else distinct_valid_records(usage, rule)
    return summary_of_facts(service_facts(records), load_date, blank_null_names)


def load_date_column(load_date=None) -> Column:
    if load_date is None:
        return F.current_date()
    if isinstance(load_date, (_dt.date, _dt.datetime)):
        load_date = load_date.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(load_date)))


def add_summary_constants(summary: DataFrame, load_date=None) -> DataFrame:
    """Event type 'Mobile', MAC address and access point 'N/A', and the load date,
    in the summary's column order."""
    return summary.select(
        SID,
        F.col("Total_Bytes").cast("long").alias("Total_Bytes"),
        F.col("Total_Count").cast("long").alias("Total_Count"),
        load_date_column(load_date).alias("Insertion_Date"),
        "IMEI",
        F.col("Total_Time_In_Mins").cast("double").alias("Total_Time_In_Mins"),
        "MostUsedServiceName_1",
        "MostUsedServiceName_2",
        F.lit("Mobile").alias("Event_Type"),
        F.lit("N/A").alias("MAC_Address"),
        F.lit("N/A").alias("Access_Point"),
    )


def account_report_layout(summary: DataFrame) -> DataFrame:
    """The summary renamed and ordered as the account report specification asks."""
    return summary.select(
        F.col(SID).alias("Account_Number"),
        "MostUsedServiceName_1",
        "MostUsedServiceName_2",
        "Event_Type",
        "IMEI",
        "MAC_Address",
        "Access_Point",
        "Total_Bytes",
        "Total_Count",
        F.col("Total_Time_In_Mins").alias("Total_Time"),
        "Insertion_Date",
    )


def service_popularity(usage: DataFrame) -> DataFrame:
    """Per service name: records, distinct subscribers and readable bytes."""
    return (
        _usage_facts(distinct_valid_records(usage))
        .groupBy("ServiceName")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(SID).alias("subscribers"),
            long_sum("_bytes").alias("total_bytes"),
        )
    )


def daily_subscriber_usage(usage: DataFrame) -> DataFrame:
    """Records and readable bytes per subscriber and usage day (the date written in a
    parseable StartTime; null when it does not parse)."""
    return (
        distinct_valid_records(usage)
        .select(SID, usage_date("StartTime").alias("usage_date"), whole_long("TotalBytes").alias("_bytes"))
        .groupBy(SID, "usage_date")
        .agg(F.count(F.lit(1)).alias("records"), long_sum("_bytes").alias("total_bytes"))
    )


def device_change_subscribers(usage: DataFrame) -> DataFrame:
    """Subscribers seen with two or more distinct IMEIs, with the IMEI the
    summary would pick."""
    return (
        _usage_facts(distinct_valid_records(usage))
        .groupBy(SID)
        .agg(F.count_distinct("IMEI").alias("imei_count"), F.min(_device_key()).alias("_dev"))
        .where(F.col("imei_count") >= 2)
        .select(SID, "imei_count", F.col("_dev.k2").alias("first_imei"))
    )


def service_bytes_ranking(usage: DataFrame) -> DataFrame:
    """Each subscriber's two services with the most readable bytes.  Services with
    no readable byte value are not ranked; a subscriber without any still gets a
    row with '' names and null bytes."""
    per_service = (
        _usage_facts(distinct_valid_records(usage))
        .groupBy(SID, "ServiceName")
        .agg(exact_sum("_bytes").alias("bytes"))
    )
    w = Window.partitionBy(SID).orderBy(F.desc_nulls_last("bytes"), F.asc_nulls_last("ServiceName"))
    ranked = per_service.withColumn(
        "_rank", F.when(F.col("bytes").isNotNull(), F.row_number().over(w))
    )
    cols = []
    for i in (1, 2):
        slot = F.max(F.when(F.col("_rank") == i, F.struct(F.col("ServiceName").alias("v"), F.col("bytes").alias("b"))))
        cols.append(F.when(slot.isNull(), F.lit("")).otherwise(slot["v"]).alias(f"Top_Bytes_Service_{i}"))
        cols.append(slot["b"].try_cast("long").alias(f"Top_Bytes_{i}"))
    return ranked.groupBy(SID).agg(*cols)


def tethering_usage(usage: DataFrame) -> DataFrame:
    """Per subscriber: records, records marked tethered (``Tethered`` = 'true'),
    readable bytes in all and in tethered records, and the tethered byte share
    (null when no bytes are readable or they sum to zero)."""
    tethered = F.col("Tethered") == "true"
    b = whole_long("TotalBytes")
    agg = (
        distinct_valid_records(usage)
        .groupBy(SID)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(tethered).alias("tethered_records"),
            long_sum(b).alias("total_bytes"),
            long_sum(F.when(tethered, b)).alias("tethered_bytes"),
        )
    )
    share = F.when(F.col("total_bytes") != 0, F.coalesce(F.col("tethered_bytes"), F.lit(0)) / F.col("total_bytes"))
    return agg.select(SID, "records", F.col("tethered_records").cast("long").alias("tethered_records"),
                      "total_bytes", "tethered_bytes", share.alias("tethered_share"))


ROAMING_MARK = "roam=1"  # Attribute1 value that marks a record carried while roaming.


def roaming_usage_share(usage: DataFrame) -> DataFrame:
    """Per subscriber over distinct valid records: records and readable bytes in
    all and while roaming, and the roaming byte share (null when no bytes are
    readable or they sum to zero)."""
    roaming = F.col("Attribute1") == ROAMING_MARK
    b = whole_long("TotalBytes")
    agg = (
        distinct_valid_records(usage)
        .groupBy(SID)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(roaming).cast("long").alias("roaming_records"),
            long_sum(b).alias("total_bytes"),
            long_sum(F.when(roaming, b)).alias("roaming_bytes"),
        )
    )
    share = F.when(F.col("total_bytes") != 0, F.coalesce(F.col("roaming_bytes"), F.lit(0)) / F.col("total_bytes"))
    return agg.withColumn("roaming_share", share)


DEFAULT_SESSION_GAP_SECONDS = 1800


def subscriber_service_sessions(usage: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_SECONDS,
                                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Usage sessions per subscriber and service over distinct valid records with a
    parseable start: records ordered by start then end (an unparsed end counts as
    the start), a new session beginning where a record starts more than
    ``gap_seconds`` after all earlier records have ended.  One row per session:
    session number (0-based), first start, last end, records, readable bytes and
    minutes from first start to last end.

    Ordering within a (subscriber, service) uses the bucketed neighbour scan, so a
    subscriber holding much of the feed is spread over tasks.
    """
    start = usage_time("StartTime")
    key = F.to_json(F.struct(F.col(SID).alias("s"), F.col("ServiceName").alias("n"))).alias("_k")
    recs = (
        distinct_valid_records(usage)
        .select(SID, "ServiceName", start.alias("_start"), F.coalesce(usage_time("EndTime"), start).alias("_end"),
                whole_long("TotalBytes").alias("_bytes"), key)
        .where(F.col("_start").isNotNull())
        .withColumn("_s", F.unix_seconds("_start"))
        .withColumn("_e", F.unix_seconds("_end"))
    )
    # Buckets take several looks at the records, which are deduplicated and parsed once.
    recs = written(recs, "session_records")

    def gap_break(cur, prev):
        return cur["_s"] - prev["_latest"] > F.lit(int(gap_seconds))

    bucketed = adaptive_buckets(recs, "_k", "_s", target_rows)
    # The latest end so far: within the bucket, and over the key's earlier buckets.
    bucket = bucket_key(bucketed, "_k")
    latest = F.max("_e").over(Window.partitionBy(*bucket).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, 0))
    if len(bucket) > 1:
        earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        before = bucketed.groupBy(*bucket).agg(F.max("_e").alias("_end_max")).select(
            *bucket, F.max("_end_max").over(earlier).alias("_before")
        )
        bucketed, latest = bucketed.join(before, bucket), F.greatest(latest, F.col("_before"))
    seq = segmented_neighbours(
        bucketed.withColumn("_latest", latest), "_k", "_b", ["_s", "_e"], ["_s", "_latest"], breaks=gap_break,
    )
    return seq.groupBy(SID, "ServiceName", F.col("run").alias("session")).agg(
        F.min("_start").alias("first_start"),
        F.max("_end").alias("last_end"),
        F.count(F.lit(1)).alias("records"),
        long_sum("_bytes").alias("total_bytes"),
        ((F.max("_e") - F.min("_s")) / F.lit(60.0)).alias("minutes"),
    )


ACTIVITY_WINDOWS = (1, 7, 30)


def rolling_active_subscribers(usage: DataFrame) -> DataFrame:
    """Per usage day with a record: distinct subscribers active that day (``active_1d``) and in
    the 7 and 30 days ending with it.

    A day keeps its subscriber in the window until the window has passed or the subscriber's
    next day takes over.  Each (subscriber, day) so adds one at its day and takes one away
    later, and a running sum over the calendar gives the distinct count.
    """
    days = valid_records(usage).select(SID, usage_date("StartTime").alias("usage_date")).where(
        F.col("usage_date").isNotNull()).distinct()
    following = F.lead("usage_date").over(Window.partitionBy(SID).orderBy("usage_date"))
    steps = [F.struct(F.col("usage_date").alias("day"), F.lit(True).alias("used"), *[F.lit(1).alias(f"w{n}") for n in ACTIVITY_WINDOWS])]
    for n in ACTIVITY_WINDOWS:
        steps.append(F.struct(
            F.least(F.date_add("usage_date", n), "_next").alias("day"), F.lit(False).alias("used"),
            *[F.lit(-1 if m == n else 0).alias(f"w{m}") for m in ACTIVITY_WINDOWS],
        ))
    per_day = days.withColumn("_next", following).select(F.inline(F.array(*steps))).groupBy("day").agg(
        F.max("used").alias("used"), *[F.sum(f"w{n}").alias(f"w{n}") for n in ACTIVITY_WINDOWS]
    )
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        F.col("day").alias("usage_date"), "used", *[F.sum(f"w{n}").over(so_far).alias(f"active_{n}d") for n in ACTIVITY_WINDOWS]
    ).where("used").drop("used")


def byte_weighted_sample(usage: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``n`` distinct valid records of each service, drawn without replacement with chances in
    proportion to their readable bytes; records without any are never drawn.

    Each record gets the waiting time -ln(u) / bytes, u being uniform and fixed by its content and
    the seed; the ``n`` shortest of a service are such a draw. Spark keeps ``n`` rows of a service
    per task before it shuffles, so a popular service is never gathered.
    """
    weight = whole_long("TotalBytes")
    eligible = distinct_valid_records(usage).where(weight > 0)
    content = F.to_json(F.struct(*USAGE_COLUMNS))
    draw = F.xxhash64(F.lit(seed), content)
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / F.lit(float(1 << 53))
    order = Window.partitionBy("ServiceName").orderBy(-F.ln(uniform) / weight, content)
    return eligible.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place")
