"""Usage placed where its subscriber was at the time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.numbers import long_sum, whole_long
from cellscope.functions.times import epoch_seconds, usage_wall_time
from cellscope.operators.mobility import DEFAULT_TARGET_ROWS, ID, LOC, SUB, TS, adaptive_buckets, bucket_key, kept_pings
from cellscope.operators.quality import distinct_valid_records, valid_records
from cellscope.sinks.writers import written

SID = "SubscriberId"


def traffic_by_location(usage: DataFrame, pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Distinct valid usage records, subscribers and readable bytes per location.

    A record belongs to the location of its subscriber's latest ping at or before the
    record's start (of equal times, the highest id).  Records without a readable start or
    an earlier ping, or whose ping has no location, share the null location.

    Pings and records of a subscriber form one sequence in time.  A very long one is cut into buckets
    of about ``target_rows`` rows; the last ping of a bucket is handed on to the later ones.
    """
    bytes_ = whole_long("TotalBytes").alias("bytes")
    start = usage_wall_time("StartTime")
    records = distinct_valid_records(usage).select(F.col(SID).alias(SUB), start.alias(TS), bytes_)
    timed = records.where(F.col(TS).isNotNull()).withColumns({"is_record": F.lit(True), "ping": F.lit(None)})
    ping = F.struct(F.col(TS).alias("at"), F.col(ID).alias("id"), F.col(LOC).alias("location"))
    seen = kept_pings(pings).select(SUB, TS, F.lit(None).cast("long").alias("bytes"), F.lit(False).alias("is_record"), ping.alias("ping"))
    sec = epoch_seconds(TS).alias("sec")
    sizes = valid_records(usage).select(F.col(SID).alias(SUB), start.alias(TS)).where(F.col(TS).isNotNull()).unionByName(
        pings.select(SUB, TS).where(F.col(SUB).isNotNull() & F.col(TS).isNotNull())).select(SUB, sec)
    both = adaptive_buckets(seen.unionByName(timed).select("*", sec), SUB, "sec", target_rows, stats_from=sizes)

    bucket = bucket_key(both, SUB)
    in_order = Window.partitionBy(*bucket).orderBy(TS, "is_record", "ping.id").rowsBetween(Window.unboundedPreceding, 0)
    here = both.withColumn("_here", F.last("ping", ignorenulls=True).over(in_order)).where("is_record")
    latest = F.col("_here")
    if len(bucket) > 1:
        buckets = Window.partitionBy(SUB).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        handed_on = both.groupBy(*bucket).agg(F.max("ping").alias("_last")).select(
            *bucket, F.last("_last", ignorenulls=True).over(buckets).alias("_earlier"))
        here, latest = here.join(handed_on, bucket), F.coalesce("_here", "_earlier")
    placed = here.select(SUB, "bytes", latest["location"].alias(LOC))
    untimed = records.where(F.col(TS).isNull()).select(SUB, "bytes", F.lit(None).cast("string").alias(LOC))
    return placed.unionByName(untimed).groupBy(LOC).agg(
        F.count("*").alias("records"), F.count_distinct(SUB).alias("subscribers"), long_sum("bytes").alias("total_bytes")
    )


HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def _micros(c: str) -> Column:
    """Microseconds since 1970 of a wall-clock time."""
    return epoch_seconds(c) * 1_000_000 + (F.date_part(F.lit("SECOND"), F.col(c)) % 1 * 1_000_000).cast("long")


def _whole_days_out(start: Column, end: Column, slot: Column) -> Column:
    """Pieces of [start, end), one for each hour of day it touches, for a stretch spent at one place."""
    before = lambda t, h: F.floor(t / DAY) * HOUR + F.least(F.greatest(F.pmod(t, F.lit(DAY)) - h * HOUR, F.lit(0)), F.lit(HOUR))
    piece = lambda h: F.struct(
        slot.alias("slot"), h.cast("int").alias("hour_of_day"), (slot * HOUR).alias("a"),
        (slot * HOUR + before(end, h) - before(start, h)).cast("long").alias("b"))
    return F.when(end > start, F.filter(F.transform(F.sequence(F.lit(0), F.lit(23)), piece), lambda p: p["b"] > p["a"]))


def traffic_by_location_hour(usage: DataFrame, pings: DataFrame) -> DataFrame:
    """Readable bytes of distinct valid usage records per location and hour of day.

    A record's bytes are spread evenly from its start to its end, or fall at its start if it has
    no later end, and belong to the place of its subscriber's latest ping at each moment. Records
    without a readable start are counted under null.

    Records are cut at full hours and meet the pings of their subscriber in the same hour, so that
    the join compares few rows however long a subscriber's history is. What an hour's pings leave
    open, its beginning, is filled from the subscriber's last ping before. Time before the first
    and after the last ping of anyone has one place and is never cut into single hours.
    """
    start, end = (epoch_seconds(usage_wall_time(c)) * 1_000_000 for c in ("StartTime", "EndTime"))
    # Written with the few columns needed, since the whole rows are shuffled to find copies.
    records = written(distinct_valid_records(usage).select(
        F.col(SID).alias(SUB), start.alias("a"), end.alias("e"), whole_long("TotalBytes").alias("bytes")).where("bytes is not null"), "hour_traffic_records")
    timed = records.where("a is not null").select(SUB, "bytes", "a", F.when(F.col("e") > F.col("a"), F.col("e")).otherwise(F.col("a") + 1).alias("b"))

    # No slot is null here; saying so gives both uses of the pings the same filter, so that they share one shuffle.
    seen = kept_pings(pings).select(SUB, _micros(TS).alias("at"), ID, LOC).withColumn("slot", F.floor(F.col("at") / HOUR)).where("slot is not null")
    span = pings.where(F.col(SUB).isNotNull() & F.col(TS).isNotNull()).select(F.floor(epoch_seconds(TS) / 3600).alias("slot"))
    # Without pings all time lies before the first.
    first, last = (F.lit(1 << 40 if s is None else s) for s in span.agg(F.min("slot"), F.max("slot")).first())
    a, b = F.col("a"), F.col("b")
    low, high = F.greatest(F.floor(a / HOUR), first), F.least(F.floor((b - 1) / HOUR), last)
    inside = F.when(low <= high, F.transform(F.sequence(low, high), lambda s: F.struct(
        s.alias("slot"), F.pmod(s, F.lit(24)).cast("int").alias("hour_of_day"),
        F.greatest(a, s * HOUR).alias("a"), F.least(b, (s + 1) * HOUR).alias("b"))))
    outside = [_whole_days_out(a, F.least(b, first * HOUR), first - 1), _whole_days_out(F.greatest(a, (last + 1) * HOUR), b, last + 1)]
    nothing = F.array().cast("array<struct<slot: bigint, hour_of_day: int, a: bigint, b: bigint>>")
    pieces = timed.select(SUB, "bytes", (b - a).alias("length"), F.inline(F.concat(*(F.coalesce(p, nothing) for p in (inside, *outside)))))

    hours = seen.select(SUB, "slot", F.struct("at", ID, LOC).alias("latest"), F.lit(False).alias("wanted")).unionByName(
        pieces.select(SUB, "slot", F.lit(True).alias("wanted")), allowMissingColumns=True)
    before = Window.partitionBy(SUB).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.groupBy(SUB, "slot").agg(F.max("latest").alias("latest"), F.bool_or("wanted").alias("wanted")).select(
        SUB, "slot", (F.col("slot") * HOUR).alias("at"), F.lit(None).cast("long").alias(ID), F.last("latest", ignorenulls=True).over(before)[LOC].alias(LOC), "wanted")
    there = carried.where("wanted").drop("wanted").unionByName(seen)
    until = F.lead("at").over(Window.partitionBy(SUB, "slot").orderBy("at", F.asc_nulls_first(ID)))
    presence = there.select(SUB, "slot", LOC, F.col("at").alias("since"), F.coalesce(until, F.lit((1 << 63) - 1)).alias("until"))

    shared = F.least("b", "until") - F.greatest("a", "since")
    placed = pieces.join(presence, [SUB, "slot"]).withColumn("shared", shared).where("shared > 0").select(
        LOC, "hour_of_day", (F.col("bytes") * (F.col("shared") / F.col("length"))).alias("part"))
    untimed = records.where("a is null").select(F.lit(None).cast("string").alias(LOC), F.lit(None).cast("int").alias("hour_of_day"), F.col("bytes").cast("double").alias("part"))
    return placed.unionByName(untimed).groupBy(LOC, "hour_of_day").agg(F.sum("part").alias("total_bytes"))
