"""Distinct active subscribers for any range of days, from one small sketch per day.

A sketch of a day can be united with others without counting anyone twice. Beside the days, the
store holds the unions of 2, 4, 8, ... days in a row. Any range is covered by two of these, so an
estimate reads two sketches whatever the length of the range and however much usage the days had.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.times import usage_date
from cellscope.operators.quality import valid_records

#: Relative standard error of 0.6 % with sketches of at most 32 KB.
LOG_BUCKETS = 15


def daily_activity(usage: DataFrame) -> DataFrame:
    """``usage_date`` and a sketch of its ``subscribers``, for each day with a valid record; copies do not matter."""
    days = valid_records(usage).select("SubscriberId", usage_date("StartTime").alias("usage_date")).where("usage_date is not null")
    return days.groupBy("usage_date").agg(F.hll_sketch_agg("SubscriberId", LOG_BUCKETS).alias("subscribers"))


def activity_blocks(daily: DataFrame) -> DataFrame:
    """``level, place, usage_date, subscribers``: the union of the 2^level stored days from each day on."""
    in_order = Window.orderBy("usage_date")
    n = daily.count()
    levels = max(1, n.bit_length())
    blocks = daily.withColumn("place", F.row_number().over(in_order) - 1).withColumnRenamed("subscribers", "l0")
    for k in range(1, levels):
        blocks = blocks.withColumn(f"l{k}", F.hll_union(f"l{k - 1}", F.lead(f"l{k - 1}", 1 << (k - 1)).over(in_order)))
    each = F.posexplode(F.array(*(f"l{k}" for k in range(levels)))).alias("level", "subscribers")
    return blocks.select("place", "usage_date", each).where("subscribers is not null")


def active_in_ranges(blocks: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """``first_day, last_day, subscribers_estimate`` for each of ``ranges``, by default all ranges that
    begin and end on a stored day. A range without a stored day has an estimate of 0."""
    days = blocks.where("level = 0").select("place", "usage_date")
    if ranges is None:
        first, last = (days.select(F.col("place").alias(p), F.col("usage_date").alias(d)) for p, d in (("low", "first_day"), ("high", "last_day")))
        # Every first day is listed with the days from there on.
        starts = first.select("low", "first_day", F.explode(F.sequence("low", days.agg(F.max("place")).scalar())).alias("high"))
        placed = starts.join(last, "high")
    else:
        # The calendar: one date for each stored day.
        stored = F.array_sort(F.array(*(F.lit(r.usage_date) for r in days.collect()))).cast("array<date>")
        before = lambda test: F.size(F.filter(stored, test))
        placed = ranges.select("first_day", "last_day", before(lambda d: d < F.col("first_day")).alias("low"),
                               (before(lambda d: d <= F.col("last_day")) - 1).alias("high"))
    level = F.floor(F.log2(F.greatest(F.col("high") - F.col("low") + 1, F.lit(1)))).cast("int")
    asked = placed.withColumn("level", level).withColumn("second", F.expr("high - shiftleft(1, level) + 1"))
    a = blocks.select("level", F.col("place").alias("low"), F.col("subscribers").alias("a"))
    b = blocks.select("level", F.col("place").alias("second"), F.col("subscribers").alias("b"))
    found = asked.join(a, ["level", "low"], "left").join(b, ["level", "second"], "left")
    estimate = F.when(F.col("high") >= F.col("low"), F.hll_sketch_estimate(F.hll_union("a", "b"))).otherwise(0)
    return found.select("first_day", "last_day", estimate.cast("double").alias("subscribers_estimate"))
