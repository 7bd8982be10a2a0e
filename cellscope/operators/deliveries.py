"""Where two deliveries of the same feed differ.

Both deliveries are summed up by a digest for each range of ``RANGE_LINES`` lines, and ranges of
ranges in turn by digests of their own. The digests are compared from the top down, so that long
equal stretches cost one comparison; lines are only compared in ranges whose digests differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.sinks.writers import written

FILE, LINE = "file_name", "line_no"
RANGE_LINES = 512
#: Ranges under one digest of the level above.
FANOUT = 64
LEVELS = 3

#: Sums and exclusive ors do not depend on the order in which lines are read.
_DIGEST = ("lines", "sum_a", "xor_b")


def _ranges(lines: DataFrame) -> DataFrame:
    """The digest of each range: how many lines it has, and two independent sums of their hashes."""
    a, b = F.xxhash64(LINE, "value"), F.xxhash64("value", LINE, F.lit(1))
    return lines.groupBy(FILE, F.floor(F.col(LINE) / RANGE_LINES).alias("range")).agg(
        F.count("*").alias("lines"), F.sum(a.cast("decimal(20,0)")).alias("sum_a"), F.bit_xor(b).alias("xor_b"))


def _above(digests: DataFrame) -> DataFrame:
    return digests.groupBy(FILE, F.floor(F.col("range") / FANOUT).alias("range")).agg(
        F.sum("lines").alias("lines"), F.sum("sum_a").cast("decimal(38,0)").alias("sum_a"),
        F.bit_xor(F.xxhash64("range", "xor_b", "sum_a")).alias("xor_b"))


def _differing(first: DataFrame, second: DataFrame) -> DataFrame:
    a, b = (d.select(FILE, "range", F.struct(*_DIGEST).alias(x)) for d, x in ((first, "a"), (second, "b")))
    return a.join(b, [FILE, "range"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(FILE, "range")


def delivery_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """``file_name, line_no, first_value, second_value`` for every line that the deliveries (``file_name,
    line_no, value``) do not share; null where a delivery has no such line."""
    levels = [[written(_ranges(d), "range_digests") for d in (first, second)]]
    for _ in range(LEVELS - 1):
        levels.append([_above(d) for d in levels[-1]])
    differing = _differing(*levels[-1])
    for digests in reversed(levels[:-1]):
        above = differing.withColumnRenamed("range", "_above")
        within = [d.withColumn("_above", F.floor(F.col("range") / FANOUT)).join(above, [FILE, "_above"], "left_semi") for d in digests]
        differing = _differing(*within)
    differing = written(differing, "differing_ranges")
    # One struct a line tells an empty or null line from none.
    a, b = (
        d.withColumn("range", F.floor(F.col(LINE) / RANGE_LINES)).join(differing, [FILE, "range"], "left_semi")
        .select(FILE, LINE, F.struct("value").alias(x)) for d, x in ((first, "a"), (second, "b"))
    )
    return a.join(b, [FILE, LINE], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(
        FILE, LINE, F.col("a.value").alias("first_value"), F.col("b.value").alias("second_value"))
