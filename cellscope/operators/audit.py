"""Audits of raw feed lines.

The feed is treated as a multiset of text lines (header lines included), the
way line-oriented tools see it: counts, a seeded fixed-size sample, lines
whose subscriber id field is blank, repeated lines, and reconciliation of
lists delivered by other systems against the feed.  Multiset differences keep
multiplicities, so a line listed three times and present once is two lines
in surplus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.lines import field_count, plain_field

KEY_FIELD = 8  # SubscriberId is the eighth comma-separated field of a usage line.
DEFAULT_SAMPLE_SIZE = 5000


def feed_record_count(lines: DataFrame) -> DataFrame:
    """One row: the number of lines, headers, blanks and repeats included."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def blank_key_condition(value="value", field: int = KEY_FIELD) -> Column:
    """True when the line has fewer than ``field`` comma-separated fields (quotes
    ignored) or that field is empty once every space is removed; tabs stay."""
    v = F.col(value) if isinstance(value, str) else value
    return (field_count(v) < field) | (F.replace(plain_field(v, field), F.lit(" "), F.lit("")) == "")


def _without_spaces_in_field(value: Column, field: int) -> Column:
    """The line with the spaces of its ``field``-th field removed, all else unchanged."""
    parts = F.split(value, ",", -1)
    fixed = F.transform(parts, lambda x, i: F.when(i == field - 1, F.replace(x, F.lit(" "), F.lit(""))).otherwise(x))
    return F.array_join(fixed, ",")


def blank_key_lines(lines: DataFrame, field: int = KEY_FIELD) -> DataFrame:
    """Lines whose subscriber id field is missing, empty or only spaces, with the
    spaces of that field removed.  A header line never qualifies."""
    return lines.where(blank_key_condition("value", field)).select(
        "file_name", "line_no", _without_spaces_in_field(F.col("value"), field).alias("value")
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Each line text occurring in two or more rows, with its number of rows."""
    return (
        lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def sample_key(seed: int, *cols) -> Column:
    """Seeded pseudo-random ordering key of a row: 64-bit xxhash of the seed and
    the row's unique key."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def fixed_size_sample(lines: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = 0,
                      key=("file_name", "line_no"), bucket_bits: int = 20) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, every row equally
    likely; the same input, n and seed give the same rows.

    The sample is the n rows with the smallest seeded hash of their unique key.
    To avoid merging n rows from every partition in one task, the hash range
    is cut into 2^bucket_bits buckets by its top bits: per-bucket counts and
    their running sum (a table of at most 2^bucket_bits rows) locate the first
    bucket at which n rows are reached, and only rows up to that bucket go to
    the final top-n - about n + rows / 2^bucket_bits of them.  The result is
    exact: every row beyond that bucket hashes higher than n rows before it.
    """
    h = sample_key(seed, *[F.col(k) for k in key])
    tagged = lines.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - int(bucket_bits)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = counts.withColumn(
        "_through", F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    last_bucket = running.where(F.col("_through") >= int(n)).agg(F.min("_bucket")).scalar()
    # No bucket reaches n when the input has fewer than n rows: then every row qualifies.
    candidates = tagged.where(F.col("_bucket") <= F.coalesce(last_bucket, F.lit((1 << 63) - 1)))
    order = [F.col("_h")] + [F.col(k) for k in key]
    return candidates.orderBy(*order).limit(int(n)).select(*lines.columns)


def multiset_surplus(left: DataFrame, right: DataFrame, value: str = "value") -> DataFrame:
    """Values of ``left`` in surplus over ``right``: a value seen m times in left
    and k in right is returned max(m - k, 0) times."""
    return left.select(value).exceptAll(right.select(value))


def sample_not_in_source(lists: DataFrame, lines: DataFrame, prefix: str = "extract_") -> DataFrame:
    """For each list named ``prefix*``: values in surplus over the feed, one row
    per surplus copy.  Counts per (list, value) and per value are compared, so
    the work is two aggregations and one join on value."""
    listed = (
        lists.where(F.col("list_name").startswith(prefix))
        .groupBy("list_name", "value").agg(F.count(F.lit(1)).alias("m"))
    )
    feed = lines.groupBy("value").agg(F.count(F.lit(1)).alias("k"))
    surplus = (
        listed.join(feed, "value", "left")
        .select("list_name", "value", (F.col("m") - F.coalesce(F.col("k"), F.lit(0))).alias("extra"))
        .where(F.col("extra") > 0)
    )
    return _repeat_rows(surplus, "extra").select("list_name", "value")


def _repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row ``times`` times, generated in blocks so that no array grows with the count."""
    block = 10_000
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.expr(f"({times} - 1) div {block}"))))
    size = F.least(F.lit(block), F.col(times) - F.col("_block") * block)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop("_block", "_copy")


def unlisted_duplicates(lists: DataFrame, lines: DataFrame, prefix: str = "dup_list_") -> DataFrame:
    """For each list named ``prefix*``: found duplicate lines the list lacks."""
    return lists_lacking(duplicate_lines(lines), lists, prefix)


def lists_lacking(found: DataFrame, lists: DataFrame, prefix: str = "dup_list_") -> DataFrame:
    """``list_name, value`` for each list named ``prefix*`` and each value of ``found`` (all distinct) it lacks.

    Each found duplicate carries the set of lists naming it (at most the number
    of lists); the lists it is missing from are the difference with the set of
    all list names, read as a scalar subquery.  No cross product is formed.
    """
    chosen = lists.where(F.col("list_name").startswith(prefix))
    all_names = chosen.agg(F.array_sort(F.collect_set("list_name"))).scalar()
    naming = chosen.groupBy("value").agg(F.collect_set("list_name").alias("_named"))
    missing = found.select("value").join(naming, "value", "left").select(
        "value", F.array_except(all_names, F.coalesce(F.col("_named"), F.array().cast("array<string>"))).alias("_missing")
    )
    return missing.select(F.explode("_missing").alias("list_name"), "value")


def listed_not_duplicates(lists: DataFrame, lines: DataFrame, prefix: str = "dup_list_") -> DataFrame:
    """The reverse check: a value listed m times is reported m - 1 times if it is a
    found duplicate and m times otherwise."""
    found = duplicate_lines(lines).select("value", F.lit(1).alias("_dup"))
    listed = (
        lists.where(F.col("list_name").startswith(prefix))
        .groupBy("list_name", "value").agg(F.count(F.lit(1)).alias("m"))
    )
    extra = listed.join(found, "value", "left").select(
        "list_name", "value", (F.col("m") - F.coalesce(F.col("_dup"), F.lit(0))).alias("extra")
    ).where(F.col("extra") > 0)
    return _repeat_rows(extra, "extra").select("list_name", "value")
