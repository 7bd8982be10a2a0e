"""Location pings to stays, visits and dwell statistics.

Definitions
-----------
* Rows with equal ``id`` are one ping; pings without a subscriber or a time are
  left out.  Each subscriber's pings are ordered by time, then id.
* A ping's *stay* runs from its time to the subscriber's next ping, or to the
  *horizon* for the last ping.  Minutes are whole seconds / 60, both ends
  truncated to the second.  The horizon is either given or the latest kept ping.
* A *visit* is a maximal run of a subscriber's consecutive pings at one
  location (null equal to null); visits are numbered 0, 1, 2, ...
* Feed-order runs label same-location runs in global row-id order across all
  subscribers, the alternative visit rule of the original SQL report.

Scale
-----
A window partitioned by subscriber would put a subscriber that holds a large
share of all pings into one task.  ``ping_sequence`` instead windows within
(subscriber, time bucket) and stitches bucket boundaries together through a
small per-bucket summary table (one row per subscriber and bucket), the
segmented-scan pattern.  Buckets adapt to the data: subscribers with more
than ``target_rows`` pings (or more than 1/``max_heavy`` of all pings) are cut
into time buckets of about ``target_rows`` pings each, by their row counts; every
other subscriber is one bucket.  One job counts the pings first: where nobody has so
many, plain windows by subscriber do, with one scan and one shuffle.  Feed-order ranks use id buckets and running offsets
in the same way, so no step runs a window over all rows in one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.times import epoch_seconds
from cellscope.sinks.writers import written

SUB, TS, LOC, ID = "sub_id", "start_date_time", "location_id", "id"

DEFAULT_TARGET_ROWS = 1_000_000
DEFAULT_MAX_HEAVY = 100_000
DEFAULT_ID_BUCKET = 1 << 20
ID_GROUP_BITS = 22
SLICE_SECONDS = 60


# --------------------------------------------------------------------------- pings


def kept_pings(pings: DataFrame) -> DataFrame:
    """One row per ping id, without pings lacking a subscriber or a time.

    Rows sharing an id are whole-row copies, so a plain ``distinct`` keeps one
    per id; it aggregates map-side in a hash table before the shuffle.
    """
    return (
        pings.select(ID, SUB, TS, LOC)
        .where(F.col(SUB).isNotNull() & F.col(TS).isNotNull())
        .distinct()
    )


def latest_ping_time(pings: DataFrame) -> DataFrame:
    """The latest non-null ping time over the whole table, whatever sub_id holds."""
    return pings.agg(F.max(TS).alias("latest"))


def data_horizon(pings: DataFrame) -> Column:
    """The latest time among kept pings, as a scalar subquery column."""
    return (
        pings.where(F.col(SUB).isNotNull() & F.col(TS).isNotNull())
        .agg(F.max(TS).alias("horizon"))
        .scalar()
    )


def horizon_column(pings: DataFrame, horizon=None) -> Column:
    """``horizon=None`` ends last stays at the latest kept ping; otherwise a
    wall-clock time (text or ``datetime``) used as given."""
    if horizon is None:
        return data_horizon(pings)
    return F.lit(str(horizon)).cast("timestamp_ntz")


# ------------------------------------------------------------- segmented neighbours


def segmented_neighbours(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list,
    carry: list,
    run_col: str | None = None,
    breaks=None,
) -> DataFrame:
    """Previous and next row values within ``key`` in ``order`` order, computed
    without ever holding a whole key in one task.

    ``bucket`` must be non-decreasing along ``order`` within a key (a time
    bucket of the ordering time, for instance).  Rows are windowed within
    (key, bucket); the first and last row of every bucket go to a summary table
    with one row per (key, bucket), which is windowed per key to find each
    bucket's neighbouring rows and joined back.  Without a column ``bucket`` every
    key is small enough for a window of its own.

    Adds, for every column c in ``carry``: ``prev_c`` and ``next_c``; and
    ``has_prev``/``has_next``.  With ``run_col``, also ``run``: the number of
    value changes of ``run_col`` (null-safe) up to and including the row, so
    consecutive equal values share a run number starting at 0.  ``breaks``
    generalises this: a function of (current, previous), each a mapping from
    carried column name to Column, that is true where a new run starts.
    """
    if run_col is not None and breaks is None:
        def breaks(cur, prev):
            return ~cur[run_col].eqNullSafe(prev[run_col])
    cut = bucket in df.columns
    w = Window.partitionBy(key, *([bucket] if cut else [])).orderBy(*order)
    d = df.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in carry],
    )
    numbered = breaks is not None
    if numbered:
        here = {c: F.col(c) for c in carry}
        before = {c: F.col(f"_lp_{c}") for c in carry}
        d = d.withColumn(
            "_chg",
            F.when((F.col("_pos") > 1) & breaks(here, before), 1).otherwise(0),
        ).withColumn("_cum", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    if not cut:
        out = [F.col(f"_lp_{c}").alias(f"prev_{c}") for c in carry] + [F.col(f"_ln_{c}").alias(f"next_{c}") for c in carry]
        out += [(F.col("_pos") > 1).alias("has_prev"), (~F.col("_is_last")).alias("has_next")]
        return d.select(*df.columns, *out, *([F.col("_cum").cast("long").alias("run")] if numbered else []))

    order_key = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c).alias(c) for c in carry])
    seg_aggs = [F.min_by(values, order_key).alias("_first"), F.max_by(values, order_key).alias("_lastv")]
    if numbered:
        seg_aggs.append(F.sum("_chg").alias("_local_changes"))
    seg = d.groupBy(key, bucket).agg(*seg_aggs)

    ws = Window.partitionBy(key).orderBy(bucket)
    prev_last = F.lag("_lastv").over(ws)
    seg_cols = [key, bucket, prev_last.alias("_prev_seg"), F.lead("_first").over(ws).alias("_next_seg")]
    if numbered:
        # The bucket's first row may start a new run against the previous bucket's last row.
        first = {c: F.col("_first")[c] for c in carry}
        last = {c: prev_last[c] for c in carry}
        first_chg = F.when(prev_last.isNotNull() & breaks(first, last), 1)
        seg_cols += [first_chg.otherwise(0).alias("_first_chg"), "_local_changes"]
    seg = seg.select(*seg_cols)
    if numbered:
        seg = seg.withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_local_changes") + F.col("_first_chg")).over(
                    ws.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        ).drop("_local_changes")

    j = d.join(seg, [key, bucket], "inner")
    first_in_bucket = F.col("_pos") == 1
    out = list(df.columns)
    out += [F.when(first_in_bucket, F.col("_prev_seg")[c]).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}") for c in carry]
    out += [F.when(F.col("_is_last"), F.col("_next_seg")[c]).otherwise(F.col(f"_ln_{c}")).alias(f"next_{c}") for c in carry]
    out += [
        (~first_in_bucket | F.col("_prev_seg").isNotNull()).alias("has_prev"),
        (~F.col("_is_last") | F.col("_next_seg").isNotNull()).alias("has_next"),
    ]
    if numbered:
        out.append((F.col("_offset") + F.col("_first_chg") + F.col("_cum")).cast("long").alias("run"))
    return j.select(*out)


def _count_up_to(starts: Column, value: Column, longest: int) -> Column:
    """How many of the ascending array ``starts`` (at most ``longest`` long) are <= ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(longest.bit_length()))])
    return F.aggregate(
        steps, F.lit(0),
        lambda found, step: F.when(F.get(starts, found + step - 1) <= value, found + step).otherwise(found),
    )


def adaptive_buckets(df: DataFrame, key: str, sec: str, target_rows: int = DEFAULT_TARGET_ROWS,
                     max_heavy: int = DEFAULT_MAX_HEAVY, stats_from: DataFrame | None = None) -> DataFrame:
    """Adds ``_b``, a time bucket of ``sec`` within ``key``, if any key is heavy: 0 for ordinary keys.
    Heavy keys (more than size = max(target_rows, rows / max_heavy) rows) are cut by
    their rows, not by their time span: rows are counted per minute, and a bucket
    ends with the minute that fills it.  A bucket so holds at most ``size`` rows and one minute,
    whatever stray times the key has.

    Fewer than ``max_heavy`` keys are heavy and all their buckets together are fewer
    than twice that, so both tables have a proven size bound and are broadcast.
    Buckets only shape the work, never the result, so ``stats_from`` (columns
    ``key`` and ``sec``) may supply cheaper, approximate counts, such as rows
    before deduplication.
    """
    source = df if stats_from is None else stats_from
    per_key = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total, most = per_key.agg(F.sum("_n"), F.max("_n")).first()
    size = max(int(target_rows), -(-(total or 0) // int(max_heavy)))
    if (most or 0) <= size:
        return df
    heavy = per_key.where(F.col("_n") > size).select(key)
    minutes = (
        source.join(F.broadcast(heavy), key)
        .groupBy(key, (F.floor(F.col(sec) / SLICE_SECONDS) * SLICE_SECONDS).alias("_start"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    earlier = Window.partitionBy(key).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / size)
    starts = (
        minutes.select(key, "_start", filled.alias("_filled"))
        .groupBy(key, "_filled").agg(F.min("_start").alias("_start"))
        .groupBy(key).agg(F.array_sort(F.collect_list("_start")).alias("_starts"))
    )
    bucket = _count_up_to(F.col("_starts"), F.col(sec), 2 * int(max_heavy))
    return (
        df.join(F.broadcast(starts), key, "left")
        .withColumn("_b", F.when(F.col("_starts").isNull(), F.lit(0)).otherwise(bucket).cast("long"))
        .drop("_starts")
    )


def bucket_key(df: DataFrame, key: str) -> list:
    """What a window over part of a key's rows is partitioned by, after ``adaptive_buckets``."""
    return [key, "_b"] if "_b" in df.columns else [key]


def ping_sequence(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Kept pings with their neighbours in subscriber order.

    Columns: id, sub_id, start_date_time, location_id, sec (epoch seconds of the
    time, truncated), prev_sec, prev_location_id, has_prev, next_start_date_time,
    next_sec, has_next and visit (0-based visit number within the subscriber).

    Copies of a ping share (subscriber, bucket), so deduplication and the
    bucket window share one shuffle.
    """
    base = (
        pings.select(ID, SUB, TS, LOC)
        .where(F.col(SUB).isNotNull() & F.col(TS).isNotNull())
        .withColumn("sec", epoch_seconds(TS))
    )
    base = adaptive_buckets(base, SUB, "sec", target_rows)
    base = base.repartition(*bucket_key(base, SUB)).distinct()
    seq = segmented_neighbours(base, SUB, "_b", [TS, ID], [TS, "sec", LOC], run_col=LOC)
    return seq.select(
        ID, SUB, TS, LOC, "sec",
        "prev_sec", F.col(f"prev_{LOC}").alias("prev_location_id"), "has_prev",
        F.col(f"next_{TS}").alias("next_start_date_time"), "next_sec", "has_next",
        F.col("run").alias("visit"),
    )


# ------------------------------------------------------------------- stays & visits


def stays(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Every kept ping with its stay: arrive_at, leave_at (next ping or the
    horizon), stay_seconds and stay_minutes, plus its visit number.
    A last ping after a given horizon gets a negative stay."""
    h = horizon_column(pings, horizon)
    seq = ping_sequence(pings, target_rows)
    leave = F.when(F.col("has_next"), F.col("next_start_date_time")).otherwise(h)
    leave_sec = F.when(F.col("has_next"), F.col("next_sec")).otherwise(epoch_seconds(h))
    return seq.select(
        ID, SUB, LOC, "visit",
        F.col(TS).alias("arrive_at"),
        leave.alias("leave_at"),
        (leave_sec - F.col("sec")).alias("stay_seconds"),
    ).withColumn("stay_minutes", F.col("stay_seconds") / F.lit(60.0))


def subscriber_visits(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each kept ping with its visit number (0, 1, 2, ... per subscriber)."""
    return ping_sequence(pings, target_rows).select(ID, SUB, LOC, TS, F.col("visit").cast("long").alias("visit"))


def visit_seconds(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per visit: sub_id, visit, location_id and seconds (sum of its stays)."""
    return (
        stays(pings, horizon, target_rows)
        .groupBy(SUB, "visit", LOC)
        .agg(F.sum("stay_seconds").alias("seconds"))
    )


def visit_durations(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per visit with its length in minutes."""
    return visit_seconds(pings, horizon, target_rows).select(
        SUB, F.col("visit").cast("long").alias("visit"), LOC, (F.col("seconds") / F.lit(60.0)).alias("minutes")
    )


def dwell_statistics(visits: DataFrame, ordered: bool = True) -> DataFrame:
    """Total, longest and shortest visit minutes per subscriber and location,
    ordered by subscriber then location.  Seconds are summed exactly and
    divided once, so the result does not depend on summation order."""
    stats = (
        visits.groupBy(SUB, LOC)
        .agg(F.sum("seconds").alias("t"), F.max("seconds").alias("mx"), F.min("seconds").alias("mn"))
        .select(
            SUB, LOC,
            (F.col("t") / F.lit(60.0)).alias("total_duration"),
            (F.col("mx") / F.lit(60.0)).alias("max_consecutive_duration"),
            (F.col("mn") / F.lit(60.0)).alias("min_consecutive_duration"),
        )
    )
    return stats.orderBy(SUB, LOC) if ordered else stats


def stays_with_feed_runs(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS,
                         id_bucket: int = DEFAULT_ID_BUCKET) -> DataFrame:
    """Every stay with both labels: its visit, and its feed-order run ``group_id``.  Stays are
    worked out once; runs are counted over the same table."""
    st = written(stays(pings, horizon, target_rows).select(ID, SUB, LOC, "visit", "stay_seconds"), "stays")
    return with_feed_runs(st, id_bucket)


def location_dwell(pings: DataFrame, horizon=None, visits: str = "subscriber",
                   target_rows: int = DEFAULT_TARGET_ROWS,
                   id_bucket: int = DEFAULT_ID_BUCKET, ordered: bool = True) -> DataFrame:
    """Dwell statistics under either visit rule: ``"subscriber"`` (runs of a
    subscriber's consecutive pings) or ``"feed_order"`` (runs in global id order)."""
    if visits == "subscriber":
        return dwell_statistics(visit_seconds(pings, horizon, target_rows), ordered)
    if visits == "feed_order":
        v = stays_with_feed_runs(pings, horizon, target_rows, id_bucket).groupBy(SUB, LOC, "group_id").agg(
            F.sum("stay_seconds").alias("seconds"))
        return dwell_statistics(v, ordered)
    raise ValueError(f"unknown visit rule {visits!r}; use 'subscriber' or 'feed_order'")


# ------------------------------------------------------------------ feed-order runs


def _rows_before(counts: DataFrame, within: list) -> DataFrame:
    """``_before`` for every id bucket ``_ib``: rows in smaller buckets with equal ``within``.

    Buckets are summed in groups first, then within a group.  However sparse 64-bit ids are,
    a window sees at most 2^21 groups or 2^22 buckets (with the default bucket of 2^20 ids)."""
    earlier = (Window.unboundedPreceding, -1)
    grouped = counts.withColumn("_ig", F.shiftright("_ib", ID_GROUP_BITS))
    groups = grouped.groupBy(*within, "_ig").agg(F.sum("n").alias("_gn")).select(
        *within, "_ig", F.sum("_gn").over(Window.partitionBy(*within).orderBy("_ig").rowsBetween(*earlier)).alias("_g"),
    )
    inside = F.sum("n").over(Window.partitionBy(*within, "_ig").orderBy("_ib").rowsBetween(*earlier))
    return (
        grouped.withColumn("_i", inside).join(groups, [*within, "_ig"])
        .select(*within, "_ib", (F.coalesce("_g", F.lit(0)) + F.coalesce("_i", F.lit(0))).alias("_before"))
    )


def with_feed_runs(kept: DataFrame, id_bucket: int = DEFAULT_ID_BUCKET) -> DataFrame:
    """``kept`` (one row per ping) with group_id = (rank by id among all its pings) - (rank by id
    among those at the same location).  Identifies a run only together with location_id.

    Ranks are computed within id buckets of at most ``id_bucket`` ids and offset
    by running counts of earlier buckets, so no window spans the whole table.
    """
    placed = kept.select(
        "*", F.expr(f"{ID} div {int(id_bucket)}").alias("_ib"),
        # The location as a key that is never null.
        F.coalesce(F.concat(F.lit("="), LOC), F.lit("")).alias("_at"),
    )
    ranked = placed.select(
        "*",
        F.row_number().over(Window.partitionBy("_ib").orderBy(ID)).alias("_r_all"),
        F.row_number().over(Window.partitionBy("_ib", "_at").orderBy(ID)).alias("_r_at"),
    )
    per_place = written(placed.groupBy("_at", "_ib").agg(F.count(F.lit(1)).alias("n")), "feed_counts")
    before = _rows_before(per_place.groupBy("_ib").agg(F.sum("n").alias("n")), [])
    before_at = _rows_before(per_place, ["_at"]).withColumnRenamed("_before", "_before_at")
    rank = F.col("_before") + F.col("_r_all")
    rank_at = F.col("_before_at") + F.col("_r_at")
    offsets = before_at.join(before, "_ib")
    return ranked.join(offsets, ["_at", "_ib"]).select(*kept.columns, (rank - rank_at).cast("long").alias("group_id"))


def feed_order_runs(pings: DataFrame, id_bucket: int = DEFAULT_ID_BUCKET) -> DataFrame:
    """Kept pings with the run each belongs to in feed order; see ``with_feed_runs``."""
    return with_feed_runs(kept_pings(pings).select(ID, SUB, LOC), id_bucket)


# ------------------------------------------------------------------------- gaps


def previous_ping_gaps(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each kept ping with whole seconds since the subscriber's previous ping
    (null for the first)."""
    seq = ping_sequence(pings, target_rows)
    return seq.select(
        ID, SUB, LOC, TS,
        F.when(F.col("has_prev"), F.col("sec") - F.col("prev_sec")).cast("long").alias("gap_seconds"),
    )


def location_gap_totals(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Minutes of gaps per subscriber and the location of the later ping."""
    return gap_totals(previous_ping_gaps(pings, target_rows))


def gap_totals(gaps: DataFrame) -> DataFrame:
    return (
        gaps.where(F.col("gap_seconds").isNotNull())
        .groupBy(SUB, LOC)
        .agg((F.sum("gap_seconds") / F.lit(60.0)).alias("minutes"))
    )


# ------------------------------------------------------------- derived statistics


def location_visit_stats(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per location: distinct visitors, visits and total dwell minutes."""
    return (
        visit_seconds(pings, horizon, target_rows)
        .groupBy(LOC)
        .agg(
            F.count_distinct(SUB).alias("visitors"),
            F.count(F.lit(1)).alias("visits"),
            (F.sum("seconds") / F.lit(60.0)).alias("total_minutes"),
        )
    )


def subscriber_mobility_profile(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per subscriber: locations visited (null counts as one), visits, total minutes
    and the location with the most dwell time (ties to the smaller text, null last)."""
    per_loc = (
        visit_seconds(pings, horizon, target_rows)
        .groupBy(SUB, LOC)
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("seconds").alias("seconds"))
    )
    pick = F.struct((-F.col("seconds")).alias("k0"), F.col(LOC).isNull().alias("k1"), F.col(LOC).alias("k2"))
    return per_loc.groupBy(SUB).agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("visits").cast("long").alias("visits"),
        (F.sum("seconds") / F.lit(60.0)).alias("total_minutes"),
        F.min(pick)["k2"].alias("top_location"),
    )


def location_transitions(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Moves between consecutive visits: the first ping of every visit but a
    subscriber's first records a move from the previous ping's location."""
    seq = ping_sequence(pings, target_rows)
    moves = seq.where(F.col("has_prev") & ~F.col(LOC).eqNullSafe(F.col("prev_location_id")))
    return moves.groupBy(F.col("prev_location_id").alias("from_location"), F.col(LOC).alias("to_location")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct(SUB).alias("subscribers")
    )


def wall_clock_hour(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def hourly_location_presence(pings: DataFrame) -> DataFrame:
    """Pings and distinct subscribers per location and wall-clock hour."""
    return (
        kept_pings(pings)
        .groupBy(LOC, wall_clock_hour(TS).alias("hour"))
        .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct(SUB).alias("subscribers"))
    )


def duplicate_pings(pings: DataFrame) -> DataFrame:
    """Ids delivered in two or more rows, with their number of rows."""
    return (
        pings.groupBy(ID).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def out_of_order_pings(pings: DataFrame, id_bucket: int = DEFAULT_ID_BUCKET) -> DataFrame:
    """Pings earlier in time than some ping of the same subscriber with a smaller id,
    with latest_before, the greatest time among that subscriber's smaller ids.

    The running maximum is computed within (subscriber, id bucket) and combined
    with the maxima of earlier buckets from a per-bucket summary table.
    """
    kept = kept_pings(pings).withColumn("_ib", F.expr(f"{ID} div {int(id_bucket)}"))
    w = Window.partitionBy(SUB, "_ib").orderBy(ID).rowsBetween(Window.unboundedPreceding, -1)
    local = kept.withColumn("_local_max", F.max(TS).over(w))
    seg = kept.groupBy(SUB, "_ib").agg(F.max(TS).alias("_bmax"))
    seg = seg.select(
        SUB, "_ib",
        F.max("_bmax").over(Window.partitionBy(SUB).orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_max"),
    )
    j = local.join(seg, [SUB, "_ib"])
    latest_before = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    return j.where(F.col(TS) < latest_before).select(ID, SUB, TS, latest_before.alias("latest_before"))


def cell_location_conflicts(pings: DataFrame) -> DataFrame:
    """Cells whose pings carry two or more distinct location texts (null counts)."""
    per = pings.select(ID, "cell_id", LOC).where(F.col("cell_id").isNotNull()).distinct()
    return (
        per.groupBy("cell_id")
        .agg(F.count_distinct(F.struct(LOC)).alias("locations"), F.count(F.lit(1)).alias("pings"))
        .where(F.col("locations") >= 2)
    )


def visit_rule_differences(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS,
                           id_bucket: int = DEFAULT_ID_BUCKET) -> DataFrame:
    """(subscriber, location) pairs whose longest or shortest visit differs between
    the per-subscriber and the feed-order visit rule."""
    labelled = written(stays_with_feed_runs(pings, horizon, target_rows, id_bucket), "labelled_stays")

    def dwell(label):
        return dwell_statistics(labelled.groupBy(SUB, LOC, label).agg(F.sum("stay_seconds").alias("seconds")), ordered=False)

    a, b = dwell("visit"), dwell("group_id")
    a = a.select(SUB, LOC, F.col("max_consecutive_duration").alias("max_by_subscriber"),
                 F.col("min_consecutive_duration").alias("min_by_subscriber"))
    b = b.select(F.col(SUB).alias("_s"), F.col(LOC).alias("_l"),
                 F.col("max_consecutive_duration").alias("max_by_feed_order"),
                 F.col("min_consecutive_duration").alias("min_by_feed_order"))
    j = a.join(b, (a[SUB] == b["_s"]) & a[LOC].eqNullSafe(b["_l"]))
    return j.where(
        (F.col("max_by_subscriber") != F.col("max_by_feed_order"))
        | (F.col("min_by_subscriber") != F.col("min_by_feed_order"))
    ).select(SUB, LOC, "max_by_subscriber", "min_by_subscriber", "max_by_feed_order", "min_by_feed_order")


def location_peak_hour(pings: DataFrame) -> DataFrame:
    """Per location: the clock hour of day (0-23) with the most kept pings over
    the whole feed (ties to the earlier hour), its pings and the location's total."""
    per_hour = kept_pings(pings).groupBy(LOC, F.hour(TS).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    pick = F.struct((-F.col("n")).alias("k0"), F.col("hour").alias("k1"))
    return per_hour.groupBy(LOC).agg(
        F.min(pick)["k1"].alias("peak_hour"),
        F.max("n").alias("peak_pings"),
        F.sum("n").alias("pings"),
    )


DAY_SECONDS = 86400


def daily_location_dwell(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Minutes per subscriber, location and calendar day, every stay split at
    midnight, so a subscriber's days add up to its dwell total.  Only days that
    receive time appear."""
    st = stays(pings, horizon, target_rows).select(
        SUB, LOC, epoch_seconds("arrive_at").alias("a"), "stay_seconds"
    ).where(F.col("stay_seconds") > 0).withColumn("l", F.col("a") + F.col("stay_seconds"))
    first_day = F.floor(F.col("a") / DAY_SECONDS)
    last_day = F.floor((F.col("l") - 1) / DAY_SECONDS)
    days = st.select(SUB, LOC, "a", "l", F.explode(F.sequence(first_day, last_day)).alias("d"))
    overlap = F.least(F.col("l"), (F.col("d") + 1) * DAY_SECONDS) - F.greatest(F.col("a"), F.col("d") * DAY_SECONDS)
    return days.groupBy(SUB, LOC, F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        (F.sum(overlap) / F.lit(60.0)).alias("minutes")
    )


def cell_handover_counts(pings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Handovers between consecutive cells of a subscriber (pings ordered by time,
    then id; a null cell is a cell of its own): one row per ordered pair
    (from_cell, to_cell) with handovers and distinct subscribers."""
    base = (
        pings.select(ID, SUB, TS, "cell_id")
        .where(F.col(SUB).isNotNull() & F.col(TS).isNotNull())
        .withColumn("sec", epoch_seconds(TS))
    )
    base = adaptive_buckets(base, SUB, "sec", target_rows)
    base = base.repartition(*bucket_key(base, SUB)).distinct()
    seq = segmented_neighbours(base, SUB, "_b", [TS, ID], ["cell_id"])
    moves = seq.where(F.col("has_prev") & ~F.col("cell_id").eqNullSafe(F.col("prev_cell_id")))
    return moves.groupBy(F.col("prev_cell_id").alias("from_cell"), F.col("cell_id").alias("to_cell")).agg(
        F.count(F.lit(1)).alias("handovers"), F.count_distinct(SUB).alias("subscribers")
    )


def location_revisit_intervals(pings: DataFrame, horizon=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per subscriber and location visited more than once: returns (visits after
    the first) and the minutes between leaving a visit and the start of the next
    visit to the same location - shortest, mean and longest.  Visits come from
    ``stays``; a visit leaves when its last stay ends."""
    visits = stays(pings, horizon, target_rows).groupBy(SUB, "visit", LOC).agg(
        F.min(epoch_seconds("arrive_at")).alias("_s"),
        F.max(epoch_seconds("arrive_at") + F.col("stay_seconds")).alias("_e"),
    ).withColumn("_k", F.to_json(F.struct(F.col(SUB).alias("s"), F.col(LOC).alias("l"))))
    # Buckets take several looks at the visits, which are worked out once.
    visits = written(visits, "revisit_visits")
    seq = segmented_neighbours(
        adaptive_buckets(visits, "_k", "_s", target_rows), "_k", "_b", ["_s", "visit"], ["_e"]
    )
    gaps = seq.where("has_prev").select(SUB, LOC, ((F.col("_s") - F.col("prev__e")) / F.lit(60.0)).alias("gap"))
    return gaps.groupBy(SUB, LOC).agg(
        F.count(F.lit(1)).alias("returns"),
        F.min("gap").alias("min_minutes"),
        F.avg("gap").alias("mean_minutes"),
        F.max("gap").alias("max_minutes"),
    )
