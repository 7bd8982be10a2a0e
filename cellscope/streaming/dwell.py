"""Dwell statistics kept current as pings land, late pings included.

Pings are cut into segments of one subscriber and one clock hour.  Each
micro-batch stores its pings (partitioned by day), then recomputes only the
segments it touched: the runs of same-location pings inside each segment,
with the stays between pings of the segment.  Late pings touch the segments
they fall into, so the work of a micro-batch follows the data it brings (and
the days it reaches back to), not the history of the feed.

The dwell table composes segments when it is read: the segments of a
subscriber, in time order, are joined at their boundaries (a stay from a
segment's last ping to the next segment's first, and a run continuing across
the boundary when the location is the same).  Visit numbers come from running
offsets over a per-segment summary, so a busy subscriber is never gathered in
one task.  Last stays end at the latest ping of all micro-batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.times import epoch_seconds
from cellscope.operators import mobility as M
from cellscope.streaming.batch_table import batch_committed, read_batches, start_batches, write_batch

SUB, TS, LOC, ID = "sub_id", "start_date_time", "location_id", "id"
SEGMENT_SECONDS = 3600


def _segment(sec: Column, segment_seconds: int) -> Column:
    return F.floor(sec / F.lit(int(segment_seconds))).cast("long")


def segment_runs(pings: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Runs of same-location pings within each (subscriber, segment): run number
    within the segment, location, closed_seconds (stays between consecutive
    pings of the run inside the segment), first_sec and last_sec."""
    kept = (
        pings.where(F.col(SUB).isNotNull() & F.col(TS).isNotNull())
        .select(ID, SUB, TS, LOC, epoch_seconds(TS).alias("sec"))
        .withColumn("seg", _segment(F.col("sec"), segment_seconds))
        .repartition(SUB, "seg")
        .distinct()
    )
    w = Window.partitionBy(SUB, "seg").orderBy(TS, ID)
    seq = kept.select(
        SUB, "seg", TS, ID, LOC, "sec",
        F.lead("sec").over(w).alias("next_sec"),
        F.when(F.row_number().over(w) == 1, 0)
        .when(~F.col(LOC).eqNullSafe(F.lag(LOC).over(w)), 1).otherwise(0).alias("chg"),
    ).withColumn("run", F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A ping's stay (to the next ping) belongs to the ping's run; the last ping's
    # stay leaves the segment and is added when segments are joined.
    return seq.groupBy(SUB, "seg", "run", LOC).agg(
        F.sum(F.coalesce(F.col("next_sec") - F.col("sec"), F.lit(0))).alias("closed_seconds"),
        F.min("sec").alias("first_sec"),
        F.max("sec").alias("last_sec"),
    )


def process_ping_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                       segment_seconds: int = SEGMENT_SECONDS) -> None:
    """Commit one micro-batch: its pings, its latest ping time, then the runs of
    every segment it touched.  Steps already committed are skipped, so a
    replayed batch changes nothing."""
    if batch_committed(spark, f"{root}/segments", batch_id):
        return
    pings = batch.select(ID, SUB, TS, "cell_id", LOC).withColumn("day", F.to_date(TS))
    write_batch(pings, f"{root}/pings", batch_id, partition_by=["day"])
    history = read_batches(spark, f"{root}/pings")
    kept = history.where((F.col("batch_id") == batch_id) & F.col(SUB).isNotNull() & F.col(TS).isNotNull())
    write_batch(kept.agg(F.max(TS).alias("latest")), f"{root}/latest", batch_id)
    touched = kept.select(
        SUB, "day", _segment(epoch_seconds(TS), segment_seconds).alias("seg")
    ).distinct()
    history = history.withColumn("seg", _segment(epoch_seconds(TS), segment_seconds))
    # The day is a partition column, so only the folders of the days touched are read.
    days = [r.day for r in touched.select("day").distinct().collect()]
    scope = history.where(F.col("day").isin(days)).join(touched, [SUB, "day", "seg"], "left_semi")
    write_batch(segment_runs(scope, segment_seconds), f"{root}/segments", batch_id)


def start_dwell_stream(ping_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                       processing_time: str = "1 minute", segment_seconds: int = SEGMENT_SECONDS):
    spark = ping_stream.sparkSession
    return start_batches(ping_stream, lambda df, batch_id: process_ping_batch(spark, df, batch_id, root, segment_seconds),
                         checkpoint, available_now, processing_time=processing_time)


def compose_visits(runs: DataFrame, horizon_sec: Column) -> DataFrame:
    """Visits (sub_id, visit, location_id, seconds) from the current runs of every
    segment, joined across segment boundaries and closed at the horizon."""
    seg = runs.groupBy(SUB, "seg").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min_by(F.col(LOC), F.col("run")).alias("first_loc"),
        F.max_by(F.col(LOC), F.col("run")).alias("last_loc"),
        F.min("first_sec").alias("seg_first"),
        F.max("last_sec").alias("seg_last"),
    )
    ws = Window.partitionBy(SUB).orderBy("seg")
    first_chg = F.when(
        F.lag("seg").over(ws).isNotNull() & ~F.col("first_loc").eqNullSafe(F.lag("last_loc").over(ws)), 1
    ).otherwise(0)
    seg = seg.select(
        SUB, "seg", "n_runs",
        first_chg.alias("first_chg"),
        F.lead("seg_first").over(ws).alias("next_first"),
    ).withColumn(
        "offset",
        F.coalesce(
            F.sum(F.col("n_runs") - 1 + F.col("first_chg")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    j = runs.join(seg, [SUB, "seg"])
    is_last = F.col("run") == F.col("n_runs") - 1
    tail = F.when(is_last, F.coalesce(F.col("next_first"), horizon_sec) - F.col("last_sec")).otherwise(0)
    return (
        j.select(
            SUB, LOC,
            (F.col("offset") + F.col("first_chg") + F.col("run")).alias("visit"),
            (F.col("closed_seconds") + tail).alias("seconds"),
        )
        .groupBy(SUB, "visit", LOC)
        .agg(F.sum("seconds").alias("seconds"))
    )


def current_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """The runs of every segment as last recomputed."""
    runs = read_batches(spark, f"{root}/segments")
    if runs is None:
        return None
    newest = runs.groupBy(SUB, "seg").agg(F.max("batch_id").alias("batch_id"))
    return runs.join(newest, [SUB, "seg", "batch_id"])


def dwell_table(spark: SparkSession, root: str) -> DataFrame:
    """Dwell statistics per subscriber and location, ordered by subscriber then
    location; last stays end at the latest kept ping of all micro-batches."""
    runs = current_runs(spark, root)
    latest = read_batches(spark, f"{root}/latest")
    if runs is None or latest is None:
        return spark.createDataFrame([], "sub_id string, location_id string, total_duration double, "
                                         "max_consecutive_duration double, min_consecutive_duration double")
    horizon = epoch_seconds(latest.agg(F.max("latest")).scalar())
    return M.dwell_statistics(compose_visits(runs, horizon))
