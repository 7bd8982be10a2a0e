"""Usage sessions, reported as they close.

A subscriber's session goes on while each record starts at most ``gap`` seconds after the latest
end before it. Records may arrive up to ``lateness`` seconds behind the latest start of earlier
micro-batches; later ones are set aside. A session closes once no record that is still awaited
could join it. What is kept between micro-batches is one row for each open session and a
fingerprint of each record that a copy could still follow.

Every table is written once for a micro-batch and in a fixed order, so that a replay after a stop
repeats only what is missing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.numbers import whole_long
from cellscope.functions.times import epoch_seconds, usage_wall_time
from cellscope.operators.quality import distinct_valid_records
from cellscope.schemas import USAGE_COLUMNS
from cellscope.sinks.writers import written
from cellscope.streaming.batch_table import batch_committed, current_version, read_batches, start_batches, write_batch

SID = "SubscriberId"
GAP_SECONDS = 1800
LATENESS_SECONDS = 7 * 86400
DAY_SECONDS = 86400

SESSION = f"{SID} string, first long, last long, records long, bytes decimal(38,0)"


def merge_sessions(pieces: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Sessions from records or parts of sessions (``SubscriberId, first, last, records, bytes``, times in seconds).

    Pieces that begin less than ``gap`` seconds apart belong together, so each slot of that length
    becomes one piece first, and a busy subscriber leaves few rows to put in order.
    """
    joined = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"),
              F.sum("bytes").cast("decimal(38,0)").alias("bytes")]
    slots = pieces.groupBy(SID, F.floor(F.col("first") / gap).alias("_slot")).agg(*joined)
    in_order = Window.partitionBy(SID).orderBy("first")
    ended = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = slots.withColumn("_new", F.when(F.col("first") > ended + gap, 1).otherwise(0))
    numbered = apart.withColumn("_session", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(SID, "_session").agg(*joined).drop("_session")


def _timed(records: DataFrame) -> DataFrame:
    """Distinct valid records with a readable start, as pieces with the record's fingerprint."""
    first, last = (epoch_seconds(usage_wall_time(c)) for c in ("StartTime", "EndTime"))
    return distinct_valid_records(records).select(
        *USAGE_COLUMNS,
        first.alias("first"), F.greatest(first, F.coalesce(last, first)).alias("last"), F.lit(1).cast("long").alias("records"),
        whole_long("TotalBytes").cast("decimal(38,0)").alias("bytes"),
        F.unhex(F.md5(F.to_json(F.struct(*USAGE_COLUMNS)))).alias("record"),
    ).where("first is not null")


def add_batch(batch: DataFrame, batch_id: int, root: str, gap: int = GAP_SECONDS, lateness: int = LATENESS_SECONDS) -> None:
    """Add one micro-batch of usage records to the session tables under ``root``."""
    spark = batch.sparkSession
    if batch_committed(spark, f"{root}/progress", batch_id):
        return
    progress = read_batches(spark, f"{root}/progress")
    latest = None if progress is None else progress.agg(F.max("latest")).first()[0]
    is_late = F.lit(False) if latest is None else F.col("first") < latest - lateness
    # All fields of a record are kept only where it is set aside.
    records = written(_timed(batch).select(
        SID, "first", "last", "records", "bytes", "record", F.floor(F.col("first") / DAY_SECONDS).alias("day"),
        F.when(is_late, F.struct(*USAGE_COLUMNS)).alias("fields")), "session_batch")
    found = records.agg(F.max("first").alias("latest"), F.count_if(is_late).alias("late"),
                        F.collect_set(F.when(~is_late, F.col("day"))).alias("days")).first()
    write_batch(records.where(is_late).select("fields.*"), f"{root}/late", batch_id, n=found.late)

    new = records.where(~is_late).drop("fields")
    known = read_batches(spark, f"{root}/records")
    if known is not None:
        same_days = known.where(F.col("day").isin(found.days)).select("day", "record")
        new = written(new.join(same_days, ["day", "record"], "left_anti"), "session_records")
    now = max((t for t in (latest, found.latest) if t is not None), default=None)

    pieces = new.select(SID, "first", "last", "records", "bytes")
    still_open = read_batches(spark, f"{root}/open")
    if still_open is not None:
        pieces = pieces.unionByName(still_open.drop("batch_id"))
    sessions = written(merge_sessions(pieces, gap), "sessions")
    is_closed = F.lit(False) if now is None else F.col("last") < now - lateness - gap
    count = sessions.agg(F.count_if(is_closed).alias("closed"), F.count_if(~is_closed).alias("open")).first()
    write_batch(sessions.where(is_closed), f"{root}/closed", batch_id, n=count.closed)
    write_batch(sessions.where(~is_closed), f"{root}/open", batch_id, replace=True, n=count.open)
    needed = None if now is None else F.col("first") >= now - lateness
    write_batch(new.select("first", "record", "day"), f"{root}/records", batch_id, partition_by=["day"], keep=needed, n=new.count())
    write_batch(spark.createDataFrame([(now,)], "latest long"), f"{root}/progress", batch_id, n=1)


def start_sessions(usage_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                   gap: int = GAP_SECONDS, lateness: int = LATENESS_SECONDS):
    """Report usage sessions under ``root`` as they close; ``closed_sessions`` reads them."""
    return start_batches(usage_stream, lambda batch, batch_id: add_batch(batch, batch_id, root, gap, lateness), checkpoint, available_now)


def close_all(spark: SparkSession, root: str) -> None:
    """Close the sessions still open once the feed has ended for good."""
    last = current_version(spark, f"{root}/progress")
    if last:
        end = last.batch + 1
        sessions = read_batches(spark, f"{root}/open").drop("batch_id")
        write_batch(sessions, f"{root}/closed", end, n=sum(n for _, n in current_version(spark, f"{root}/open").parts))
        write_batch(sessions.limit(0), f"{root}/open", end, replace=True, n=0)


def closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each closed session: subscriber, wall-clock start and end, records and readable bytes."""
    found = read_batches(spark, f"{root}/closed")
    found = spark.createDataFrame([], SESSION) if found is None else found
    at = lambda c: F.expr(f"timestampadd(SECOND, {c}, timestamp_ntz'1970-01-01 00:00:00')")
    return found.select(
        SID, at("first").alias("session_start"), at("last").alias("session_end"), "records", F.col("bytes").try_cast("long").alias("total_bytes")
    )
