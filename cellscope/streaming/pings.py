"""A stored table of all pings, kept current as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from cellscope.schemas import PING_SCHEMA
from cellscope.streaming.batch_table import read_batches, start_batch_table


def start_ping_store(ping_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Store every ping once, as delivered, however far apart its copies arrive."""
    return start_batch_table(ping_stream.dropDuplicates(["id"]), f"{root}/pings", checkpoint, available_now)


def stored_pings(spark: SparkSession, root: str) -> DataFrame:
    """Every ping stored so far, once."""
    stored = read_batches(spark, f"{root}/pings")
    return spark.createDataFrame([], PING_SCHEMA) if stored is None else stored.drop("batch_id")
