"""Session settings and shared working folders.

Jobs that write intermediate or published outputs place them under the
cluster's shared folder named by ``spark.checkpoint.dir``; it is read from the
session and never replaced by a machine-local folder.
"""

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Archive rows carry whole compressed files; cap Arrow batches by bytes so a
    # task unpacks a bounded amount at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(256 * 1024 * 1024),
    # Streaming state (every record seen, per-subscriber summaries) outgrows memory;
    # RocksDB keeps it on local disk with changelog checkpoints to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cellscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and a UTC session zone; ``conf`` adds or overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cellscope/{label}/{uuid.uuid4().hex}"
