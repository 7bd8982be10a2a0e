"""Result writers.

* ``write_csv`` writes CSV parts, keeping surrounding spaces; the default
  mode refuses to overwrite an existing path.
* ``write_lines`` writes one text line per row.
* ``publish_together`` writes several outputs of one run and then commits them
  with a single small manifest file, so readers going through
  ``read_published`` see all outputs of one complete run or none of it.  A run
  that failed part way leaves only an uncommitted folder that readers never see.
"""

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.session import new_run_dir

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """CSV parts under ``path``; ``mode='errorifexists'`` fails on an existing path."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """One text line per row of ``column``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def _manifest_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def publish_together(spark: SparkSession, root: str, outputs: dict, formats: dict | None = None) -> str:
    """Write every DataFrame of ``outputs`` (name -> DataFrame) under a fresh run
    folder of ``root``, then commit the run.  Returns the run id.

    Each output is written once to its own folder; the commit is a new
    one-row manifest written last.  A failure before the commit leaves the
    previously published run in place for readers.
    """
    formats = formats or {}
    run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    run_dir = f"{root.rstrip('/')}/runs/{run_id}"
    paths = {}
    for name, df in outputs.items():
        fmt, opts = formats.get(name, ("parquet", {}))
        path = f"{run_dir}/{name}"
        if fmt == "csv":
            write_csv(df, path, header=opts.get("header", False))
        else:
            write_parquet(df, path)
        paths[name] = {"path": path, "format": fmt, "options": opts}
    manifest = json.dumps({"run_id": run_id, "outputs": paths})
    (
        spark.createDataFrame([(run_id, manifest)], "run_id string, manifest string")
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{_manifest_dir(root)}/{run_id}")
    )
    return run_id


def published_manifest(spark: SparkSession, root: str) -> dict:
    """The manifest of the latest committed run under ``root``."""
    rows = (
        spark.read.schema("run_id string, manifest string").json(_manifest_dir(root) + "/*")
        .orderBy(F.desc("run_id")).limit(1).collect()
    )
    if not rows:
        raise FileNotFoundError(f"no committed run under {root}")
    return json.loads(rows[0]["manifest"])


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read output ``name`` of the latest committed run under ``root``."""
    entry = published_manifest(spark, root)["outputs"][name]
    if entry["format"] == "csv":
        reader = spark.read.options(**CSV_WRITE_OPTIONS).option("header", str(entry["options"].get("header", False)).lower())
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(entry["path"])
    return spark.read.parquet(entry["path"])
