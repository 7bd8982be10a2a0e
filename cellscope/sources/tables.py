"""Parquet tables laid out one file (or folder) per table under a base folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
