"""Feed files read as raw text lines, header lines included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_raw_lines(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """Every line of the text files at ``path`` as (file_name, line_no, value), blank
    and repeated lines included.  Lines end at line feeds only, so carriage returns
    stay in the line.  Files stored in folders named ``file_name=<name>`` carry that
    name, all others their full path.

    Large files are split across tasks.  The lines are written once to ``work_dir``
    with their split and their position in it; adding up the lines of a file's earlier
    splits then gives exact line numbers, and only one row per split is shuffled.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if "file_name" in text.columns:
        # Declared as text, so that names like 007 and 1e3 are not read as numbers.
        text = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_path")
    text.select(
        name.alias("file_name"), "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        # Grows along the lines of a split, without gaps.
        F.monotonically_increasing_id().alias("_at"),
    ).write.parquet(work_dir)
    lines = spark.read.parquet(work_dir)
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_split").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(splits, ["_path", "_split"]).select("file_name", number.alias("line_no"), "value")
