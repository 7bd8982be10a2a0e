"""From crawled documents to packed training windows, one stage after another.

Every stage reads what the one before it wrote, so a lost executor or a failed stage costs
only that stage's work. ``run`` applies them to the documents of a folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cellscope.llm.decontaminate import drop_leaking_documents
from cellscope.llm.line_dedup import drop_repeated_lines
from cellscope.llm.packing import pack_documents
from cellscope.llm.quality_rules import keep_good_documents
from cellscope.llm.simhash import keep_one_per_group
from cellscope.sinks.writers import written
from cellscope.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents outside the limits of their language and source."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that repeat an earlier one out of the texts."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of what is left into training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of ``<sf_dir>/documents.parquet``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
