"""The text operators applied to the whole tables of a folder.

Each function takes a session and the folder holding ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (
    decontaminate,
    html_text,
    line_dedup,
    minhash,
    packing,
    periodic_runs,
    pseudo_likelihood,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    toxicity,
    whitening,
)
from cellscope.sources.tables import read_table


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed windows, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the limits of its language and source."""
    return quality_rules.quality_verdicts(read_table(spark, base_dir, "documents"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it is there."""
    return decontaminate.leaked_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, base_dir, "pages"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is good, learned from the labelled ones."""
    return quality_classifier.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def likelihood_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How predictable the words of each document are in the language of the whole corpus."""
    return pseudo_likelihood.score_likelihood(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of the toxicity of each document, learned from the labelled ones."""
    return toxicity.score_severity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left, and its checksum, once strings of 200 bytes found elsewhere are gone."""
    left = repeats.without_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the leading components of all of them, scaled to unit variance; one row per component."""
    vectors = read_table(spark, base_dir, "embeddings")
    found = whitening.whiten(vectors, "vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document how many stretches repeat the same words over and over, the longest of them, and
    checksums of all of them and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.withColumn("_top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_top.s").alias("start"),
        (-F.col("_top.l")).alias("length"),
        F.col("_top.p").alias("period"),
        F.expr("1000 * -_top.l div _top.p").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def minhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    found = minhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
