"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit for each bit position that is set in more than half of
the hashes of its word shingles. Two documents are linked when their fingerprints differ in
at most ``MAX_BITS`` bits; a group is everything reachable over links.

Fingerprints are compared once however many documents share them. They are split into
blocks, and since at most ``MAX_BITS`` blocks can hold a difference, close fingerprints agree
on all the others: those agreeing on some pair of blocks are joined and their distance is
verified. Where very many distinct fingerprints agree on the same blocks, they meet at common
neighbours one bit away instead, which finds the same links with a fixed number of rows each.

Null and empty texts have fingerprint zero and are linked like any other. Repeated rows share
a group. An empty table gives an empty result. Other columns pass through untouched.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.operators.components import connected_components
from cellscope.llm.tables import unused_name
from cellscope.sinks.writers import written
from cellscope.llm.textscan import SPACE, running_count, text_runs

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK_BITS = 16
#: Blocks with more distinct fingerprints than this are compared through common neighbours.
PAIRED_BLOCK = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprint_run(run, k: int) -> np.ndarray:
    out = np.zeros(run.rows, np.uint64)
    start, end, row = run.words()
    if not len(start):
        return out
    # Keep words and one space after each, so that every shingle is a slice of the result.
    keep = ~SPACE[run.data]
    text = _LOWER[run.data]
    gaps = end[end < len(keep)]
    gaps = gaps[SPACE[run.data[gaps]]]
    keep[gaps] = True
    text[gaps] = 32
    place = running_count(keep)
    text = text[keep].tobytes()

    n_words = np.bincount(row, minlength=run.rows)
    first_word = np.cumsum(n_words) - n_words
    n_shingles = np.where(n_words > 0, np.maximum(n_words - k + 1, 1), 0)
    filled = np.flatnonzero(n_shingles)
    first_shingle = (np.cumsum(n_shingles) - n_shingles)[filled]
    owner = np.repeat(np.arange(run.rows), n_shingles)
    at = np.arange(len(owner)) - (np.cumsum(n_shingles) - n_shingles)[owner] + first_word[owner]
    last = np.minimum(at + k, (first_word + n_words)[owner]) - 1
    digest = xxhash.xxh64_intdigest
    bounds = zip(place[start[at]].tolist(), place[end[last] - 1].tolist())
    hashes = np.fromiter((digest(text[a : b + 1], SEED) for a, b in bounds), np.uint64, len(at))

    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(bits, first_shingle, axis=0, dtype=np.int64)
    majority = 2 * counts > n_shingles[filled][:, None]
    out[filled] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text, as a long with the same bits."""

    def of(texts: pa.Array) -> pa.Array:
        parts = [_fingerprint_run(run, shingle_words) for run in text_runs(texts)]
        return pa.array(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))

    return F.arrow_udf(of, "long")(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(prints: DataFrame, paired_block: int = PAIRED_BLOCK) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in one or two bits.

    ``prints`` has distinct fingerprints ``print`` and their ``node``. Every close pair is
    linked directly or through a third node close to both.
    """
    n_blocks = 64 // BLOCK_BITS
    masks = [
        sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in blocks)
        for blocks in combinations(range(n_blocks), n_blocks - MAX_BITS)
    ]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)))
    blocks = prints.select("print", "node", F.explode(keys).alias("_k")).select("print", "node", "_k.mask", "_k.key")
    sizes = blocks.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    sized = written(blocks.join(sizes, ["mask", "key"]), "simhash_blocks")

    small = sized.where(F.col("size") <= paired_block)
    left, right = small.alias("l"), small.alias("r")
    paired = left.join(
        right,
        (F.col("l.mask") == F.col("r.mask"))
        & (F.col("l.key") == F.col("r.key"))
        & (F.col("l.print") < F.col("r.print"))
        & (F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= MAX_BITS),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    # Fingerprints one or two bits apart share a neighbour at most one bit from each. All that meet
    # there are within two bits of one another, so a link to the least of them says everything;
    # at most 65 can meet.
    flips = F.array(*(F.lit(_signed(f)) for f in [0, *(1 << b for b in range(64))]))
    crowded = (
        sized.where(F.col("size") > paired_block)
        .select("print", "node")
        .distinct()
        .select("node", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("near"))
        .groupBy("near")
        .agg(F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
        .where("a != b")
    )
    return paired.union(crowded)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (long) and ``component_id``, the smallest doc_id of the document's group."""
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash_prints")
    nodes = written(
        prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("node")), "simhash_nodes"
    )
    groups = connected_components(close_fingerprints(nodes.where("node is not null")))
    named = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest doc_id.

    Texts with different fingerprints under one doc_id all stay if it is the smallest of their group.
    Rows without a doc_id stay: nothing tells which of them is the first.
    """
    named = written(near_duplicate_groups(docs, shingle_words), "simhash_groups")
    doc_id, seen = unused_name(docs, "id"), unused_name(docs, "print")
    same_id = F.col("doc_id") == F.col(doc_id)
    later = named.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    repeated = named.where("doc_id is not null").groupBy(F.col("doc_id").alias(doc_id)).count().where("count > 1")
    repeated = written(repeated.select(doc_id), "simhash_repeated")
    if repeated.isEmpty():
        return docs.join(later, same_id, "left_anti")
    # Of rows that share a doc_id only the fingerprint tells which come first in their group.
    first = named.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id), F.col("fingerprint").alias(f"{seen}_of"))
    rows = docs.join(repeated, same_id, "left_semi").withColumn(seen, fingerprint(F.col("text"), shingle_words))
    kept = rows.join(first.distinct(), same_id & (F.col(seen) == F.col(f"{seen}_of"))).dropDuplicates(["doc_id", seen])
    return docs.join(later.union(repeated), same_id, "left_anti").union(kept.select(*docs.columns))
