"""Near-duplicate documents by the overlap of their word shingles, found through bottom-k sketches.

One hash function orders all shingles; the ``RETAINED`` least hashes of a document are its sketch.
Documents with equal shingle sets are one from the start. For the others, inverted lists of the
retained values show which sketches overlap. Two similar documents share most retained values, so
that they also share one of the rarest of each, and only these lists are needed; passages that many
documents quote do not bring them together. For the pairs of a list, the least values of the union
of both sketches estimate the similarity; where it may reach the limit, the full sets decide.

A list of more than ``PAIRED`` documents, a family of edited copies, is split into blocks. Any two
blocks meet in one task, which compares full sets and returns only as many links as connect what
belongs together. So no list has to fit into one task, and no pair is left out.

Null and empty texts and those without a word have no shingles and are linked with nothing. Rows
without a doc_id are compared too and named after the least doc_id of their group, if there is one.
Repeated rows share a group. An empty table gives an empty result. Other columns do not matter.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.tables import broadcast_if_small
from cellscope.llm.textscan import TextRun, mix, prefix_hash, span_hash, text_runs
from cellscope.operators.components import connected_components
from cellscope.sinks.writers import written

SHINGLE_WORDS = 3
MIN_PERCENT = 85
RETAINED = 64
#: Similar documents seem less similar than this by their sketches once in millions of times.
SLACK = 0.22
PAIRED = 32
#: Sets and shingles in a block of a long list.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 18
#: Document names sent to every task; more are joined.
MAX_BROADCAST = 2_000_000
#: Width of the tables in which the sets of two blocks are compared.
COLUMNS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingle_run(run: TextRun, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, rising, and where each text's begin."""
    run = TextRun(run.first, _LOWER[run.data], run.offsets)
    start, end, row = run.words()
    n_words = np.bincount(row, minlength=run.rows)
    n = np.where(n_words > 0, np.maximum(n_words - k + 1, 1), 0)
    owner = np.repeat(np.arange(run.rows), n)
    first = np.cumsum(n_words) - n_words
    at = np.arange(len(owner)) - (np.cumsum(n) - n)[owner] + first[owner]
    last = np.minimum(at + k, (first + n_words)[owner])
    hashes = mix(span_hash(prefix_hash(run.hashes(start, end)), at, last)).view(np.int64)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(run.rows + 1))


def shingle_sets(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Struct of the ``shingles`` of a text (distinct hashes, rising) and a ``digest`` equal for equal sets."""
    kind = pa.struct([("shingles", pa.list_(pa.int64())), ("digest", pa.binary())])

    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for run in text_runs(texts):
            values, bounds = _shingle_run(run, shingle_words)
            digests = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds, bounds[1:])]
            sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
            parts.append(pa.StructArray.from_arrays([sets, pa.array(digests, pa.binary())], names=["shingles", "digest"]))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(of, "struct<shingles: array<long>, digest: binary>")(text)


def similar(a: np.ndarray, b: np.ndarray, min_percent: int, retained: int = RETAINED) -> bool:
    """Whether two rising sets overlap enough, by the least values of both and then by all."""
    union = np.union1d(a[:retained], b[:retained])[:retained]
    both = np.intersect1d(a[:retained], b[:retained], assume_unique=True)
    if np.isin(union, both, assume_unique=True).sum() < (min_percent / 100 - SLACK) * len(union):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= min_percent * (len(a) + len(b) - shared)


def _lists(sketches: DataFrame, min_percent: int) -> DataFrame:
    """``value, node, n`` for the rarest retained values of each set that others retain too.

    Similar sets share at least ``min_percent / 100 - SLACK`` of the values either retains, so
    the rest and one more of each, by rising frequency, have one in common.
    """
    retained = sketches.select("node", "n", F.explode("retained").alias("value"))
    # Counting n keeps the columns of both uses alike, so that the sketches are shuffled once for both.
    shared = retained.groupBy("value").agg(F.count("n").alias("often")).where("often > 1")
    by_rarity = Window.partitionBy("node").orderBy("often", "value")
    size = F.least("n", F.lit(RETAINED))
    alone = size - F.count("*").over(Window.partitionBy("node"))
    needed = size - F.ceil(size * (min_percent / 100 - SLACK)) + 1
    ranked = retained.join(shared, "value").withColumn("_place", F.row_number().over(by_rarity) + alone)
    return ranked.where(F.col("_place") <= needed).select("value", "node", "n")


def _paired_links(lists: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between similar sets on common short lists."""
    a, b = (lists.select("value", F.col("node").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    close = 100 * F.least("n_a", "n_b") >= min_percent * F.greatest("n_a", "n_b")
    pairs = a.join(b, "value").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()
    sets_a, sets_b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")

    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        views = ((x.to_numpy(zero_copy_only=False), y.to_numpy(zero_copy_only=False)) for x, y in zip(_rows(left), _rows(right)))
        return pa.array([similar(x, y, min_percent) for x, y in views], pa.bool_())

    return pairs.join(sets_a, "a").join(sets_b, "b").where(F.arrow_udf(check, "boolean")("of_a", "of_b")).select("a", "b")


def _rows(column: pa.Array) -> Iterator[pa.Array]:
    """The values of each row of a list column."""
    values, offsets = column.values, column.offsets.to_pylist()
    return (values[a:b] for a, b in zip(offsets, offsets[1:]))


def connect(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """For each set the first one of its group, by exact comparison of all sets.

    ``values`` has the entries of all sets, ``owner`` the set of each entry.
    """
    names, column, often = np.unique(values, return_inverse=True, return_counts=True)
    n, shared = len(sizes), often[column] > 1
    owner, column = owner[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int((often > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        some = np.unique(owner[a:b])
        common[np.ix_(some, some)] += holds[some] @ holds[some].T
    linked = 100 * common >= min_percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.arange(n)
    for i in range(n):
        met = np.unique(group[linked[i]])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return group


def _block_links(lists: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar on long lists, one pair of blocks of a list at a time."""
    needed = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)
    blocks = lists.groupBy("value").agg(F.ceil(needed).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = lists.join(blocks, "value").select("value", "node", mine.alias("_mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other"))
    dealt = dealt.select("value", "node", F.least("_mine", "_other").alias("left"), F.greatest("_mine", "_other").alias("right"))

    def link(table: pa.Table) -> pa.Table:
        sets_here = table["set"].combine_chunks()
        sizes = np.diff(sets_here.offsets.to_numpy())
        group = connect(sets_here.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), sizes, min_percent)
        node = table["node"].to_numpy()
        away = group != np.arange(len(group))
        return pa.table({"a": node[group[away]], "b": node[away]})

    # Named anew as for the pairs of short lists, so that one shuffle of the sets serves both.
    held = sets.select(F.col("node").alias("_held"), F.col("shingles").alias("set"))
    dealt = dealt.join(held, F.col("node") == F.col("_held")).select("value", "left", "right", "node", "set")
    return dealt.groupBy("value", "left", "right").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                          paired: int = PAIRED) -> DataFrame:
    """``doc_id``, ``n_shingles`` (long) and ``component_id``, the least doc_id of the document's group."""
    # A document's name here can be worked out again, so that only sketches need to be stored for all.
    node = F.xxhash64("doc_id", "text").alias("node")
    found = docs.select("doc_id", node, shingle_sets(F.col("text"), shingle_words).alias("_s"))
    sketch = F.slice("_s.shingles", 1, RETAINED).alias("retained")
    rows = written(found.select("doc_id", "node", "_s.digest", F.size("_s.shingles").alias("n"), sketch), "minhash_sketches")
    distinct = written(
        rows.where("n > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("least")), "minhash_distinct"
    )
    lists = _lists(rows.join(distinct.select("node"), "node", "left_semi"), min_percent)
    sizes = lists.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    lists = written(lists.join(sizes, "value"), "minhash_lists")
    listed = written(lists.select("node").distinct(), "minhash_listed")
    texts = docs.select(node, "text").join(broadcast_if_small(listed, MAX_BROADCAST), "node", "left_semi")
    sets = written(texts.select("node", shingle_sets(F.col("text"), shingle_words)["shingles"].alias("shingles")), "minhash_sets")

    links = _paired_links(lists.where(F.col("size") <= paired), sets, min_percent).union(
        _block_links(lists.where(F.col("size") > paired), sets, min_percent)
    )
    group = F.coalesce("component", "node").alias("group")
    groups = written(distinct.join(connected_components(links), "node", "left").select("digest", "least", group), "minhash_groups")
    named = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    known = groups.join(named, "group").select("digest", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(known, "digest", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"))
