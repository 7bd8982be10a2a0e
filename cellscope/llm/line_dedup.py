"""Removal of lines that repeat an earlier line of the corpus, word for word or with one word changed.

Lines are ordered by document and place. Copies of a line fall to its first occurrence.
The distinct lines are then compared by deletion neighbourhoods: each line is keyed by what
is left of it without each of its words, lines that agree on a key are joined with the
earliest of them, and their edit distance in words (one replaced, added or missing word)
is verified. A line falls if an earlier one lies within that distance.

One edit leaves the first or the last words of a line intact, so only lines that share
these with another line are keyed. Lines of fewer than ``MIN_WORDS`` words must match exactly.

Lines without a word stay, and so does every document, if need be with an empty text. Null
texts stay null. Documents without a doc_id are neither changed nor compared. Rows with the
same doc_id and text get the same result. An empty table gives an empty result; other columns
pass through.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tables import broadcast_if_small, unused_name
from cellscope.sinks.writers import written
from cellscope.llm.textscan import SPACE, mix, powers, prefix_hash, running_count, span_hash, text_runs

MIN_WORDS = 6
EDGE_WORDS = 5
BROADCAST_ROWS = 1_000_000

_TAIL_SALT = np.uint64(0x5851F42D4C957F2D)


def _line_table(run, doc_id: pa.Array, with_text: bool) -> pa.RecordBatch:
    """The lines of a run that have a word, with their hash and those of their first and last words."""
    start, end, row = run.lines()
    w_start, w_end, _ = run.words()
    first, last = np.searchsorted(w_start, start), np.searchsorted(w_start, end)
    n_words = last - first
    number = np.arange(len(row)) - np.searchsorted(row, row)
    keep = n_words >= (MIN_WORDS if with_text else 1)
    start, end, row, first, last, n_words, number = (x[keep] for x in (start, end, row, first, last, n_words, number))
    prefix = prefix_hash(run.hashes(w_start, w_end))
    long = n_words >= 2 * EDGE_WORDS
    head = mix(span_hash(prefix, first, np.minimum(first + EDGE_WORDS, last)))
    tail = mix(span_hash(prefix, np.maximum(last - EDGE_WORDS, first), last) ^ _TAIL_SALT)
    columns = {
        "line": pa.array(run.hashes(start, end).view(np.int64)),
        "doc_id": doc_id.take(pa.array(row + run.first)),
        "line_no": pa.array(number.astype(np.int32)),
        "n_words": pa.array(n_words.astype(np.int32)),
        "head": pa.array(head.view(np.int64), mask=~long),
        "tail": pa.array(tail.view(np.int64), mask=~long),
    }
    if with_text:
        data = run.data.tobytes()
        columns["text"] = pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_pydict(columns)


def lines_of(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per line with a word; with their text, only lines long enough to be compared by words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(1)):
                yield _line_table(run, batch.column(0), with_text)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"line long, doc_id {id_type}, line_no int, n_words int, head long, tail long" + ", text string" * with_text
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(split, schema)


def _neighbourhood(texts: pa.Array) -> pa.Array:
    """For each line, the hash of all its words, then without the first, without the second and so on."""
    parts, sizes = [], []
    for run in text_runs(texts):
        start, end, row = run.words()
        prefix = prefix_hash(run.hashes(start, end))
        n = np.bincount(row, minlength=run.rows)
        last = np.cumsum(n)
        first = last - n
        at = np.arange(len(row))
        before, after = first[row], last[row]
        without = span_hash(prefix, before, at) + span_hash(prefix, at + 1, after) * powers(len(prefix))[at - before]
        parts.append(mix(np.insert(without, first, span_hash(prefix, first, last))))
        sizes.append(n + 1)
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    keys = np.concatenate(parts or [np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))


def _one_edit_apart(a: str, b: str) -> bool:
    x, y = sorted((a.split(), b.split()), key=len)
    if len(y) - len(x) > 1:
        return False
    same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
    return x[same + (len(x) == len(y)) :] == y[same + 1 :]


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two lines differ in at most one replaced, added or missing word."""

    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_one_edit_apart(x, y) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    return F.arrow_udf(of, "boolean")(a, b)


def _comparable(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """First occurrences, with their text, of the lines that may have a close one."""
    edges = firsts.select(F.explode(F.array("head", "tail")).alias("edge")).where("edge is not null")
    shared = written(edges.groupBy("edge").count().where("count > 1").select("edge"), "line_edges")
    shared = broadcast_if_small(shared, BROADCAST_ROWS)
    lines = lines_of(docs, with_text=True)
    return written(
        lines.join(shared.withColumnRenamed("edge", "of_head"), F.col("head") == F.col("of_head"), "left")
        .join(shared.withColumnRenamed("edge", "of_tail"), F.col("tail") == F.col("of_tail"), "left")
        .where(F.coalesce("of_head", "of_tail").isNotNull() | (F.col("n_words") <= 2 * EDGE_WORDS))
        .groupBy("line")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("place"), F.first("text").alias("text")),
        "line_texts",
    )


def close_to_earlier(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes ``line`` of the distinct lines that lie within one edit of an earlier line."""
    lines = _comparable(docs, firsts)
    neighbourhood = F.arrow_udf(_neighbourhood, "array<long>")("text")
    keyed = lines.select("line", "place", F.posexplode(neighbourhood).alias("gap", "key"))
    repeated = written(keyed.groupBy("key").count().where("count > 1").select("key"), "line_keys")
    met = written(keyed.join(broadcast_if_small(repeated, BROADCAST_ROWS), "key"), "line_meetings")
    # Lines without the same word agree on the rest: one replacement. A whole line that equals
    # another without a word: one addition or loss.
    earliest = F.min(F.struct("place", "line")).alias("first")
    replaced = met.where("gap > 0").groupBy("key", "gap").agg(earliest)
    whole = met.where("gap = 0").groupBy("key").agg(earliest)
    shorter = met.where("gap > 0").join(whole, "key")
    longer = met.where("gap = 0").join(replaced.groupBy("key").agg(F.min("first").alias("first")), "key")
    pairs = (
        met.join(replaced, ["key", "gap"]).select("line", "place", "first")
        .union(shorter.select("line", "place", "first"))
        .union(longer.select("line", "place", "first"))
        .where(F.col("first.place") < F.col("place"))
        .select("line", F.col("first.line").alias("earlier"))
        .distinct()
    )
    text = lines.select("line", "text")
    return (
        pairs.join(text, "line")
        .join(text.select(F.col("line").alias("earlier"), F.col("text").alias("earlier_text")), "earlier")
        .where(within_one_edit(F.col("text"), F.col("earlier_text")))
        .select("line")
        .distinct()
    )


def _only_lines(texts: pa.Array, kept: pa.Array) -> pa.Array:
    """Each text with the lines that have no word, and the first of each line whose hash is in its list."""
    out: list[bytes] = []
    for run in text_runs(texts):
        start, end, row = run.lines()
        word = running_count(~SPACE[run.data])
        lists = kept.slice(run.first, run.rows)
        owner = np.repeat(np.arange(run.rows), np.array(lists.value_lengths().to_numpy(), np.int64))
        listed = np.array(lists.flatten().to_numpy()).view(np.uint64) ^ mix(owner.astype(np.uint64))
        _, first = np.unique(line := run.hashes(start, end) ^ mix(row.astype(np.uint64)), return_index=True)
        stays = word[end] == word[start]
        stays[first[np.isin(line[first], listed)]] = True
        data = run.data.tobytes()
        text: list[list[bytes]] = [[] for _ in range(run.rows)]
        for a, b, r in zip(start[stays].tolist(), end[stays].tolist(), row[stays].tolist()):
            text[r].append(data[a:b])
        out += [b"\n".join(x) for x in text]
    return pa.array(out, pa.binary()).cast(pa.string())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; all rows and columns stay."""
    firsts = written(
        lines_of(docs).groupBy("line").agg(
            F.min("doc_id").alias("first_doc"), F.first("head").alias("head"), F.first("tail").alias("tail")
        ),
        "distinct_lines",
    )
    close = written(close_to_earlier(docs, firsts), "close_lines")
    owner, lines = unused_name(docs, "owner"), unused_name(docs, "lines")
    kept = firsts.join(close, "line", "left_anti").groupBy(F.col("first_doc").alias(owner)).agg(F.collect_list("line").alias(lines))
    text = F.when(F.col("doc_id").isNull() | F.col("text").isNull(), F.col("text")).otherwise(
        F.arrow_udf(_only_lines, "string")("text", F.coalesce(lines, F.array().cast("array<long>")))
    )
    joined = docs.join(kept.hint("shuffle_hash"), docs["doc_id"] == kept[owner], "left")
    return joined.withColumn("text", text).select(*docs.columns)
