"""Removal of long byte strings that occur more than once, by a distributed sparse suffix array.

Every string of ``LENGTH`` bytes holds one sampled suffix: the one whose first ``TOKEN`` bytes hash
lowest, wherever the string lies. Only these suffixes are sorted. Neighbouring strings with the
same sampled suffix form one entry: the hash of the suffix's leading token, then that of all the bytes
around it. Sampled splitters deal the entries out by range, so that even entries in great
number spread over buckets; each bucket sorts its own, token by token (multikey quicksort), and
looks at neighbours. What touches the border of a bucket is compared across buckets.

Equal entries repeat as a whole. Entries that agree on the leading token only may share some strings:
of each distinct one the bytes are fetched, and its strings are compared one by one: within a task for
most tokens, and through a count of the strings over all tasks for tokens that very many entries share.

Texts are UTF-8 bytes; null counts as empty. Strings do not cross documents. Rows with the same ``doc_id``
and text (repeated rows) are copies of one another and get the same result; other texts under that id, or
without one, are documents of their own. An empty table gives an empty result; other columns do not matter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tables import broadcast_if_small
from cellscope.sinks.writers import written
from cellscope.llm.textscan import mix, prefix_hash, repeated, span_hash, text_runs

LENGTH = 200
TOKEN = 100
#: Entries whose strings a task compares at once; tokens that more entries share are counted over all tasks.
TOGETHER = 10_000
BROADCAST_ROWS = 1_000_000

_PLACE = np.uint64((1 << 24) - 1)


def _document(df: DataFrame) -> str:
    """Schema of the columns that tell which text of ``df`` a row is about."""
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, version int"


def _sampled_suffixes(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each place, the first of the ``window`` places from there on whose hash is lowest."""
    low = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    width = 1
    while 2 * width <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < window:
        low = np.minimum(low[: len(low) - (window - width)], low[window - width :])
    at = np.arange(len(low))
    return at + ((low & _PLACE).astype(np.int64) - at) % (int(_PLACE) + 1)


def _entries(run, length: int, token: int) -> dict[str, np.ndarray]:
    """Row, first and last string start, leading token and whole hash of each entry of a text run."""
    n = len(run.data)
    sizes = np.diff(run.offsets)
    starts = np.maximum(sizes - length + 1, 0)
    if not starts.any():
        return {}
    at = np.arange(n - token + 1)
    tokens = run.hashes(at, at + token)
    suffix = _sampled_suffixes(tokens, length - token + 1)
    row = np.repeat(np.arange(run.rows), starts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts) + run.offsets[:-1][row]
    suffix = suffix[start]
    new = np.ones(len(row), bool)
    new[1:] = (suffix[1:] != suffix[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    begin = run.offsets[:-1][row[first]]
    return {
        "row": row[first],
        "token": tokens[suffix[first]],
        "whole": run.hashes(start[first], start[last] + length),
        "first": start[first] - begin,
        "last": start[last] - begin,
    }


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text``: the version tells texts with the same doc_id apart."""
    return docs.select("doc_id", F.hash("text").alias("version"), "text")


def suffix_entries(texts: DataFrame, length: int = LENGTH, token: int = TOKEN) -> DataFrame:
    """``token, whole, doc_id, version, first, last`` of every entry."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(2)):
                if e := _entries(run, length, token):
                    row = pa.array(e["row"] + run.first)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "token": pa.array(e["token"].view(np.int64)),
                            "whole": pa.array(e["whole"].view(np.int64)),
                            "doc_id": batch.column(0).take(row),
                            "version": batch.column(1).take(row),
                            "first": pa.array(e["first"].astype(np.int32)),
                            "last": pa.array(e["last"].astype(np.int32)),
                        }
                    )

    return texts.mapInArrow(split, f"token long, whole long, {_document(texts)}, first int, last int")


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Order by the first key; only where it is equal, by the next one, and so on."""
    order = np.argsort(keys[0])
    if len(keys) == 1 or len(order) < 2:
        return order
    ordered = keys[0][order]
    equal = ordered[1:] == ordered[:-1]
    tied = np.flatnonzero(np.append(equal, False) | np.insert(equal, 0, False))
    if len(tied):
        group = np.cumsum(np.insert(~equal, 0, True))[tied]
        inner = multikey_order(*(k[order[tied]] for k in keys[1:]))
        order[tied] = order[tied][inner[np.argsort(group[inner], kind="stable")]]
    return order


def _group_sizes(new: np.ndarray) -> np.ndarray:
    """Size of the group of each element, given where groups begin."""
    first = np.flatnonzero(new)
    return np.repeat(np.diff(np.append(first, len(new))), np.diff(np.append(first, len(new))))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted bucket, the entries that equal another; and an example of each distinct entry that shares its
    leading token with others or might, because the token reaches the border of the bucket."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    bucket = pa.Table.from_batches(batches).combine_chunks()
    token, whole = (np.array(bucket[c].to_numpy()) for c in ("token", "whole"))
    order = multikey_order(token, whole)
    token, whole = token[order], whole[order]
    new_token, new_whole = np.ones(len(token), bool), np.ones(len(token), bool)
    new_token[1:] = token[1:] != token[:-1]
    new_whole[1:] = new_token[1:] | (whole[1:] != whole[:-1])
    copies = _group_sizes(new_whole)
    kinds = np.add.reduceat(new_whole.astype(np.int64), np.flatnonzero(new_token))[np.cumsum(new_token) - 1]
    border = (token == token[0]) | (token == token[-1])
    example = new_whole & ((kinds > 1) | border)
    keep = np.concatenate([np.flatnonzero(copies > 1), np.flatnonzero(example)])
    found = bucket.take(pa.array(order[keep]))
    is_example = np.arange(len(keep)) >= np.count_nonzero(copies > 1)
    for name, values in (("copies", copies[keep]), ("border", border[keep]), ("example", is_example)):
        found = found.append_column(name, pa.array(values))
    yield from found.to_batches()


def _compared(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries that equal another, and one example of each distinct entry that only shares its
    leading token with others, ``single`` if nothing equals it."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema) + ", copies long, border boolean, example boolean"
    buckets = written(
        entries.repartitionByRange("token", "whole", "doc_id", "first").mapInArrow(_compare_neighbours, schema), "suffix_buckets"
    )
    place = ["doc_id", "version", "first", "last"]
    equal = buckets.where("not example").select(*place)
    examples = buckets.where("example")
    inner = examples.where("not border").select(*place, "token", (F.col("copies") == 1).alias("single"))
    # At the borders, every bucket gives one example of each distinct entry and how many it has.
    across = written(
        examples.where("border")
        .groupBy("token", "whole")
        .agg(F.sum("copies").alias("copies"), F.collect_list(F.struct(*place, "copies")).alias("places")),
        "suffix_borders",
    )
    alone = across.where("copies > 1").select(F.explode("places").alias("p")).where("p.copies = 1")
    shared = across.groupBy("token").count().where("count > 1").select("token")
    outer = across.join(shared, "token").select("places", "token", (F.col("copies") == 1).alias("single"))
    outer = outer.select(*(F.col("places")[0][c].alias(c) if c in place else c for c in inner.columns))
    return equal.union(alone.select(*(f"p.{c}" for c in place))), inner.union(outer)


def _with_lists(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``texts`` and the list ``places`` of what is known of each; ``places`` has doc_id, version and more columns."""
    more = [c for c in places.columns if c not in ("doc_id", "version")]
    lists = places.groupBy(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version")).agg(
        F.collect_list(F.struct(*more)).alias("places")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version"))
    return texts.join(lists, same, how).select(*texts.columns, "places")


def _cut_out(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around each of ``places`` (``doc_id, version, first, last, token, single``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch.column(2)[i].as_py() or "").encode()
                found = batch.column(3)[i].values
                first, last = (found.field(c).to_numpy() for c in ("first", "last"))
                row = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_pydict(
                    {
                        "token": found.field("token"),
                        "doc_id": batch.column(0).take(row),
                        "version": batch.column(1).take(row),
                        "first": found.field("first"),
                        "single": found.field("single"),
                        "bytes": pa.array([text[a : b + length] for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                    }
                )

    schema = f"token long, {_document(texts)}, first int, single boolean, bytes binary"
    return _with_lists(texts, places, "inner").mapInArrow(cut, schema)


def _strings(pieces: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every string of ``length`` bytes in the ``bytes`` of ``pieces``, its piece and its place there."""
    data = pieces["bytes"].to_pylist()
    sizes = np.array([len(x) for x in data], np.int64)
    prefix = prefix_hash(mix(np.frombuffer(b"".join(data), np.uint8).astype(np.uint64) + np.uint64(1)))
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), strings)
    place = np.arange(len(owner)) - (np.cumsum(strings) - strings)[owner]
    at = place + (np.cumsum(sizes) - sizes)[owner]
    return mix(span_hash(prefix, at, at + length)), owner, place


def _repeated_in_tasks(pieces: DataFrame, length: int, together: int) -> DataFrame:
    """Strings of single pieces that another piece with the same token has too; all pieces of a token meet in one task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        bucket = pa.Table.from_batches(batches)
        token = bucket["token"].to_numpy()
        order = np.argsort(token, kind="stable")
        group = np.flatnonzero(np.diff(token[order], prepend=token[order[0]] - 1) != 0)
        starts = group[np.diff(group // together, prepend=-1) != 0]
        for a, b in zip(starts, np.append(starts[1:], len(order))):
            part = bucket.take(pa.array(order[a:b]))
            string, owner, place = _strings(part, length)
            hit = repeated(string) & np.array(part["single"].to_pylist())[owner]
            owner, place = owner[hit], place[hit]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(new)
            if len(first):
                last = np.append(first[1:], len(owner)) - 1
                base, row = part["first"].to_numpy()[owner[first]], pa.array(owner[first])
                yield from pa.table(
                    {
                        "doc_id": part["doc_id"].take(row),
                        "version": part["version"].take(row),
                        "first": pa.array((base + place[first]).astype(np.int32)),
                        "last": pa.array((base + place[last]).astype(np.int32)),
                    }
                ).to_batches()

    return pieces.repartition("token").mapInArrow(compare, f"{_document(pieces)}, first int, last int")


def _repeated_anywhere(pieces: DataFrame, length: int, together: int) -> DataFrame:
    """The same for any number of pieces: every string is a row, and Spark counts equal ones."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, together):
                part = batch.slice(a, together)
                string, owner, place = _strings(part, length)
                row = pa.array(owner)
                start = pa.array((part["first"].to_numpy()[owner] + place).astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "string": pa.array(string.view(np.int64)),
                        "single": part["single"].take(row),
                        "doc_id": part["doc_id"].take(row),
                        "version": part["version"].take(row),
                        "first": start,
                        "last": start,
                    }
                )

    schema = f"string long, single boolean, {_document(pieces)}, first int, last int"
    strings = written(pieces, "suffix_contexts").mapInArrow(split, schema)
    often = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.where("single").join(often, "string", "left_semi").drop("string", "single")


def _partly_repeated(texts: DataFrame, places: DataFrame, length: int, together: int) -> DataFrame:
    """``doc_id, version, first, last``: strings of single entries that also occur in another entry of the same token."""
    places = written(places, "suffix_places")
    crowded = written(places.groupBy("token").count().where(F.col("count") > together).select("token"), "crowded_tokens")
    if crowded.isEmpty():
        return _repeated_in_tasks(_cut_out(texts, places, length), length, together)
    crowded = broadcast_if_small(crowded, BROADCAST_ROWS)
    few, many = (_cut_out(texts, places.join(crowded, "token", how).select(*places.columns), length) for how in ("left_anti", "left_semi"))
    return _repeated_in_tasks(few, length, together).union(_repeated_anywhere(many, length, together))


def without_repeats(docs: DataFrame, length: int = LENGTH, token: int = TOKEN, together: int = TOGETHER) -> DataFrame:
    """``doc_id``, its remaining bytes ``kept``, ``n_bytes`` of the text, ``n_removed`` of them in ``n_spans`` runs."""
    texts = _texts(docs)
    equal, distinct = _compared(suffix_entries(texts, length, token))
    found = equal.union(_partly_repeated(texts, distinct, length, together))

    def remove(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, places):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            cover = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                np.add.at(cover, found.values.field("first").to_numpy(), 1)
                np.add.at(cover, found.values.field("last").to_numpy() + length, -1)
            gone = np.cumsum(cover[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
        kept, *counts = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], names=["kept", "n_bytes", "n_removed", "n_spans"]
        )

    result = F.arrow_udf(remove, "kept binary, n_bytes long, n_removed long, n_spans long")("text", "places")
    return _with_lists(texts, found, "left").select("doc_id", result.alias("_r")).select("doc_id", "_r.*")
