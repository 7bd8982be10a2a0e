"""Finds benchmark items that leaked into documents, edited or paraphrased copies included.

Items and documents are compared as words without case and punctuation. The n-grams of the items
are counted over all documents, and the rare ones are seeds, with the rarest of each stretch of an
item among them, so that a copy is found by whichever stretch its edits left whole. Where a document
has a seed and enough of the item's words around it, the item is aligned with them
(Smith-Waterman), and the share of the best possible score tells how much of the item is there.
N-grams that very many items share say little about any of them and are seeds only of items that
have no others.

The benchmark is searched for in blocks of bounded size, each against all documents. Parts of
items of fewer than ``MIN_ITEM_WORDS`` words would turn up by chance, so these are found only
where all their words stand in a row. Documents are dropped for such an item only if its words would
hardly stand together by chance in a corpus of this size and few documents hold it: never for a
single word. In scripts without spaces each character is a word. Null and empty texts hold no item;
repeated rows are judged alike; empty tables give empty results. Other columns do not matter.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tables import unused_name
from cellscope.llm.textscan import SPACE, HashLookup, TextRun, folded_runs, mix, prefix_hash, span_hash

GRAM_WORDS = 4
MIN_ITEM_WORDS = 8
MIN_SCORE = 0.5
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Words beyond the item's own length that are aligned on each side.
SLACK = 8
BATCH_CELLS = 1 << 16
BATCH_WORDS = 1 << 20
#: An n-gram in no more documents than this is rare.
RARE_TEXTS = 100
#: N-grams among which an item has at least one seed, if any of them occurs.
STRETCH = 8
#: An n-gram of more items than this is common to them.
SHARED_ITEMS = 100
#: A short item is telling if chance would put its words together less often than this in the whole corpus ...
MAX_CHANCE = 0.01
#: ... and at most this share of all documents, or this many, hold it.
MAX_SHARE, FEW_TEXTS = 0.001, 5


class Item(NamedTuple):
    """The benchmark items that consist of these words."""

    ids: list
    words: np.ndarray


class Counts(NamedTuple):
    """How often the words and n-grams of some items occur in all documents."""

    hashes: np.ndarray
    texts: np.ndarray
    times: np.ndarray
    all_texts: int
    all_words: int

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, counts[at], 0)


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of three bytes start that are written without spaces: Chinese, Japanese, Thai, Lao, Burmese, Khmer."""
    at = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    lead, second = data[at], data[at + 1]
    thai_lao = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    burmese_khmer = (lead == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F))
    return at[(lead >= 0xE3) | thai_lao | burmese_khmer]


def _words(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each word; ideographic punctuation is left out."""
    start, end, row = run.words()
    single = _unspaced(run.data)
    if len(single):
        after = single + 3
        after = after[after < len(run.data)]
        cut = np.unique(np.concatenate([start, single, after[~SPACE[run.data[after]]]]))
        of = np.searchsorted(start, cut, "right") - 1
        start, end, row = cut, np.minimum(np.append(cut[1:], len(run.data)), end[of]), row[of]
        is_word = (run.data[start] != 0xE3) | (run.data[np.minimum(start + 1, len(run.data) - 1)] != 0x80)
        start, end, row = start[is_word], end[is_word], row[is_word]
    return run.hashes(start, end), row


def _grams(word: np.ndarray, row: np.ndarray, size: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each n-gram that lies within one text."""
    at = np.arange(max(0, len(word) - size + 1))
    at = at[row[at] == row[at + size - 1]]
    return at, span_hash(prefix_hash(word), at, at + size)


def _items(rows: list) -> list[Item]:
    items = {}
    for run in folded_runs(pa.array([r["text"] for r in rows], pa.string())):
        hashes, row = _words(run)
        for i, words in enumerate(np.split(hashes, np.searchsorted(row, np.arange(1, run.rows)))):
            if len(words):
                items.setdefault(words.tobytes(), Item([], words)).ids.append(rows[run.first + i]["item_id"])
    return list(items.values())


def _one_text(words: np.ndarray, size: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    return _grams(words, np.zeros(len(words), np.int64), size)


def _count(docs: DataFrame, items: list[Item]) -> Counts:
    """Count the n-grams of the items, the short items and their words over all documents."""
    short = [i.words for i in items if len(i.words) < MIN_ITEM_WORDS]
    sizes = sorted({GRAM_WORDS, 1, *map(len, short)})
    grams = [_one_text(i.words)[1] for i in items if len(i.words) >= MIN_ITEM_WORDS]
    wanted = np.concatenate([np.zeros(0, np.uint64), *grams, *(_one_text(w, n)[1] for w in short for n in {1, len(w)})])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, n_texts, n_words = HashLookup(wanted), 0, 0
        texts, times = np.zeros((2, len(lookup.hashes)), np.int64)
        for batch in batches:
            n_texts += batch.num_rows
            for run in folded_runs(batch.column(0)):
                word, row = _words(run)
                n_words += len(word)
                for size in sizes:
                    at, hashes = _grams(word, row, size)
                    hit, which = lookup.find(hashes)
                    np.add.at(times, which, 1)
                    np.add.at(texts, np.unique(np.stack([which, row[at[hit]]]), axis=1)[0], 1)
        found = np.flatnonzero(times)
        # The totals travel as a row without a hash.
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *lookup.hashes[found].view(np.int64).tolist()], pa.int64()), pa.array([n_texts, *texts[found].tolist()]), pa.array([n_words, *times[found].tolist()])],
            names=["hash", "texts", "times"])

    counted = docs.select("text").mapInArrow(count, "hash long, texts long, times long")
    rows = counted.groupBy("hash").agg(F.sum("texts").alias("texts"), F.sum("times").alias("times")).toArrow()
    hashes, texts, times = (rows[c].to_numpy() for c in rows.column_names)
    total = np.isnan(hashes) if hashes.dtype.kind == "f" else np.zeros(len(hashes), bool)
    hashes = rows["hash"].fill_null(0).to_numpy().view(np.uint64)
    order = np.argsort(hashes[~total])
    return Counts(hashes[~total][order], texts[~total][order], times[~total][order], int(texts[total].sum()), int(times[total].sum()))


def _least_of(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry the least value of its group."""
    _, group = np.unique(groups, return_inverse=True)
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, values)
    return least[group]


def _seeds(items: list[Item], counts: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, item and place of the rare n-grams of the longer items, by hash."""
    grams = [_one_text(item.words if len(item.words) >= MIN_ITEM_WORDS else item.words[:0]) for item in items]
    places, hashes = (np.concatenate(x) for x in zip(*grams))
    owners = np.repeat(np.arange(len(items)), [len(at) for at, _ in grams])
    _, gram, n_items = np.unique(hashes, return_inverse=True, return_counts=True)
    own = n_items[gram] <= np.maximum(SHARED_ITEMS, _least_of(owners, n_items[gram]))
    texts = counts.of(hashes, counts.texts)
    used = own & (texts > 0)
    hashes, owners, places, texts = hashes[used], owners[used], places[used], texts[used]
    rare = texts <= np.maximum(RARE_TEXTS, _least_of(owners << 32 | places // STRETCH, texts))
    hashes, owners, places = hashes[rare], owners[rare], places[rare]
    order = np.argsort(hashes, kind="stable")
    return hashes[order], owners[order], places[order]


def _telling(items: list[Item], counts: Counts) -> np.ndarray:
    """Which items a document cannot hold by chance."""
    telling = np.ones(len(items), bool)
    few = max(FEW_TEXTS, MAX_SHARE * counts.all_texts)
    for i, item in enumerate(items):
        if (n := len(item.words)) < MIN_ITEM_WORDS:
            share = counts.of(_one_text(item.words, 1)[1], counts.times) / max(1, counts.all_words)
            telling[i] = share.prod() * counts.all_words <= MAX_CHANCE and counts.of(_one_text(item.words, n)[1], counts.texts)[0] <= few
    return telling


def _short_items(items: list[Item]) -> dict[int, tuple[HashLookup, np.ndarray, np.ndarray]]:
    """By number of words: the hashes of the short items, and each item with the place of its hash, by place."""
    by_size = {}
    for size in range(1, MIN_ITEM_WORDS):
        owners = np.array([i for i, item in enumerate(items) if len(item.words) == size], np.int64)
        if len(owners):
            hashes = np.concatenate([_one_text(items[i].words, size)[1] for i in owners])
            lookup = HashLookup(hashes)
            which = np.searchsorted(lookup.hashes, hashes)
            order = np.argsort(which, kind="stable")
            by_size[size] = lookup, owners[order], which[order]
    return by_size


def _whole(word: np.ndarray, row: np.ndarray, short: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, item and score of the short items that stand in the texts word for word."""
    for size, (lookup, owners, which) in short.items():
        at, grams = _grams(word, row, size)
        hit, known = lookup.find(grams)
        pairs = np.unique(np.stack([row[at[hit]], known]), axis=1)
        low = np.searchsorted(which, pairs[1])
        n = np.searchsorted(which, pairs[1], "right") - low
        yield np.repeat(pairs[0], n), owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], np.ones(n.sum())


def _word_of_item(word: np.ndarray, item: np.ndarray) -> np.ndarray:
    """One hash for a word and the item it is looked for in."""
    return mix(word + mix(item.astype(np.uint64) + np.uint64(1)))


def _shared_words(word: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, known: HashLookup) -> np.ndarray:
    """How many words of each region [low, high) its item has too; no alignment can match more."""
    shared = np.zeros(len(item), np.int64)
    size = high - low
    ends = np.cumsum(size)
    a = 0
    while a < len(item):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - size[a] + BATCH_WORDS, "right")))
        region = np.repeat(np.arange(a, b), size[a:b])
        at = np.arange(len(region)) - (ends - size - low)[region] + (ends[a] - size[a])
        hit, _ = known.find(_word_of_item(word[at], item[region]))
        shared[a:b] = np.bincount(region[hit] - a, minlength=b - a)
        a = b
    return shared


def align(items: list[np.ndarray], regions: list[np.ndarray]) -> np.ndarray:
    """Best Smith-Waterman score of each item within its region, both arrays of word hashes."""
    rows, width = max(map(len, items)), max(map(len, regions))
    item, region = np.zeros((len(items), rows), np.uint64), np.ones((len(items), width), np.uint64)
    for i, (x, y) in enumerate(zip(items, regions)):
        item[i, : len(x)], region[i, : len(y)] = x, y
    slope = -GAP * np.arange(width, dtype=np.int32)
    score, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for k in range(rows):
        step = np.where(region == item[:, k : k + 1], MATCH, MISMATCH)
        here = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] + GAP), 0)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        score[:, 1:] = here
        np.maximum(best, here.max(axis=1), out=best)
    return best


def _regions(owner: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seeds of one item that expect it at about the same place of a text share a region to align."""
    order = np.lexsort((start, item, owner))
    owner, item, start = owner[order], item[order], start[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > SLACK)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], item[first], start[first] - SLACK, start[last] + length[item[first]] + SLACK


def _leaks_of(texts: pa.Array, items: list[Item], seeds: tuple, min_score: float) -> pa.Array:
    hashes, owners, places = seeds
    lookup = HashLookup(hashes)
    length = np.array([len(i.words) for i in items])
    known = HashLookup(_word_of_item(np.concatenate([i.words for i in items]), np.repeat(np.arange(len(items)), length)))
    short = _short_items(items)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for run in folded_runs(texts):
        word, row = _words(run)
        found += [(text + run.first, item, score) for text, item, score in _whole(word, row, short)]
        at, grams = _grams(word, row)
        hit, which = lookup.find(grams)
        if not len(hit):
            continue
        low = np.searchsorted(hashes, lookup.hashes[which])
        n = np.searchsorted(hashes, lookup.hashes[which], "right") - low
        seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        word_at = np.repeat(at[hit], n)
        text, item, low, high = _regions(row[word_at], owners[seed], word_at - places[seed], length)
        low = np.maximum(low, np.searchsorted(row, text))
        high = np.minimum(high, np.searchsorted(row, text, "right"))
        near = _shared_words(word, item, low, high, known) >= min_score * length[item]
        text, item, low, high = text[near], item[near], low[near], high[near]
        order = np.argsort(high - low, kind="stable")
        scores = np.zeros(len(order))
        a = 0
        while a < len(order):
            b = a + max(1, BATCH_CELLS // int((high - low)[order[min(len(order) - 1, a + 255)]]))
            part = order[a:b]
            got = align([items[i].words for i in item[part]], [word[x:y] for x, y in zip(low[part], high[part])])
            scores[part] = got / (MATCH * length[item[part]])
            a = b
        good = scores >= min_score
        found.append((text[good] + run.first, item[good], scores[good]))
    text, item, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    order = np.lexsort((-score, item, text))
    text, item, score = text[order], item[order], score[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    offsets = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(item[first].astype(np.int32)), pa.array(score[first])], names=["item", "score"])
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)


def _leaks_column(items: list[Item], seeds: tuple, min_score: float) -> Column:
    def found(texts: pa.Array) -> pa.Array:
        return _leaks_of(texts, items, seeds, min_score)

    return F.arrow_udf(found, "array<struct<item: int, score: double>>")("text")


def _blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The items in blocks of about ``BLOCK_BYTES`` of text."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for k in range(n):
        if items := _items(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()):
            yield items


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score`` for every benchmark item (``item_id, text``) found in a document."""
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, score double")
    for items in _blocks(benchmark):
        found = _leaks_column(items, _seeds(items, _count(docs, items)), min_score)
        names = spark.createDataFrame([(k, i) for k, item in enumerate(items) for i in item.ids], f"item int, item_id {item_type}")
        pairs = docs.select("doc_id", F.explode(found).alias("_f")).select("doc_id", "_f.item", "_f.score")
        result = result.union(pairs.join(F.broadcast(names), "item").select("doc_id", "item_id", "score"))
    return result


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item that it cannot hold by chance; columns unchanged."""
    clean = docs
    for items in _blocks(benchmark):
        counts = _count(docs, items)
        items = [item for item, telling in zip(items, _telling(items, counts)) if telling]
        if items:
            name = unused_name(docs, "leaks")
            clean = clean.withColumn(name, _leaks_column(items, _seeds(items, counts), min_score)).where(F.size(name) == 0).drop(name)
    return clean
