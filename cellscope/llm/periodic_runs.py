"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with a smallest period q, at least four periods and ``MIN_WORDS``
words long, that no neighbouring word extends. Periods below ``SHORTEST_GRAM`` are found by
comparing every word with the one q places on. For longer ones the text is looked at in several
scales. At scale w every stretch of w words is hashed, and those with the least hash among the
next w stretches are kept: these minimizers return at the distance of the period inside a run.
Pairs of equal minimizers between w and 2w words apart are seeds, which are extended word by word.

What lies inside a run of a much shorter period is left out at longer scales, so that a pair has
at most eight partners however monotonous a text is, and still each run keeps a seed.

Null and empty texts have no runs. Repeated rows are treated alike. An empty table gives an empty
result. Other columns do not matter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.textscan import TextRun, mix, prefix_hash, running_count, span_hash, text_runs

MIN_WORDS = 6
MIN_PERIODS = 4
SHORTEST_GRAM = 8

_NONE = np.uint64(2**64 - 1)
_RUN_TYPE = "runs: array<struct<start: long, length: long, period: long>>, collapsed: string"


def _reach(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries of two views are equal."""
    at, step, n = 0, 64, min(len(left), len(right))
    while at < n:
        differ = np.flatnonzero(left[at : min(n, at + step)] != right[at : min(n, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def _has_shorter_period(word: np.ndarray, start: int, period: int) -> bool:
    """Whether a run of this period has a shorter one, which then divides it."""
    two = word[start : start + 2 * period]
    divisors = (period // f for f in range(2, period + 1) if period % f == 0 and all(f % g for g in range(2, int(f**0.5) + 1)))
    return any(np.array_equal(two[d:], two[:-d]) for d in divisors)


def _short_runs(word: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of one period, from a comparison of all words."""
    same = np.zeros(max(0, len(word) - period) + 2, bool)
    same[1:-1] = word[period:] == word[: max(0, len(word) - period)]
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    long = edges[:, 1] - edges[:, 0] + period >= max(MIN_WORDS, MIN_PERIODS * period)
    found = ((int(a), int(b) + period, period) for a, b in edges[long])
    return [r for r in found if not _has_shorter_period(word, r[0], period)]


def _forward_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it."""
    n = len(values)
    blocks = np.full((-(-n // width) + 1, width), _NONE)
    blocks.ravel()[:n] = values
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def _seeds(word: np.ndarray, gram: int, known: list[tuple[int, int, int]]) -> np.ndarray:
    """Distances and places at which minimizers return between ``gram`` and twice as many words later."""
    at = np.arange(len(word) - gram + 1)
    hashes = mix(span_hash(prefix_hash(word), at, at + gram))
    for start, end, period in known:
        if MIN_PERIODS * period <= gram < end - start:
            hashes[start + 1 : end - gram + 1] = _NONE
    place = np.flatnonzero((hashes == _forward_minimum(hashes, gram)) & (hashes != _NONE))
    place = place[np.argsort(hashes[place], kind="stable")]
    value, seeds = hashes[place], []
    for rank in range(1, len(place)):
        equal = value[rank:] == value[:-rank]
        if not equal.any():
            break
        apart = place[rank:] - place[:-rank]
        hit = equal & (apart >= gram) & (apart < 2 * gram)
        seeds.append(np.stack([apart[hit], place[:-rank][hit]]))
    found = np.concatenate(seeds or [np.zeros((2, 0), np.int64)], axis=1)
    return found[:, np.lexsort((found[1], found[0]))].T


def find_runs(word: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Runs as rows (text, start, end, period) by text, start and period; places count all words.

    ``word`` has a number for each word, equal for equal words, and ``text`` the text it is in.
    """
    # A mark of its own after each text keeps runs within texts.
    n_words = np.bincount(text, minlength=n_texts)
    marked = np.zeros(len(word) + n_texts, np.uint64)
    marked[np.arange(len(word)) + text] = word
    marked[np.cumsum(n_words + 1) - 1] = mix(np.arange(1, n_texts + 1, dtype=np.uint64))
    owner = np.repeat(np.arange(n_texts), n_words + 1)
    runs = [r for q in range(1, SHORTEST_GRAM) for r in _short_runs(marked, q)]
    gram = SHORTEST_GRAM
    while (long := n_words >= MIN_PERIODS * gram).any():
        at = np.flatnonzero(long[owner])
        part = marked[at]
        moved = running_count(long[owner])
        known = [(int(moved[s]), int(moved[e]), q) for s, e, q in runs if long[owner[s]] and e - s > gram]
        period, end = 0, 0
        for q, i in _seeds(part, gram, known).tolist():
            if q == period and i < end - q:
                continue
            start = i - _reach(part[:i][::-1], part[q : i + q][::-1])
            end, period = i + q + _reach(part[i:], part[i + q :]), q
            if end - start >= MIN_PERIODS * q and not _has_shorter_period(part, start, q):
                runs.append((int(at[start]), int(at[end - 1]) + 1, q))
        gram *= 2
    found = np.array(sorted(runs), np.int64).reshape(-1, 3)
    of = owner[found[:, 0]]
    return np.column_stack([of, found[:, 0] - of, found[:, 1] - of, found[:, 2]])


def _without_repeats(run: TextRun) -> pa.StructArray:
    start, end, row = run.words()
    runs = find_runs(run.hashes(start, end), row, run.rows)
    first = np.searchsorted(row, runs[:, 0])
    spans = pa.StructArray.from_arrays(
        [pa.array(x) for x in (runs[:, 1] - first, runs[:, 2] - runs[:, 1], runs[:, 3])], names=["start", "length", "period"]
    )
    of_row = np.searchsorted(runs[:, 0], np.arange(run.rows + 1)).astype(np.int32)

    change = np.zeros(len(start) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 2], -1)
    left = np.cumsum(change[:-1]) == 0
    start, end, row = start[left], end[left], row[left]
    # Kept words stay in place, each but a text's last with one space after it.
    keep = np.zeros(len(run.data) + 1, np.int64)
    np.add.at(keep, start, 1)
    np.add.at(keep, end, -1)
    keep = np.cumsum(keep[:-1]) > 0
    data, between = run.data.copy(), end[:-1][row[1:] == row[:-1]]
    keep[between], data[between] = True, 32
    offsets = running_count(keep)[run.offsets].astype(np.int32)
    text = pa.StringArray.from_buffers(run.rows, pa.py_buffer(offsets), pa.py_buffer(data[keep]))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(of_row), spans), text], names=["runs", "collapsed"])


def runs_of(text: Column) -> Column:
    """Struct of the ``runs`` (start, length and period in words, by start and period) of a text, and the
    text ``collapsed``: its words, one space between them, without what repeats a run's first period."""

    def found(texts: pa.Array) -> pa.Array:
        parts = [_without_repeats(run) for run in text_runs(texts)]
        empty = pa.array([], pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())]))
        return pa.concat_arrays(parts) if parts else empty

    return F.arrow_udf(found, f"struct<{_RUN_TYPE}>")(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` and its ``collapsed`` text, for every row of ``docs``."""
    return docs.select("doc_id", runs_of(F.col("text")).alias("_r")).select("doc_id", "_r.runs", "_r.collapsed")
