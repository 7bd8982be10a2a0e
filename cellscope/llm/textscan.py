"""Vectorised scanning of Arrow text columns: words, lines and span hashes over UTF-8 bytes.

Texts are handled in runs of rows of about ``CHUNK_BYTES`` so that the arrays of a
task stay small however many rows an Arrow batch holds; a longer text forms a run
of its own. Spans are compared through 64-bit polynomial hashes of their bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
NEWLINE = 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Lower case, with ASCII punctuation and controls as spaces.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _lower_code(code: int) -> int:
    lower = chr(code).lower()
    return ord(lower) if len(lower) == 1 and 0x80 <= ord(lower) < 0x800 else code


#: Lower case of each character that UTF-8 writes in two bytes (accented Latin, Greek, Cyrillic and others).
_LOWER_CODES = np.array([_lower_code(c) for c in range(0x800)], np.uint16)


def fold(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case, with ASCII punctuation as spaces; every character keeps its place."""
    out = FOLD[data]
    lead = np.flatnonzero((data & 0xE0) == 0xC0)
    code = _LOWER_CODES[(data[lead] & 0x1F).astype(np.uint16) << 6 | data[lead + 1] & 0x3F]
    out[lead], out[lead + 1] = 0xC0 | code >> 6, 0x80 | code & 0x3F
    return out


def powers(n: int, kind: str = "up") -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    if len(_powers[kind]) < n:
        grown = np.full(max(n, 2 * CHUNK_BYTES), _BASE if kind == "up" else _INVERSE, np.uint64)
        grown[0] = 1
        _powers[kind] = np.cumprod(grown, dtype=np.uint64)
    return _powers[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; one-to-one."""
    out = values ^ (values >> _SHIFT)
    out *= _MIX
    out ^= out >> _SHIFT
    out *= _MIX
    out ^= out >> _SHIFT
    return out


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hash`` reads the hash of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans [start, end); equal spans hash alike wherever they lie."""
    return (prefix[end] - prefix[start]) * powers(len(prefix), "down")[start]


def running_count(flags: np.ndarray) -> np.ndarray:
    """counts[i]: how many of the first i flags are set."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


class TextRun:
    """Some consecutive texts as one byte buffer. ``offsets[i]:offsets[i + 1]`` is text i."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.rows = len(offsets) - 1
        self._prefix: np.ndarray | None = None

    @property
    def prefix(self) -> np.ndarray:
        if self._prefix is None:
            self._prefix = prefix_hash(_BYTE_VALUES[self.data])
        return self._prefix

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(span_hash(self.prefix, start, end))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each run of bytes other than ASCII white space."""
        return self._pieces(~SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (without the newline) and row of every line, empty lines included."""
        breaks = np.flatnonzero(self.data == NEWLINE)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        row = np.empty(len(start), np.int64)
        # A text's first line starts at its offset; empty texts share theirs with the next text.
        per_row = 1 + np.diff(np.searchsorted(breaks, self.offsets))
        row[:] = np.repeat(np.arange(self.rows), per_row)
        ends = self.offsets[1:][row]
        last = np.cumsum(per_row) - 1
        end = np.empty(len(start), np.int64)
        end[:-1] = start[1:] - 1
        end[last] = ends[last]
        return start, end, row

    def _pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(inside)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(first)
        return start, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, start, "right") - 1


def text_runs(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[TextRun]:
    """The texts of an Arrow column in runs of at most ``limit`` bytes or one text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, n)
        yield TextRun(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def folded_runs(column: pa.Array | pa.ChunkedArray) -> Iterator[TextRun]:
    """Text runs whose words carry neither case nor ASCII punctuation."""
    for run in text_runs(column):
        yield TextRun(run.first, fold(run.data), run.offsets)


class HashLookup:
    """Finds a few hashes among many: a small table turns away most, the rest are searched for."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.table = np.zeros(1 << 22, bool)
        self.table[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(42)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that are known, and which known hash each is."""
        at = np.flatnonzero(self.table[self._slot(hashes)]) if len(self.hashes) else np.zeros(0, np.int64)
        which = np.searchsorted(self.hashes, hashes[at])
        which = np.minimum(which, len(self.hashes) - 1)
        known = self.hashes[which] == hashes[at]
        return at[known], which[known]
