"""Packing of tokenised documents into fixed windows, in order, at good cutting places.

The documents of each partition form one stream of tokens, each document followed by an
end id. Dynamic programming chooses where to cut the stream into windows of at most
``window`` tokens: a window costs the padding it needs, and its end costs nothing after a
document, a little after a sentence and more elsewhere. The cheapest start of a window
ending at a given place is the head of a monotone queue, so the work grows with the text.
Windows whose length is a power of two need no padding, which the rest of a stream uses.

Null and empty texts give just the end id. Rows without a doc_id are packed like others;
repeated rows are packed again. An empty table gives an empty result; other columns are ignored.
"""

import base64
import functools
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

WINDOW = 2048
END_ID = 1
SENTENCE_CUT = 2
MID_SENTENCE_CUT = 10
#: Inside sentences there is a place to cut every so many tokens.
STEP = 16
#: Tokens whose windows are chosen together.
SPAN = 1 << 19

SPECIAL = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONG_SPACE = 50_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


def default_ranks() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The tokenizer, which ids can end a sentence and which can follow one."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    ends, follows = np.zeros(len(ranks) + 1, bool), np.zeros(len(ranks) + 1, bool)
    for token, i in ranks.items():
        ends[i] = token.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?", b"\n")
        follows[i] = token[:1].isspace()
    encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    return encoding, ends, follows


@functools.lru_cache(maxsize=2)
def _plain_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary for texts whose long stretches of white space exceed what the fast tokenizer can split."""
    return Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")


def _encode(text: str, path: str) -> np.ndarray:
    if len(text) > LONG_SPACE and _LONG_SPACE.search(text):
        return np.array(_plain_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
    return _tokenizer(path)[0].encode_to_numpy(text, allowed_special="all")


_END = np.array([END_ID], np.uint32)


def choose_cuts(places: np.ndarray, costs: np.ndarray, window: int, last: bool) -> list[int]:
    """Ends of the windows that tile places[0]..places[-1] with the least padding and cutting cost.

    No two neighbouring places are more than ``window`` apart. Unless this is the ``last`` of
    the stream, the final window may end early and what follows is left for the next call.
    """
    at, cost = places.tolist(), costs.tolist()
    # total[i] + at[i] orders the starts: whatever the end, a lower value needs less padding.
    order, came_from = [at[0]], [0]
    queue = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - window:
            queue.popleft()
        i = queue[0]
        came_from.append(i)
        value = order[i] + window + cost[j]
        order.append(value)
        while queue and order[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    j = len(at) - 1
    if not last:
        tail = next(i for i in range(j, -1, -1) if at[i] <= at[-1] - window or i == 0)
        j = min(range(tail, j + 1), key=lambda i: order[i] - at[i] + at[-1] - at[i]) if tail else j
    cuts = []
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return cuts[::-1]


def _split_rest(start: int, end: int, window: int) -> list[int]:
    """Ends of windows for the rest of a stream: padded, or cut to powers of two if that costs less."""
    length = end - start
    parts = [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]
    if window - length <= (len(parts) - 1) * MID_SENTENCE_CUT:
        return [end]
    return (start + np.cumsum(parts)).tolist()


class _Stream:
    """Tokens of a partition that are not yet cut into windows."""

    def __init__(self, window: int, ends: np.ndarray, follows: np.ndarray):
        self.window, self.ends, self.follows = window, ends, follows
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple] = []  # doc_id, tokens of the document already cut off, its tokens
        self.size = self.sequence = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.ids += (ids, _END)
        self.docs.append((doc_id, 0, len(ids) + 1))
        self.size += len(ids) + 1

    def _places(self, ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cost = np.full(len(ids) + 1, -1, np.int64)
        cost[STEP::STEP] = MID_SENTENCE_CUT
        cost[1:-1][self.ends[ids[:-1]] & self.follows[ids[1:]]] = SENTENCE_CUT
        cost[doc_ends] = 0
        cost[0] = 0
        places = np.flatnonzero(cost >= 0)
        return places, cost[places]

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces (doc_id, start, doc_tokens, sequence, offset, ids) of the windows that are settled."""
        if not self.size:
            return
        ids = np.concatenate(self.ids)
        doc_ends = np.cumsum([total - done for _, done, total in self.docs])
        cuts = choose_cuts(*self._places(ids, doc_ends), self.window, last)
        if last:
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = _split_rest(start, cuts[-1], self.window)
        edges = np.unique(np.concatenate([[0], cuts, doc_ends[doc_ends < cuts[-1]]]))
        windows = np.concatenate([[0], cuts])
        owner = np.searchsorted(doc_ends, edges[:-1], "right")
        within = np.searchsorted(windows, edges[:-1], "right") - 1
        doc_starts = np.concatenate([[0], doc_ends[:-1]])
        for a, b, d, w in zip(edges[:-1].tolist(), edges[1:].tolist(), owner.tolist(), within.tolist()):
            doc_id, done, total = self.docs[d]
            yield doc_id, done + a - int(doc_starts[d]), total, self.sequence + w, a - int(windows[w]), ids[a:b]
        self.sequence += len(cuts)
        end = cuts[-1]
        d = int(np.searchsorted(doc_ends, end, "right"))
        rest = self.docs[d:]
        if rest:
            doc_id, done, total = rest[0]
            rest[0] = (doc_id, done + end - int(doc_starts[d]), total)
        self.ids, self.docs, self.size = [ids[end:]], rest, len(ids) - end


def pack_documents(docs: DataFrame, ranks_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document (``doc_id, text``) in a window.

    ``doc_id``; ``start``: the document's tokens before the piece; ``doc_tokens``: all its
    tokens with the end id; ``sequence_id`` of the window; ``offset`` of the piece there;
    ``length``; ``ids``: its token ids as little-endian unsigned 32-bit integers.
    """
    path = ranks_path or default_ranks()
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [T.StructField("doc_id", id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "doc_tokens", "sequence_id", "offset", "length")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ends, follows = _tokenizer(path)
        stream = _Stream(window, ends, follows)
        first_id = TaskContext.get().partitionId() << 40
        types = None

        def table(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if rows := list(pieces):
                doc_id, start, total, sequence, offset, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_id, types),
                        pa.array(start, pa.int64()),
                        pa.array(total, pa.int64()),
                        pa.array([first_id + s for s in sequence], pa.int64()),
                        pa.array(offset, pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    ],
                    names=schema.names,
                )

        for batch in batches:
            types = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, _encode(text.as_py() or "", path))
                if stream.size >= SPAN:
                    yield from table(stream.cut(last=False))
        yield from table(stream.cut(last=True))

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
