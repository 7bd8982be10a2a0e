"""Language-model scores of documents: how well each word is predicted from the words on both its sides.

For each distance of one to three words a network holds an embedding for the word so far on the left, one for
the word so far on the right and an output layer; their sum gives the log probability of the word between. The
probabilities of the distances are mixed, in shares that depend on whether the two nearest words are frequent
ones. A document's score is the sum over its words (masked pseudo-likelihood). The networks predict frequent
words themselves and of any other word its class; the word's share of its class in the whole corpus gives the
rest, so that every word has a probability of its own and those of all words add up to one.

The networks are trained in numpy on all documents: what they need to know of the corpus are the counts
of words at a distance and of words around a gap, which Spark adds up over every text, and then how often
one distance predicts a word so much better than another. These tables depend on the number of classes alone, so that training fits the driver however large the corpus is.
The vocabulary grows with the corpus and stays a Spark table. Its commoner words, a bounded number,
are sent to the tasks; the others are joined to the documents that have them.

Null and empty texts have no words and a score of zero. Repeated rows score alike, an empty table gives
an empty result, and other columns do not matter.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.textscan import HashLookup, folded_runs
from cellscope.sinks.writers import written

FREQUENT_WORDS = 447
RARE_CLASSES = 64
#: Class 0 stands before the first and after the last word of a text.
CLASSES = 1 + RARE_CLASSES + FREQUENT_WORDS
#: At most so many words are sent to the tasks with their counts.
COMMON_WORDS = 1 << 18
#: Words seen on each side.
REACH = 3
#: Steps of a quarter in which the log odds between two distances are counted, from -8 to 8.
ODDS_BINS = 64
EMBEDDING = 32
STEPS = 150
SEED = 7


class Windows(NamedTuple):
    """Words of some texts with what stands around them."""

    classes: np.ndarray  # of all words, with class 0 around every text
    at: np.ndarray  # where the words are among them
    row: np.ndarray  # text of each word
    hashes: np.ndarray  # of each word

    @property
    def word(self) -> np.ndarray:
        return self.classes[self.at]

    def around(self, distance: int) -> tuple[np.ndarray, np.ndarray]:
        return self.classes[self.at - distance], self.classes[self.at + distance]


class WindowNetwork(NamedTuple):
    words: np.ndarray  # sorted hashes of the frequent words
    left: np.ndarray  # [distance, word on the left, word]: its part of the word's log odds
    right: np.ndarray  # [distance, word on the right, word]
    norm: np.ndarray  # [distance, left, right]: logarithm of the sum over all words
    shares: np.ndarray  # [frequent words next to the word, distance]: what each distance counts for

    def by_distance(self, seen: Windows) -> list[np.ndarray]:
        """Log probability of each word from the two words at each distance."""
        word, found = seen.word, []
        for d in range(REACH):
            left, right = seen.around(d + 1)
            found.append(self.left[d][left, word] + self.right[d][right, word] - self.norm[d][left, right])
        return found

    def log_probability(self, seen: Windows) -> np.ndarray:
        nearest, *others = (x.astype(np.float64) for x in self.by_distance(seen))
        shares = self.shares[frequent_neighbours(seen)]
        odds = shares[:, 0] + sum(shares[:, d + 1] * np.exp(x - nearest) for d, x in enumerate(others))
        return nearest + np.log(odds)


def frequent_neighbours(seen: Windows) -> np.ndarray:
    left, right = seen.around(1)
    return (left > RARE_CLASSES).astype(np.int64) + (right > RARE_CLASSES)


class WordShares(NamedTuple):
    words: np.ndarray  # sorted hashes of the commoner words
    log_count: np.ndarray  # of each of them in the corpus
    log_size: np.ndarray  # [class]: logarithm of the count of all its words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in folded_runs(batch.column(0)):
            start, end, _ = run.words()
            word, n = np.unique(run.hashes(start, end), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` for every word of the corpus."""
    counts = docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(counts, "word_counts")


def _sorted_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("word", "n").toArrow()
    words, n = np.array(table["word"], np.int64).view(np.uint64), np.array(table["n"], np.int64)
    order = np.argsort(words)
    return words[order], n[order]


def _rare_class(words: np.ndarray) -> np.ndarray:
    return 1 + (words % np.uint64(RARE_CLASSES)).astype(np.int64)


def word_shares(counts: DataFrame, frequent: np.ndarray, frequent_n: np.ndarray, most: int = COMMON_WORDS) -> WordShares:
    """Sizes of the classes, and the words above a count that at most ``most`` words reach."""
    size = np.zeros(CLASSES)
    for r in counts.groupBy(F.pmod("word", F.lit(RARE_CLASSES)).alias("k")).agg(F.sum("n").alias("n")).collect():
        size[1 + r.k] = r.n
    size -= np.bincount(_rare_class(frequent), frequent_n, CLASSES)
    level = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        total += r.words
        if total > most:
            break
        least = r.level
    words, n = _sorted_counts(counts.where(level >= F.lit(least).cast("long")))
    return WordShares(words, np.log(n), np.log(np.maximum(size, 1)))


def _windows(run, lookup: HashLookup) -> Windows:
    start, end, row = run.words()
    hashes = run.hashes(start, end)
    classes = _rare_class(hashes)
    at, which = lookup.find(hashes)
    classes[at] = 1 + RARE_CLASSES + which
    edges = np.searchsorted(row, np.arange(run.rows + 1))
    classes = np.insert(classes, np.repeat(edges, REACH), 0)
    return Windows(classes, np.flatnonzero(classes), row, hashes)


def _counted(docs: DataFrame, words: np.ndarray, cells: int, cells_of: Callable[[Windows], Iterator[tuple[int, np.ndarray]]]) -> np.ndarray:
    """How often each of ``cells`` cells comes up over all texts; ``cells_of`` gives the first cell of a table
    and places in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, counts = HashLookup(words), np.zeros(cells, np.int64)
        for batch in batches:
            for run in folded_runs(batch.column(0)):
                for first, cell in cells_of(_windows(run, lookup)):
                    n = np.bincount(cell)
                    counts[first : first + len(n)] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["cell", "n"])

    table = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(cells)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def neighbour_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """For each distance, over all texts: [left, word], [right, word] and [left, right] counts of classes."""
    size = CLASSES * CLASSES

    def cells_of(seen: Windows) -> Iterator[tuple[int, np.ndarray]]:
        word = seen.word
        for d in range(REACH):
            left, right = seen.around(d + 1)
            for k, (a, b) in enumerate(((left, word), (right, word), (left, right))):
                yield (3 * d + k) * size, a * CLASSES + b

    return _counted(docs, words, 3 * REACH * size, cells_of).reshape(REACH, 3, CLASSES, CLASSES)


def distance_shares(docs: DataFrame, network: WindowNetwork) -> np.ndarray:
    """The shares of the distances that make all documents likeliest, by expectation maximisation over counts
    of the log odds between the distances."""
    shape = (3,) + (ODDS_BINS,) * (REACH - 1)

    def cells_of(seen: Windows) -> Iterator[tuple[int, np.ndarray]]:
        nearest, *others = network.by_distance(seen)
        steps = [np.clip(np.rint(4 * (x - nearest)).astype(np.int64) + ODDS_BINS // 2, 0, ODDS_BINS - 1) for x in others]
        yield 0, np.ravel_multi_index((frequent_neighbours(seen), *steps), shape)

    counts = _counted(docs, network.words, int(np.prod(shape)), cells_of).reshape(3, -1)
    steps = np.stack(np.unravel_index(np.arange(counts.shape[1]), shape[1:]), axis=1)
    odds = np.hstack([np.ones((len(steps), 1)), np.exp((steps - ODDS_BINS // 2) / 4)])
    shares = np.full((3, REACH), 1 / REACH)
    for _ in range(100):
        part = shares[:, None, :] * odds
        # One more word for each distance keeps all shares above zero.
        won = 1 + (counts[:, :, None] * part / part.sum(axis=2, keepdims=True)).sum(axis=1)
        shares = won / won.sum(axis=1, keepdims=True)
    return shares


def train(by_left: np.ndarray, by_right: np.ndarray, around: np.ndarray) -> list[np.ndarray]:
    """Log odds by left and by right word and their norm, from embeddings that make the counted words
    likeliest between the two, by gradient steps (Adam)."""
    total = max(1.0, around.sum())
    by_left, by_right, around = by_left / total, by_right / total, around / total
    rng = np.random.default_rng(SEED)
    share = by_left.sum(axis=0)
    bias = np.log(share + 1e-7)
    p = [rng.normal(0, 0.1, (CLASSES, EMBEDDING)) for _ in range(3)] + [bias]
    mean, square = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for t in range(STEPS + 1):
        left, right, out, bias = p
        score_left, score_right = left @ out.T + bias, right @ out.T
        score_left[:, 0] = -60.0  # class 0 is never predicted
        e_left, e_right = np.exp(score_left), np.exp(score_right)
        norm = e_left @ e_right.T
        if t == STEPS:
            return [x.astype(np.float32) for x in (score_left, score_right, np.log(norm))]
        weight = around / norm
        d_left = e_left * (weight @ e_right) - by_left
        d_right = e_right * (weight.T @ e_left) - by_right
        gradient = [d_left @ out, d_right @ out, d_left.T @ left + d_right.T @ right, d_left.sum(axis=0)]
        for k, g in enumerate(gradient):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            p[k] = p[k] - 0.03 * (mean[k] / (1 - 0.9 ** (t + 1))) / (np.sqrt(square[k] / (1 - 0.99 ** (t + 1))) + 1e-8)


def trained_network(docs: DataFrame, words: np.ndarray) -> WindowNetwork:
    """The networks of all distances and their shares, from all of ``docs``; ``words`` are the frequent ones."""
    tables = [np.stack(x) for x in zip(*(train(*counts) for counts in neighbour_counts(docs, words)))]
    network = WindowNetwork(words, *tables, np.full((3, REACH), 1 / REACH))
    return network._replace(shares=distance_shares(docs, network))


def log_likelihood(text: Column, network: WindowNetwork, shares: WordShares) -> Column:
    """Struct of ``n_words``, the summed log probability with each word in ``others`` taken as seen once, and
    ``others``: the hashes of the words whose counts ``shares`` does not hold."""

    def of(texts: pa.Array) -> pa.Array:
        lookup, common = HashLookup(network.words), HashLookup(shares.words)
        sums, sizes, others, n_others = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for run in folded_runs(texts):
            seen = _windows(run, lookup)
            word, row, hashes = seen.word, seen.row, seen.hashes
            score = network.log_probability(seen)
            rare = np.flatnonzero(word <= RARE_CLASSES)
            score[rare] -= shares.log_size[word[rare]]
            at, which = common.find(hashes[rare])
            score[rare[at]] += shares.log_count[which]
            other = np.delete(rare, at)
            sums.append(np.bincount(row, score, run.rows))
            sizes.append(np.bincount(row, minlength=run.rows))
            others.append(hashes[other])
            n_others.append(np.bincount(row[other], minlength=run.rows))
        offsets = np.cumsum(np.concatenate(n_others)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(sizes)),
                pa.array(np.concatenate(sums)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(others).view(np.int64))),
            ],
            names=["n_words", "log_likelihood", "others"],
        )

    return F.arrow_udf(of, "n_words long, log_likelihood double, others array<long>")(text)


def score_likelihood(docs: DataFrame, most_common: int = COMMON_WORDS) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document."""
    counts = word_counts(docs)
    frequent, frequent_n = _sorted_counts(counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS))
    network = trained_network(docs, frequent)
    found = log_likelihood(F.col("text"), network, word_shares(counts, frequent, frequent_n, most_common))
    scored = docs.select("doc_id", found.alias("_l")).select("doc_id", "_l.*", F.monotonically_increasing_id().alias("row"))
    scored = written(scored, "word_scores")
    # A word seen once adds nothing to the sum.
    others = scored.select("row", F.explode("others").alias("word")).join(counts.where("n > 1"), "word")
    added = others.groupBy("row").agg(F.sum(F.ln("n")).alias("added"))
    total = F.col("log_likelihood") + F.coalesce("added", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), (total / F.greatest("n_words", F.lit(1))).alias("mean_log_likelihood")
    )
