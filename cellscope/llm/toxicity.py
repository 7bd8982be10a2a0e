"""Toxicity as expected severity, by cumulative-link ordinal regression on the words and word stems of a text.

One weight per term is shared by all ordered thresholds; threshold k gives the probability
that a text is worse than grade k, and their sum is the expected severity. Terms enter
the model if their presence tells toxic from other training texts clearly. It is fitted on a bounded
sample of labelled documents (``PER_LABEL`` of either label) and scores every document.

Where labels only say toxic or not, ``graded`` orders the toxic ones by how densely they use
the words that give them away. Null and empty texts have the severity of a text without any
telling word. Repeated rows score alike, an empty table gives an empty result, other columns do
not matter, and without labels of both kinds nothing is toxic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import features_of, sampled
from cellscope.llm.textscan import HashLookup, TextRun, folded_runs

PER_LABEL = 2500
#: Besides whole words, their first so many bytes count, which inflected forms share.
STEMS = (4, 5, 6)
GRADES = 4
MIN_TEXTS = 5
#: A term counts in full where it makes up one in so many terms of a text.
FULL_RATE = 100
#: The low byte of a term's hash is left free for its count in a text.
COUNT = np.uint64(255)
MIN_Z = 5.0
MIN_RATIO = 4.0
STEPS = 600


class SeverityModel(NamedTuple):
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one fewer than the grades

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, or worse."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -30, 30)))


def _terms(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word and of the stems of longer words."""
    start, end, row = run.words()
    terms, rows = [run.hashes(start, end)], [row]
    for size in STEMS:
        long = end - start > size
        terms.append(run.hashes(start[long], start[long] + size) ^ np.uint64(size))
        rows.append(row[long])
    return np.concatenate(terms) & ~COUNT, np.concatenate(rows)


def _counted(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term of each text, its row and its count, in the order of rows."""
    term, row = _terms(run)
    order = np.lexsort((term, row))
    term, row = term[order], row[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return term[first], row[first], np.diff(np.append(first, len(term)))


def _counted_terms(texts: pa.Array) -> pa.Array:
    lists, sizes = [np.zeros(0, np.uint64)], []
    for run in folded_runs(texts):
        term, row, count = _counted(run)
        lists.append(term | np.minimum(count, 255).astype(np.uint64))
        sizes.append(np.bincount(row, minlength=run.rows))
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists).view(np.int64)))


def _value(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How much a term says: its share of the text, up to a limit, so that chance finds in long texts say little."""
    return np.minimum(1.0, FULL_RATE * count / np.maximum(total, 1))


def _telling_terms(term: np.ndarray, value: np.ndarray, of_toxic: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms that carry clearly more weight in toxic texts than in others."""
    terms, which, texts = np.unique(term, return_inverse=True, return_counts=True)
    n1, n0 = toxic.sum(), (~toxic).sum()
    total, squares = np.bincount(which, value), np.bincount(which, value**2)
    in_toxic = np.bincount(which, value * of_toxic)
    spread = squares / (n1 + n0) - (total / (n1 + n0)) ** 2
    more = in_toxic / n1 - MIN_RATIO * (total - in_toxic) / n0
    z = (in_toxic / n1 - (total - in_toxic) / n0) / np.sqrt(spread * (1 / n1 + 1 / n0) + 1e-12)
    return terms[(texts >= MIN_TEXTS) & (z > MIN_Z) & (more > 0)]


def graded(toxic: np.ndarray, density: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grade 0 for texts that are not toxic; the others from 1 up by equal shares of rising density."""
    cuts = np.quantile(density[toxic], np.arange(1, grades - 1) / (grades - 1)) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, density), 0)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, ridge: float = 2e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a proportional-odds model by gradient steps (Adam)."""
    n, width = x.shape
    # The first threshold, then the logarithms of the steps to the next ones, then the weights.
    p = np.concatenate([[2.0], np.zeros(grades - 2), np.ones(width)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    above = grade[:, None] > np.arange(grades - 1)[None, :]
    cut = grades - 1
    for t in range(1, STEPS + 1):
        steps = np.exp(p[1:cut])
        thresholds = p[0] + np.concatenate([[0.0], np.cumsum(steps)])
        s = 1 / (1 + np.exp(np.clip(thresholds[None, :] - (x @ p[cut:])[:, None], -30, 30)))  # P(worse than k)
        edge = np.column_stack([np.ones(n), s, np.zeros(n)])
        rows = np.arange(n)
        likelihood = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9)
        slope = np.column_stack([np.zeros(n), s * (1 - s), np.zeros(n)])
        by_score = -(slope[rows, grade] - slope[rows, grade + 1]) / likelihood / n
        by_threshold = np.zeros((n, grades + 1))
        by_threshold[rows, grade] += slope[rows, grade] / likelihood / n
        by_threshold[rows, grade + 1] -= slope[rows, grade + 1] / likelihood / n
        by_threshold = by_threshold.sum(axis=0)[1:grades]
        gradient = np.concatenate(
            [[by_threshold.sum()], steps * by_threshold[::-1].cumsum()[::-1][1:], x.T @ by_score + ridge * p[cut:]]
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        p -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return p[cut:], p[0] + np.concatenate([[0.0], np.cumsum(np.exp(p[1:cut]))])


def fit_severity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> SeverityModel:
    """The model fitted on up to ``per_label`` documents of either value of ``labels.toxic``."""
    chosen = sampled(labels.where("toxic = 1"), per_label).union(sampled(labels.where("toxic = 0"), per_label))
    table = features_of(docs, chosen.select("doc_id", "toxic"), F.arrow_udf(_counted_terms, "array<long>")("text"))
    toxic = table["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 30.0))
    lists = table["features"].combine_chunks()
    packed = np.array(lists.flatten().to_numpy()).view(np.uint64)
    row = np.repeat(np.arange(len(toxic)), np.array(lists.value_lengths().to_numpy(), np.int64))
    term, count = packed & ~COUNT, (packed & COUNT).astype(np.int64)
    value = _value(count, np.bincount(row, count, len(toxic))[row])
    terms = _telling_terms(term, value, toxic[row], toxic)
    x = np.zeros((len(toxic), len(terms)))
    if len(terms):
        at, which = HashLookup(terms).find(term)
        x[row[at], which] = value[at]
    grade = graded(toxic, x.sum(axis=1))
    return SeverityModel(terms, *fit_ordinal(x, grade, GRADES))


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct of expected ``severity``, the likeliest side of each threshold as ``grade``, and ``toxic``: grade above 0."""

    def of(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        lookup = HashLookup(model.terms)
        for run in folded_runs(texts):
            term, row = _terms(run)
            total = np.bincount(row, minlength=run.rows)
            at, which = lookup.find(term)
            seen, count = np.unique(row[at] * (len(model.terms) + 1) + which, return_counts=True)
            row, which = np.divmod(seen, len(model.terms) + 1)
            scores.append(np.bincount(row, model.weights[which] * _value(count, total[row]), run.rows))
        at_least = model.at_least(np.concatenate(scores))
        grade = (at_least >= 0.5).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(at_least.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
            names=["severity", "grade", "toxic"],
        )

    return F.arrow_udf(of, "severity double, grade int, toxic boolean")(text)


def score_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, severity, grade, toxic`` of every document, learned from ``labels`` (``doc_id, toxic``)."""
    scored = docs.select("doc_id", severity(F.col("text"), fit_severity(docs, labels)).alias("_s"))
    return scored.select("doc_id", "_s.*")
