"""Bounded samples of documents to fit classifiers on, and the fitting of a logistic model."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tables import unused_name


def sampled(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones every time: those whose ``doc_id`` hashes lowest."""
    return rows.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def features_of(docs: DataFrame, ids: DataFrame, features: Column) -> pa.Table:
    """Columns of ``ids`` (a bounded sample with ``doc_id``) and ``features`` of the documents, on the driver."""
    names = {c: unused_name(docs, c) for c in ids.columns}
    found = docs.join(F.broadcast(ids.withColumnsRenamed(names)), F.col("doc_id") == F.col(names["doc_id"]))
    return found.select(*(F.col(n).alias(c) for c, n in names.items() if c != "doc_id"), features.alias("features")).toArrow()


class Pull(NamedTuple):
    """A loss beside that of the fitted rows: its slope at ``weights`` and how it bends around them."""

    weights: np.ndarray
    slope: np.ndarray
    bend: np.ndarray

    def scaled(self, by: float) -> "Pull":
        return Pull(self.weights, self.slope * by, self.bend * by)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12, pull: Pull | None = None) -> np.ndarray:
    """Weights, the intercept last, of a ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = chance(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        if pull:
            gradient += pull.slope + pull.bend @ (weights - pull.weights)
            hessian += pull.bend
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def logits(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
