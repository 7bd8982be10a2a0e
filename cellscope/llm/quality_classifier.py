"""Document quality by co-training of two classifiers that see different things.

One classifier sees the text (how its bytes are distributed and the measures of the quality
rules), the other only the metadata (language, source, length). Both start from labelled
documents. In each of ``ROUNDS`` rounds each labels, in every language and source, the documents it
is surest of for the other, and both are fitted again. Their scores are then calibrated on labelled
documents held out from training and combined, and every document is scored.

Up to ``LABELLED`` labelled documents are fitted on the driver. All other documents take part in the
exchange: Spark adds up what they say about the weights, two matrices whose size does not depend on
the corpus. What is seen of a document is computed once and written.

Null or empty texts and null metadata are values like any other. Repeated rows score alike, an empty
table gives an empty result, other columns do not matter, and without labels of both kinds every
document scores the share of good labels.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import Pull, chance, features_of, fit_logistic, logits, sampled
from cellscope.llm.quality_rules import MEASURES, measure_texts
from cellscope.llm.textscan import text_runs
from cellscope.sinks.writers import written

LABELLED = 8000
ROUNDS = 4
#: In each round a classifier labels so much more of a language and source for the other, if it is sure.
EXCHANGED = 0.05
SURE = np.log(0.9 / 0.1)
#: All labels from the other classifier together count at most as much as this share of the given ones.
EXCHANGED_WEIGHT = 0.25
METADATA_SLOTS = 64
TEXT_WIDTH = 256 + 6


class View(NamedTuple):
    """A classifier and the calibration of its scores."""

    weights: np.ndarray
    scale: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return logits(logits(x, self.weights)[:, None], self.scale)


class QualityModel(NamedTuple):
    text: View
    metadata: View
    prior: float  # log odds of good quality


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of byte shares, and rates of symbols, repeats and capitals."""
    shares = [np.zeros((0, 256))]
    for run in text_runs(texts):
        row = np.repeat(np.arange(run.rows), np.diff(run.offsets))
        counts = np.bincount(row * 256 + run.data, minlength=run.rows * 256).reshape(-1, 256)
        shares.append(np.sqrt(counts / np.maximum(np.diff(run.offsets), 1)[:, None]))
    measured = measure_texts(texts)
    m = {name: measured.field(name).to_numpy() for name in MEASURES}
    words, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    rates = [
        m["n_symbols"] / chars, m["n_capitals"] / chars, m["n_repeat_words"] / words,
        m["n_dup_lines"] / np.maximum(m["n_lines"], 1), chars / words / 10, np.log1p(m["n_words"]) / 10,
    ]
    return np.column_stack([np.concatenate(shares), *rates])


def metadata_features(slots: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Indicators of the hashed language and source, and the length."""
    pairs = np.array(slots.flatten().to_numpy()).reshape(-1, 2)
    x = np.zeros((len(pairs), 2 * METADATA_SLOTS + 2))
    rows = np.arange(len(pairs))
    x[rows, pairs[:, 0]] = 1
    x[rows, METADATA_SLOTS + pairs[:, 1]] = 1
    length = np.log1p(np.maximum(n_chars.fill_null(0).to_numpy(), 0)) / 10
    x[:, -2], x[:, -1] = length, length**2
    return x


def seen_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the classifiers see: ``by_text``, and ``slots`` (of language and source) with ``n_chars``."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(METADATA_SLOTS)).cast("long")

    def of(texts: pa.Array) -> pa.Array:
        x = text_features(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * TEXT_WIDTH), pa.array(x.ravel(), pa.float32()))

    by_text = F.arrow_udf(of, "array<float>")("text")
    seen = docs.select(
        "doc_id", by_text.alias("by_text"), F.array(slot("lang"), slot("source")).alias("slots"), F.col("n_chars").cast("long").alias("n_chars")
    )
    return written(seen, "quality_views")


def _views(by_text: pa.Array, slots: pa.Array, n_chars: pa.Array) -> list[np.ndarray]:
    text = np.array(by_text.flatten().to_numpy(), np.float64).reshape(-1, TEXT_WIDTH)
    return [text, metadata_features(slots, n_chars)]


def _scores(views: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """Rounded, since the last digits of equal rows differ between batches, and equal rows should fall on one side of a level."""
    return [np.round(logits(v, w), 6) for v, w in zip(views, weights)]


def _group(slots: pa.Array) -> np.ndarray:
    """The number of each row's language and source."""
    return slots.flatten().to_numpy().reshape(-1, 2) @ np.array([METADATA_SLOTS, 1])


def sure_levels(pool: DataFrame, weights: list[np.ndarray], share: float, good: float) -> np.ndarray:
    """[view, 0 or 1, language and source]: the score up to which a view calls a document bad, and from which good.
    They leave ``share`` of each language and source, ``good`` of it good, or less where the view is not sure."""

    def of(by_text: pa.Array, slots: pa.Array, n_chars: pa.Array) -> pa.Array:
        scores = _scores(_views(by_text, slots, n_chars), weights)
        return pa.StructArray.from_arrays([pa.array(_group(slots)), *map(pa.array, scores)], names=["group", "s0", "s1"])

    scored = pool.select(F.arrow_udf(of, "group long, s0 double, s1 double")("by_text", "slots", "n_chars").alias("_s"))
    cuts = [F.percentile_approx(f"_s.{s}", [share * (1 - good), 1 - share * good]).alias(s) for s in ("s0", "s1")]
    levels = np.zeros((2, 2, METADATA_SLOTS**2))
    for r in scored.groupBy("_s.group").agg(*cuts).collect():
        levels[:, :, r.group] = r.s0, r.s1
    return np.stack([np.minimum(levels[:, 0], -SURE), np.maximum(levels[:, 1], SURE)], axis=1)


def exchange(pool: DataFrame, weights: list[np.ndarray], levels: np.ndarray) -> list[tuple[int, Pull]]:
    """For each view how many documents of ``pool`` the other one labels, and where their labels pull its weights."""
    sizes = [1 + len(w) + len(w) ** 2 for w in weights]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(n) for n in sizes]
        for batch in batches:
            views, group = _views(*batch.columns), _group(batch.column(1))
            scores = _scores(views, weights)
            for me, other in ((0, 1), (1, 0)):
                good = scores[other] >= levels[other, 1, group]
                given = np.flatnonzero(good | (scores[other] <= levels[other, 0, group]))
                x = np.column_stack([views[me][given], np.ones(len(given))])
                slope = x.T @ (chance(scores[me][given]) - good[given])
                # No logistic curve bends more than a quarter, so that no step goes too far.
                sums[me] += np.concatenate([[len(given)], slope, (x.T @ x / 4).ravel()])
        found = np.concatenate(sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["cell", "value"])

    # Every task sends its sums, so there are no more tasks than cores.
    tasks = pool.sparkSession.sparkContext.defaultParallelism
    parts = pool.select("by_text", "slots", "n_chars").coalesce(tasks).mapInArrow(add_up, "cell long, value double")
    table = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(sum(sizes))
    total[table["cell"].to_numpy()] = table["value"].to_numpy()
    pulls = []
    for w, part in zip(weights, np.split(total, [sizes[0]])):
        slope, bend = part[1 : 1 + len(w)], part[1 + len(w) :].reshape(len(w), len(w))
        pulls.append((int(part[0]), Pull(w, slope, bend)))
    return pulls


def co_train(views: list[np.ndarray], y: np.ndarray, pool: DataFrame) -> list[np.ndarray]:
    """Weights of one classifier per view, from labelled rows as each view sees them and the other documents."""
    weights = [fit_logistic(view, y) for view in views]
    for k in range(1, ROUNDS + 1):
        pulls = exchange(pool, weights, sure_levels(pool, weights, k * EXCHANGED, y.mean()))
        weights = [
            fit_logistic(view, y, pull=pull.scaled(min(1.0, EXCHANGED_WEIGHT * len(y) / max(n, 1))))
            for view, (n, pull) in zip(views, pulls)
        ]
    return weights


def fit_quality(seen: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from ``labels`` (``doc_id, quality``) and all other documents of ``seen_documents``."""
    chosen = written(sampled(labels.where("quality is not null"), LABELLED).select("doc_id", "quality"), "quality_labels")
    known = features_of(seen, chosen, F.struct("by_text", "slots", "n_chars"))
    y = known["quality"].to_numpy().astype(float)
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    held_out = np.zeros(len(y), bool)
    for value in (0, 1):
        held_out[np.flatnonzero(y == value)[::4]] = True
    if any(len(np.unique(y[part])) < 2 for part in (held_out, ~held_out)):
        flat = lambda width: View(np.zeros(width + 1), np.array([0.0, prior]))
        return QualityModel(flat(TEXT_WIDTH), flat(2 * METADATA_SLOTS + 2), prior)
    views = _views(*known["features"].combine_chunks().flatten())
    pool = seen.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    weights = co_train([v[~held_out] for v in views], y[~held_out], pool)
    calibrated = [
        View(w, fit_logistic(logits(v[held_out], w)[:, None], y[held_out], ridge=0.01)) for v, w in zip(views, weights)
    ]
    return QualityModel(*calibrated, prior)


def quality(model: QualityModel) -> Column:
    """Struct of the chances of good quality by text, by metadata and by both, and ``kept``: more likely good than
    not. For rows of ``seen_documents``."""

    def of(by_text: pa.Array, slots: pa.Array, n_chars: pa.Array) -> pa.Array:
        text, metadata = (view.score(x) for view, x in zip(model, _views(by_text, slots, n_chars)))
        # The views are independent given the quality, so their evidence beyond the prior adds up.
        both = text + metadata - model.prior
        return pa.StructArray.from_arrays(
            [*(pa.array(chance(s)) for s in (text, metadata, both)), pa.array(both >= 0)],
            names=["text_score", "metadata_score", "quality", "kept"],
        )

    return F.arrow_udf(of, "text_score double, metadata_score double, quality double, kept boolean")("by_text", "slots", "n_chars")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_score, metadata_score, quality, kept`` of every document (``doc_id, text, lang, source, n_chars``)."""
    seen = seen_documents(docs)
    return seen.select("doc_id", quality(fit_quality(seen, labels)).alias("_q")).select("doc_id", "_q.*")
