"""The window networks against plain sums, and on texts they were not trained on; all texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellscope.llm import pseudo_likelihood as model


def made_up_text(rng, n):
    """Every word follows from the one two places before it, most of the time."""
    words = [rng.randrange(20), rng.randrange(20)]
    while len(words) < n:
        words.append((7 * words[-2] + 3) % 20 if rng.random() < 0.8 else rng.randrange(20))
    return " ".join(f"word{w}" for w in words)


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(made_up_text(rng, 40),) for _ in range(300)] + [(None,), ("",)], "text string")
    counts = model.word_counts(docs)
    words, n = model._sorted_counts(counts)
    return model.trained_network(docs, words), model.word_shares(counts, words, n)


def test_scores_equal_plain_sums(spark, fitted):
    network, shares = fitted
    texts = [made_up_text(random.Random(9), 12), None, "word3", "", "word5 word1"]
    names = sorted({w for t in texts if t for w in t.split()})
    run = next(model.folded_runs(pa.array([" ".join(names)])))
    known = np.searchsorted(network.words, run.hashes(*run.words()[:2]))
    place = dict(zip(names, (1 + model.RARE_CLASSES + known).tolist()))

    def chances(words, at):
        """Of every class to stand at one place."""
        near = lambda i: place[words[i]] if 0 <= i < len(words) else 0
        frequent = (near(at - 1) > model.RARE_CLASSES) + (near(at + 1) > model.RARE_CLASSES)
        total = np.zeros(model.CLASSES)
        for d in range(model.REACH):
            odds = np.exp(network.left[d][near(at - d - 1)].astype(float) + network.right[d][near(at + d + 1)])
            total += network.shares[frequent, d] * odds / odds.sum()
        return total

    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    got = {r.i: r.l for r in docs.select("i", model.log_likelihood(F.col("text"), network, shares).alias("l")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        each = [chances(words, at) for at in range(len(words))]
        assert [c.sum() for c in each] == pytest.approx([1.0] * len(words))
        assert got[i].n_words == len(words)
        assert got[i].log_likelihood == pytest.approx(sum(np.log(c[place[w]]) for c, w in zip(each, words)), abs=1e-3)


def test_a_wider_window_predicts_unseen_texts_better(spark, fitted):
    network, shares = fitted
    rng = random.Random(77)
    docs = spark.createDataFrame([(made_up_text(rng, 40),) for _ in range(60)], "text string")
    mean = lambda net: docs.select(F.avg(model.log_likelihood(F.col("text"), net, shares)["log_likelihood"])).first()[0] / 40
    nearest_only = network._replace(shares=np.tile([1.0, 0.0, 0.0], (3, 1)))
    assert mean(network) > mean(nearest_only) + 0.3
