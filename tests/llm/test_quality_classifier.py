"""What the two quality classifiers tell each other, against a plain calculation in numpy."""

import numpy as np
import pytest

from cellscope.llm import quality_classifier as qc
from cellscope.llm.labelled import chance, fit_logistic


@pytest.fixture(scope="module")
def seen(spark):
    """Half of the texts, made up for the test, are symbols; sources differ in how many."""
    rows = [(i, "$# %% " * (i % 9 + 1) if i % 10 < 3 + 4 * (i % 2) else f"word{i} and more " * (i % 7 + 1), "en", f"s{i % 2}", i % 50) for i in range(400)]
    rows += [(None, None, None, None, None), (7, "", "en", "s1", 0)]
    return qc.seen_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


def test_exchange_equals_a_plain_calculation(seen):
    table = seen.toArrow().combine_chunks()
    columns = [table[c].chunk(0) for c in ("by_text", "slots", "n_chars")]
    views, group = qc._views(*columns), qc._group(columns[1])
    symbols = np.array([t[ord("$")] > 0 for t in views[0]])
    assert 100 < symbols.sum() < 300
    short = (views[1][:, -2] < np.log1p(25) / 10).astype(float)
    weights = [fit_logistic(views[0], ~symbols, ridge=0.01), fit_logistic(views[1], short, ridge=0.001)]
    levels = qc.sure_levels(seen, weights, 0.4, 0.5)
    pulls = qc.exchange(seen, weights, levels)
    scores = [np.round(np.column_stack([v, np.ones(len(v))]) @ w, 6) for v, w in zip(views, weights)]
    for me, other in ((0, 1), (1, 0)):
        n, slope, bend = 0, 0, 0
        for g in np.unique(group):
            low, high = np.quantile(scores[other][group == g], [0.2, 0.8], method="inverted_cdf")
            assert levels[other, :, g] == pytest.approx([min(low, -qc.SURE), max(high, qc.SURE)])
            for i in np.flatnonzero(group == g):
                good = scores[other][i] >= levels[other, 1, g]
                if good or scores[other][i] <= levels[other, 0, g]:
                    x = np.append(views[me][i], 1)
                    n, slope, bend = n + 1, slope + x * (chance(scores[me][i]) - good), bend + np.outer(x, x) / 4
        assert pulls[me][0] == n > 50
        np.testing.assert_allclose(pulls[me][1].slope, slope, atol=1e-9)
        np.testing.assert_allclose(pulls[me][1].bend, bend, atol=1e-9)


def test_labels_of_the_other_view_teach(spark):
    """Only the source tells good from bad where no text is labelled in that style; the text classifier learns it."""
    styles = {("good", 0): "plain words here", ("good", 1): "PLAIN WORDS HERE", ("bad", 0): "12 34 56 78", ("bad", 1): "()() (()) ()"}
    rows, labels = [], []
    for i in range(1200):
        kind, style = ("good", "bad")[i % 2], int(i % 3 > 0)
        rows.append((i, " ".join([styles[kind, style]] * (1 + i % 5)), "en", kind, 10))
        if not style:
            labels.append((i, int(kind == "good")))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = qc.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).toPandas().set_index("doc_id")
    unseen = got[got.index % 3 > 0]
    assert (unseen.kept == (unseen.index % 2 == 0)).all()
    assert ((unseen.text_score > 0.5) == (unseen.index % 2 == 0)).mean() > 0.99
