"""Near-duplicate groups against a comparison of all pairs; all texts are made up for the test."""

import random
import re

import pytest

from cellscope.llm import minhash
from cellscope.sinks.writers import written


def family(rng, words, copies, edits):
    out = []
    for _ in range(copies):
        text = list(words)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


def made_up_texts():
    rng = random.Random(21)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = some(60)
    out = [None, "", " ", "one", "ONE", "one two", "two one", "a b c", "a b c a b c"]
    out += family(rng, some(90), 40, 6) + family(rng, some(300), 12, 20) + family(rng, some(12), 10, 1)
    out += [" ".join(shared + some(rng.choice([5, 40, 90]))) for _ in range(40)]
    return out


def groups_of_all_pairs(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((least[i], least[j]))
                least = [x if g == y else g for g in least]
    return [len(s) for s in sets], least


@pytest.mark.parametrize("paired, block", [(32, 1024), (2, 9), (1, 1024)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, paired, block):
    """The lower limits send most documents through long lists in blocks."""
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    texts = made_up_texts()
    sizes, least = groups_of_all_pairs(texts)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(4)
    got = {r.doc_id: r for r in minhash.near_duplicate_groups(docs, paired=paired).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == list(zip(sizes, least))


def test_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(None, text), (None, None), (7, text), (7, text), (9, text + " more"), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(None, 28, 7), (None, 0, None), (7, 28, 7), (7, 28, 7), (9, 29, 7), (None, 1, None)], key=str)
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_and_sets_are_shuffled_once(spark):
    """Steps that need the same sketches or sets read one shuffle, so that disk use does not add up."""
    rows = spark.range(50).selectExpr("id AS node", "size(array(id)) AS n", "array(id, id + 1) AS retained", "array(id, id + 1) AS shingles")
    rows = written(rows, "minhash_test")
    lists = written(rows.selectExpr("node", "explode(retained) AS value", "n"), "minhash_test")
    options = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        sketches = rows.select("node", "n", "retained").join(rows.select("node"), "node", "left_semi")
        sets = rows.select("node", "shingles")
        linked = minhash._paired_links(lists, sets, 85).union(minhash._block_links(lists, sets, 85))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (minhash._lists(sketches, 85), linked)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for plan, column in zip(plans, ("retained", "shingles")):
        assert len(re.findall(rf"FileScan parquet \[[^]]*{column}#", plan)) == 1
