"""Every text operator on rows with nulls, repeats, shared ids and columns named like its own.

All texts are made up for the test.
"""

import random
from collections import Counter

import pytest

from cellscope.llm import (
    decontaminate,
    html_text,
    line_dedup,
    packing,
    pseudo_likelihood,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    toxicity,
)

CLASHING = ["line", "token", "first", "places", "runs", "node", "print", "item", "score", "measures", "start", "kept", "_doc", "_sampled", "docs"]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    shared = words(1, 90)
    rows = [
        (None, None, None, None, None),
        (None, words(2, 300) + shared, "en", None, 5),
        (None, "short", None, "s", 5),
        (1, shared, "en", "s", 500),
        (1, shared, "en", "s", 500),
        (1, "another text under the same id", "en", "s", 30),
        (2, words(3, 120) + " " + shared + "\n" + words(4, 9), "en", "s", None),
        (3, "", "", "", 0),
        (4, "\n\n \n", "en", "s", 4),
        (5, "x" * 100_000, "en", "s", 100_000),
        (6, words(5, 40_000), "en", "s", 200_000),
        (7, "é\U0001f600 \u0000   " * 60, "en", "s", 1),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    extra = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([r + ("own",) * len(CLASHING) for r in rows], f"{columns}, {extra}").repartition(3)


@pytest.fixture(scope="module")
def odd_labels(spark):
    rows = [(None, 1, 1), (1, None, None), (2, 1, 0), (3, 0, 1), (3, 0, 1), (99, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def odd_benchmark(spark):
    return spark.createDataFrame([(None, words(1, 30)), (1, None), (2, ""), (3, words(9, 30)), (3, words(9, 30))], "item_id long, text string")


@pytest.mark.parametrize("name", ["quality", "lines", "copies", "leaks"])
def test_stages_keep_columns_and_values(odd_docs, odd_benchmark, name):
    stage = {
        "quality": quality_rules.keep_good_documents,
        "lines": line_dedup.drop_repeated_lines,
        "copies": simhash.keep_one_per_group,
        "leaks": lambda docs: decontaminate.drop_leaking_documents(docs, odd_benchmark),
    }[name]
    got = stage(odd_docs)
    assert got.schema.names == odd_docs.schema.names
    rows = got.collect()
    assert all(r["line"] == r["docs"] == "own" for r in rows)
    assert stage(odd_docs.limit(0)).count() == 0
    if name == "lines":
        assert len(rows) == odd_docs.count()
    if name == "copies":
        assert sum(r.doc_id is None for r in rows) == 3
    if name == "leaks":
        assert sorted((r.doc_id or 0) for r in rows) == [0, 0, 1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("name", ["quality rules", "quality", "severity", "likelihood", "copies", "repeats"])
def test_every_row_has_a_result(odd_docs, odd_labels, name):
    operator = {
        "quality rules": quality_rules.quality_verdicts,
        "quality": lambda docs: quality_classifier.score_quality(docs, odd_labels),
        "severity": lambda docs: toxicity.score_severity(docs, odd_labels),
        "likelihood": pseudo_likelihood.score_likelihood,
        "copies": simhash.near_duplicate_groups,
        "repeats": repeats.without_repeats,
    }[name]
    ids = lambda df: sorted((r.doc_id or 0) for r in df.select("doc_id").collect())
    assert ids(operator(odd_docs)) == ids(odd_docs)
    assert operator(odd_docs.limit(0)).count() == 0


def test_repeats_of_texts_under_one_id(odd_docs):
    got = repeats.without_repeats(odd_docs).collect()
    data = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.select("doc_id", "text").collect()]
    often = Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    gone = [len({k for j in range(len(t) - 199) if often[t[j : j + 200]] > 1 for k in range(j, j + 200)}) for _, t in data]
    assert sorted((i or 0, len(t), n) for (i, t), n in zip(data, gone)) == sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got)


def test_every_token_is_packed(odd_docs):
    got = packing.pack_documents(odd_docs)
    ends = got.where("start + length = doc_tokens").count()
    assert ends == odd_docs.count()


def test_odd_pages(spark):
    rows = [(None, None, None, "own"), (1, "u", "<p>" * 5000, "own"), (2, "u", "a < b & c", "own"), (2, "u", "a < b & c", "own"), (3, "u", "<div " + "x" * 100_000, "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract_pages(pages).collect()
    assert sorted(r.text for r in got) == ["", "", "", "a < b & c", "a < b & c"]
    assert html_text.extract_pages(pages.limit(0)).count() == 0
