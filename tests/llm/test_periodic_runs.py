"""Periodic runs against a plain search over all periods; all texts are made up for the test."""

import random

import pytest

from cellscope.llm import periodic_runs, queries
from cellscope.llm.periodic_runs import collapse_runs


def plain_runs(words):
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(words[i : j + q - d] == words[i + d : j + q] for d in range(1, q)):
                found.append((i, j + q - i, q))
            i = max(i + 1, j)
    return sorted((s, n, q) for s, n, q in found)


def texts():
    rng = random.Random(11)
    out = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a　b  a\tb a b a\nb", "é " * 9 + "end"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))]
            words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
        out.append(" ".join(words))
    # A long period whose words repeat with a short one, and periods inside periods.
    inner = ["x", "y"] * 30 + ["z"]
    out += [" ".join(inner * 5), " ".join((["k"] * 20 + ["l"] * 3) * 6), "same " * 5000, " ".join(f"w{k % 700}" for k in range(3000))]
    return out


def test_runs_equal_a_plain_search(spark):
    given = texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(given)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(given)
    for i, text in enumerate(given):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        expected = plain_runs(words) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 6)
        assert [tuple(r) for r in got[i].runs] == expected, text
        gone = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " + "d " * 8), (None, None)], "doc_id long, text string")
    one, none = sorted(queries.periodic_run_report(docs).collect(), key=lambda r: -r.n_runs)
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 8, 2, 4000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("width", [1, 3, 8])
def test_forward_minimum(width):
    import numpy as np

    values = np.random.default_rng(1).integers(0, 99, 50).astype(np.uint64)
    assert periodic_runs._forward_minimum(values, width).tolist() == [min(values[i : i + width]) for i in range(50)]
