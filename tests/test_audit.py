"""Raw-line audits on a small bag of lines."""

import pytest

from cellscope.operators import audit


@pytest.fixture(scope="module")
def bag(spark):
    values = ["a", "a", "a", "b", "b", "c"]
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")


def lists(spark, rows):
    return spark.createDataFrame(rows, "list_name string, value string")


def values(df, col="value"):
    return sorted(r[col] for r in df.collect())


def test_counts_and_duplicates(bag):
    assert audit.feed_record_count(bag).collect()[0].lines == 6
    assert {r.value: r.copies for r in audit.duplicate_lines(bag).collect()} == {"a": 3, "b": 2}


def test_fixed_size_sample(bag):
    four = audit.fixed_size_sample(bag, 4, seed=11)
    assert four.count() == 4
    assert sorted(four.collect()) == sorted(audit.fixed_size_sample(bag, 4, seed=11).collect())
    assert four.select("line_no").distinct().count() == 4
    assert audit.fixed_size_sample(bag, 10, seed=11).count() == 6
    assert {tuple(r) for r in four.collect()} <= {tuple(r) for r in bag.collect()}


def test_multiset_surplus(spark, bag):
    sample = lambda vs: spark.createDataFrame([(v,) for v in vs], "value string")
    assert values(audit.multiset_surplus(sample(["a", "c"]), bag)) == []
    assert values(audit.multiset_surplus(sample(["c", "c", "z"]), bag)) == ["c", "z"]
    got = audit.sample_not_in_source(lists(spark, [("extract_1", "c"), ("extract_1", "c"), ("extract_1", "z"),
                                                   ("other", "q")]), bag)
    assert sorted(map(tuple, got.collect())) == [("extract_1", "c"), ("extract_1", "z")]


def test_duplicate_lists(spark, bag):
    l = lists(spark, [("dup_list_ok", "a"), ("dup_list_ok", "b"), ("dup_list_bad", "a"), ("dup_list_bad", "z"),
                      ("dup_list_bad", "a"), ("dup_list_bad", "c")])
    assert sorted(map(tuple, audit.unlisted_duplicates(l, bag).collect())) == [("dup_list_bad", "b")]
    assert sorted(map(tuple, audit.listed_not_duplicates(l, bag).collect())) == [
        ("dup_list_bad", "a"), ("dup_list_bad", "c"), ("dup_list_bad", "z")]


def test_blank_key_lines(spark):
    rows = [
        "1,2,3,4,5,6,7,,9",        # empty eighth field
        "1,2,3,4,5,6,7,  ,9",      # only spaces
        "1,2,3",                   # fewer than eight fields
        "",                        # blank line
        "1,2,3,4,5,6,7,\t,9",      # a tab is not blank
        "1,2,3,4,5,6,7,x9,9",
        "a,b,c,d,e,f,g,SubscriberId,i",
    ]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(rows)], "file_name string, line_no long, value string")
    got = {r.line_no: r.value for r in audit.blank_key_lines(df).collect()}
    assert got == {0: "1,2,3,4,5,6,7,,9", 1: "1,2,3,4,5,6,7,,9", 2: "1,2,3", 3: ""}
