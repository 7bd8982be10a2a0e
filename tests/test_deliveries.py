"""Differences of deliveries, weighted samples and activity in ranges of days, on rows made up for the test."""

import datetime as dt
import random

import pytest

from cellscope.operators import activity, deliveries, usage
from cellscope.schemas import LINE_SCHEMA, USAGE_COLUMNS, USAGE_SCHEMA


def test_delivery_differences(spark):
    rng = random.Random(1)
    first = {(f, n): rng.choice(["", "a", "a\r", " a"]) for f in ("x", "y") for n in range(1, 3000)}
    second = dict(first) | {("x", 700): "changed", ("y", 5000): "", ("z", 1): "new"}
    swapped = [("x", 10), ("x", 11)]
    second[swapped[0]], second[swapped[1]] = "one", "other"
    first[swapped[0]], first[swapped[1]] = "other", "one"
    del second["y", 1]
    frames = [spark.createDataFrame([(*k, v) for k, v in d.items()], LINE_SCHEMA) for d in (first, second)]
    expected = {(*k, first.get(k), second.get(k)) for k in first | second if first.get(k) != second.get(k)}
    assert set(map(tuple, deliveries.delivery_differences(*frames).collect())) == expected and len(expected) == 6
    assert deliveries.delivery_differences(frames[0], frames[0].repartition(7)).count() == 0
    assert deliveries.delivery_differences(frames[0].limit(0), frames[1]).count() == len(second)


def record(**values):
    return tuple((dict.fromkeys(USAGE_COLUMNS) | values).values())


def test_weighted_sample(spark):
    rows = [record(SubscriberId=str(i), ServiceName="web" if i % 2 else None, TotalBytes="900" if i % 10 == 1 else "1") for i in range(4000)]
    rows += [record(SubscriberId="1", ServiceName="few", TotalBytes=b) for b in ("5", "0", "-1", "n/a", None)]
    frame = spark.createDataFrame(rows + rows[:500], USAGE_SCHEMA)
    got = usage.byte_weighted_sample(frame, 100, seed=4).collect()
    count = lambda rows, name: sum(r.ServiceName == name for r in rows)
    assert (count(got, "web"), count(got, None), count(got, "few")) == (100, 100, 1)
    assert sum(r.ServiceName == "web" and r.TotalBytes == "900" for r in got) > 90
    assert len(set(got)) == len(got) and set(got) <= set(frame.collect())
    again = usage.byte_weighted_sample(frame.distinct().repartition(5), 100, seed=4).collect()
    assert set(again) == set(got) != set(usage.byte_weighted_sample(frame, 100, seed=5).collect())


def test_active_subscribers_in_ranges(spark):
    rng = random.Random(2)
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 5, 8, 9, 20)]
    seen = {d: {str(rng.randrange(4000)) for _ in range(rng.randrange(1, 2500))} for d in days}
    rows = [record(SubscriberId=s, StartTime=f"{d} 10:00:00 +0400") for d, subs in seen.items() for s in subs]
    blocks = activity.activity_blocks(activity.daily_activity(spark.createDataFrame(rows + rows[:50], USAGE_SCHEMA)))
    exact = lambda a, b: len(set().union(*(s for d, s in seen.items() if a <= d <= b)))
    got = activity.active_in_ranges(blocks).collect()
    assert len(got) == 28
    asked = [(dt.date(2026, 2, 1), dt.date(2026, 3, 4)), (dt.date(2026, 3, 6), dt.date(2026, 3, 7)), (dt.date(2026, 3, 4), dt.date(2026, 4, 9))]
    got += activity.active_in_ranges(blocks, spark.createDataFrame(asked, "first_day date, last_day date")).collect()
    assert len(got) == 31
    for r in got:
        assert r.subscribers_estimate == pytest.approx(exact(r.first_day, r.last_day), rel=0.05)
