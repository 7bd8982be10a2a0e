"""Usage placed by pings, against a plain version, on records and pings made up for the test."""

import bisect
import datetime as dt
import random
from collections import defaultdict

import pytest

from cellscope.operators import mobility, traffic
from cellscope.schemas import PING_SCHEMA, USAGE_COLUMNS, USAGE_SCHEMA

START = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(5)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(600))
    pings = [(i, rng.choice(["1", "1", "1", "2", "3", None]), rng.choice([at(), at(), at(), None]), i % 3, rng.choice(["A", "B", None])) for i in range(150)]
    usage = [{"SubscriberId": rng.choice(["1", "1", "2", "4"]), "StartTime": rng.choice([f"{at()} +0000", f"{at()} +0000", "soon"]),
              "TotalBytes": str(n), "IMEI": str(n)} for n in range(120)]
    return pings + pings[:10], [tuple(r.get(c) for c in USAGE_COLUMNS) for r in usage]


@pytest.mark.parametrize("target_rows", [4, 10**6])
def test_traffic_by_location(spark, made_up, target_rows):
    pings, usage = made_up
    seen = defaultdict(list)
    for i, sub, at, _, place in sorted({p for p in pings if p[1] and p[2]}, key=lambda p: (p[2], p[0])):
        seen[sub].append((at, place))
    expected = defaultdict(lambda: [0, set(), 0])
    for row in usage:
        r = dict(zip(USAGE_COLUMNS, row))
        sub, place = r["SubscriberId"], None
        if r["StartTime"] != "soon":
            before = bisect.bisect_right([t for t, _ in seen[sub]], dt.datetime.fromisoformat(r["StartTime"][:19]))
            place = seen[sub][before - 1][1] if before else None
        entry = expected[place]
        entry[0], entry[2] = entry[0] + 1, entry[2] + int(r["TotalBytes"])
        entry[1].add(sub)
    got = traffic.traffic_by_location(spark.createDataFrame(usage, USAGE_SCHEMA), spark.createDataFrame(pings, PING_SCHEMA), target_rows)
    assert {r.location_id: (r.records, r.subscribers, r.total_bytes) for r in got.collect()} == {p: (n, len(s), b) for p, (n, s, b) in expected.items()}


def plain_hours(usage, pings):
    seen = sorted({p for p in pings if p[1] and p[2]}, key=lambda p: (p[2], p[0]))
    parse = lambda t: dt.datetime.fromisoformat(t[:19]) if t and t != "soon" else None
    out = defaultdict(float)
    for row in set(usage):
        r = dict(zip(USAGE_COLUMNS, row))
        if r["SubscriberId"] in (None, "x") or r["TotalBytes"] in (None, "n/a"):
            continue
        start, end, size = parse(r["StartTime"]), parse(r["EndTime"]), int(r["TotalBytes"])
        if not start:
            out[None, None] += size
            continue
        mine = [(p[2], p[4]) for p in seen if p[1] == r["SubscriberId"]]
        end = end if end and end > start else start + dt.timedelta(microseconds=1)
        cuts = sorted({start, end} | {t for t in [p[0] for p in mine] + [START + dt.timedelta(hours=h) for h in range(-48, 72)] if start < t < end})
        for a, b in zip(cuts, cuts[1:]):
            out[next((place for t, place in reversed(mine) if t <= a), None), a.hour] += size * ((b - a) / (end - start))
    return out


def test_traffic_by_location_hour(spark, made_up):
    """Odd rows too: copies, null or worded ids and bytes, no end, an end before the start, long before any ping."""
    pings, usage = made_up[0], []
    rng = random.Random(6)
    for n, row in enumerate(made_up[1]):
        r = dict(zip(USAGE_COLUMNS, row))
        end = START + dt.timedelta(minutes=rng.randrange(900))
        r |= {"EndTime": rng.choice([f"{end}", f"{end} +0400", None, "soon"])}
        r |= rng.choice([{}, {}, {}, {"SubscriberId": None}, {"SubscriberId": "x"}, {"TotalBytes": "n/a"}, {"TotalBytes": None}, {"StartTime": "2026-02-27 22:30:00"}])
        usage += [tuple(r.values())] * (1 + n % 2)
    got = traffic.traffic_by_location_hour(spark.createDataFrame(usage, USAGE_SCHEMA), spark.createDataFrame(pings, PING_SCHEMA))
    assert {(r.location_id, r.hour_of_day): r.total_bytes for r in got.collect()} == pytest.approx(plain_hours(usage, pings))
    # Copies are found over whole records once; what follows handles only the fields it needs.
    assert "Attribute10" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("report", [
    mobility.stays, mobility.location_dwell, mobility.location_transitions, mobility.previous_ping_gaps,
    mobility.cell_handover_counts, mobility.location_revisit_intervals, mobility.visit_rule_differences])
def test_cutting_long_histories_changes_no_result(spark, made_up, report):
    pings = spark.createDataFrame(made_up[0], PING_SCHEMA)
    whole, cut = (sorted(map(tuple, report(pings, target_rows=n).collect()), key=str) for n in (10**6, 4))
    assert whole == cut and whole
