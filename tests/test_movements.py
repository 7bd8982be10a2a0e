"""Routes, key places and companions against plain versions, on pings made up for the test."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from cellscope.operators import mobility, movements
from cellscope.schemas import PING_SCHEMA


def made_up_pings(seed, subscribers=12, n=400, places=6, days=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(seconds=rng.randrange(days * 86400))
        rows.append((i, rng.choice([None, *map(str, range(subscribers))]), rng.choice([None] + 20 * [at]), 1, rng.choice([None, *"ABCDEFGH"[:places]])))
    return rows + rows[:20]


def test_frequent_routes(spark):
    rows = made_up_pings(1, n=250)
    days = defaultdict(list)
    for i, sub, at, _, place in sorted({r for r in rows if r[1] and r[2] and r[4]}, key=lambda r: (r[2], r[0])):
        days[sub, at.date()].append(place)
    followed = defaultdict(set)
    for (sub, _), places in days.items():
        visits = [p for p, _ in itertools.groupby(places)]
        for n in range(2, len(visits) + 1):
            for route in set(itertools.combinations(visits, n)):
                followed[route].add(sub)
    expected = {r: len(s) for r, s in followed.items() if len(s) >= 4}
    got = movements.frequent_routes(spark.createDataFrame(rows, PING_SCHEMA), min_share=0.3).collect()
    assert {tuple(r.route): r.subscribers for r in got} == expected and len(got) == len(expected) > 20
    assert movements.frequent_routes(spark.createDataFrame([], PING_SCHEMA)).count() == 0


def test_key_locations(spark):
    pings = spark.createDataFrame([*made_up_pings(2, subscribers=40, n=120, places=8), (900, "end", dt.datetime(2026, 3, 1), 1, "A"), (901, "end", dt.datetime(2026, 3, 2), 1, "last")], PING_SCHEMA)
    moves = [r for r in mobility.location_transitions(pings).collect() if r.from_location and r.to_location]
    names = sorted({p for r in moves for p in r[:2]})
    step = np.zeros((len(names), len(names)))
    for r in moves:
        step[names.index(r.from_location), names.index(r.to_location)] = r.moves
    out = step.sum(axis=1, keepdims=True)
    assert (out == 0).any()
    step = np.where(out > 0, 0.85 * step / np.where(out > 0, out, 1) + 0.15 / len(names), 1 / len(names))
    share = np.linalg.matrix_power(step, 200)[0]
    got = {r.location_id: r.centrality for r in movements.key_locations(pings).collect()}
    assert [got[n] for n in names] == pytest.approx(share.tolist(), rel=5e-5) and len(got) == len(names)
    assert movements.key_locations(pings.limit(0)).count() == 0


def test_travel_companions(spark):
    rng = random.Random(3)
    rows = made_up_pings(4, subscribers=30, n=3000, places=8, days=2)
    rows += [(10_000 + i, sub + "c", at, 1, place) for i, sub, at, _, place in rows if sub and at and rng.random() < 0.8]
    slots = defaultdict(set)
    for _, sub, at, _, place in rows:
        if sub and at and place:
            slots[sub].add((place, at.replace(minute=0, second=0)))
    expected = {}
    for a, b in itertools.combinations(sorted(slots), 2):
        both = slots[a] & slots[b]
        overlap = len(both) / len(slots[a] | slots[b])
        if overlap >= 0.5 and len({p for p, _ in both}) > 1:
            expected[a, b] = (len(both), overlap)
    got = {(r.sub_a, r.sub_b): (r.shared_slots, r.overlap) for r in movements.travel_companions(spark.createDataFrame(rows, PING_SCHEMA)).collect()}
    assert got.items() <= expected.items() and len(got) >= 0.9 * len(expected) > 20
