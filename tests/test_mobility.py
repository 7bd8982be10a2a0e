"""Stays, visits and dwell on a hand-worked example, edge cases, and the
bucketed neighbour scan against a plain per-subscriber window."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellscope.operators import mobility as M

PING_DDL = "id long, sub_id string, start_date_time timestamp_ntz, cell_id int, location_id string"

# Three subscribers between a park, a dock and a hall on one afternoon (made up for the test).
AFTERNOON = [
    (1, "R", "14:00", "PARK"), (2, "R", "14:20", "PARK"), (3, "T", "14:05", "DOCK"), (4, "V", "14:40", "HALL"),
    (5, "T", "14:30", "DOCK"), (6, "R", "14:50", "DOCK"), (7, "R", "15:05", "DOCK"), (8, "T", "15:10", "PARK"),
    (9, "R", "15:40", "PARK"), (10, "R", "16:10", "HALL"), (11, "T", "16:00", "HALL"), (12, "V", "16:40", "PARK"),
    (13, "R", "16:45", "PARK"),
]

CELLS = {"PARK": 11, "DOCK": 12, "HALL": 13}
HORIZON = "2026-03-04 18:00:00"


@pytest.fixture(scope="module")
def afternoon(spark):
    at = lambda t: dt.datetime.strptime(f"2026-03-04 {t}", "%Y-%m-%d %H:%M")
    return spark.createDataFrame([(i, s, at(t), CELLS[loc], loc) for i, s, t, loc in AFTERNOON], PING_DDL)


def _dwell(df):
    return {(r[0], r[1]): (r[2], r[3], r[4]) for r in df.collect()}


@pytest.mark.parametrize("target_rows", [1, 2, 5, 10**6])
def test_dwell_per_subscriber_fixed_horizon(afternoon, target_rows):
    got = _dwell(M.location_dwell(afternoon, HORIZON, target_rows=target_rows))
    assert got == {
        ("R", "PARK"): (155, 75, 30), ("R", "DOCK"): (50, 50, 50), ("R", "HALL"): (35, 35, 35),
        ("T", "DOCK"): (65, 65, 65), ("T", "PARK"): (50, 50, 50), ("T", "HALL"): (120, 120, 120),
        ("V", "HALL"): (120, 120, 120), ("V", "PARK"): (80, 80, 80),
    }


def test_dwell_feed_order_reproduces_global_row_order(afternoon):
    got = _dwell(M.location_dwell(afternoon, HORIZON, visits="feed_order", id_bucket=4))
    assert got[("T", "DOCK")] == (65, 40, 25)
    assert got[("R", "PARK")] == (155, 75, 30)


def test_dwell_data_horizon(afternoon):
    got = _dwell(M.location_dwell(afternoon, None, target_rows=2))
    assert got[("R", "PARK")] == (80, 50, 0)
    assert got[("T", "HALL")] == (45, 45, 45)
    assert got[("V", "PARK")] == (5, 5, 5)


def test_subscriber_totals_add_up_to_horizon_minus_first_ping(afternoon):
    d = M.location_dwell(afternoon, HORIZON).groupBy("sub_id").agg(F.sum("total_duration").alias("t"))
    assert {r[0]: r[1] for r in d.collect()} == {"R": 240, "T": 235, "V": 200}


def test_dwell_is_ordered(afternoon):
    keys = [(r[0], r[1]) for r in M.location_dwell(afternoon, HORIZON).collect()]
    assert keys == sorted(keys)


def test_visit_numbers_and_feed_order_groups(afternoon):
    visits = {r["id"]: r["visit"] for r in M.subscriber_visits(afternoon, 2).collect()}
    assert visits == {1: 0, 2: 0, 6: 1, 7: 1, 9: 2, 10: 3, 13: 4, 3: 0, 5: 0, 8: 1, 11: 2, 4: 0, 12: 1}
    groups = {r["id"]: r["group_id"] for r in M.feed_order_runs(afternoon, 4).collect()}
    assert groups == {1: 0, 2: 0, 3: 2, 4: 3, 5: 3, 6: 3, 7: 3, 8: 5, 9: 5, 10: 8, 11: 8, 12: 7, 13: 7}


def test_gap_totals_credit_the_later_location(afternoon):
    got = {(r[0], r[1]): r[2] for r in M.location_gap_totals(afternoon).collect()}
    assert got == {
        ("R", "PARK"): 90, ("R", "DOCK"): 45, ("R", "HALL"): 30,
        ("T", "DOCK"): 25, ("T", "PARK"): 40, ("T", "HALL"): 50, ("V", "PARK"): 120,
    }


def test_edge_cases(spark):
    t = lambda m, s=0, us=0: dt.datetime(2026, 3, 1, 10, m, s, us)
    rows = [
        (1, "lone", t(0), 1, "L1"),
        (2, "x", t(0), 1, None),          # null location on a first ping
        (3, "x", t(0), 2, "L2"),          # equal time, larger id
        (4, "x", t(5, 0, 900000), 3, None),
        (5, "x", t(5, 1, 100000), 3, None),
        (5, "x", t(5, 1, 100000), 3, None),  # a repeated row
        (6, None, t(6), 1, "L1"),         # no subscriber: left out
        (7, "x", None, 1, "L1"),          # no time: left out
    ]
    df = spark.createDataFrame(rows, PING_DDL)
    stays = {r["id"]: r["stay_minutes"] for r in M.stays(df, "2026-03-01 10:10:00").collect()}
    assert stays == {1: 10.0, 2: 0.0, 3: 5.0, 4: 1 / 60, 5: (600 - 301) / 60}
    visits = {r["id"]: r["visit"] for r in M.subscriber_visits(df).collect()}
    assert visits == {1: 0, 2: 0, 3: 1, 4: 2, 5: 2}
    before = {r["id"]: r["stay_minutes"] for r in M.stays(df, "2026-03-01 09:00:00").collect()}
    assert before[1] == -60.0
    assert M.location_dwell(spark.createDataFrame([], PING_DDL), HORIZON).count() == 0


def _brute_force_sequence(df):
    w = Window.partitionBy("sub_id").orderBy("start_date_time", "id")
    kept = M.kept_pings(df)
    chg = F.when(F.lag("location_id").over(w).isNull() & F.lag("id").over(w).isNull(), 0).when(
        ~F.col("location_id").eqNullSafe(F.lag("location_id").over(w)), 1).otherwise(0)
    b = kept.select(
        "id",
        F.lag("start_date_time").over(w).alias("prev_ts"),
        F.lead("start_date_time").over(w).alias("next_ts"),
        chg.alias("chg"), "sub_id", "start_date_time",
    )
    return b.select(
        "id", "prev_ts", "next_ts",
        F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("visit"),
    )


def test_adaptive_buckets_split_only_heavy_subscribers(spark):
    rows = [(i, "hot" if i % 3 else f"s{i}", dt.datetime(2026, 3, 1) + dt.timedelta(minutes=i), 1, "L") for i in range(300)]
    df = spark.createDataFrame(rows, PING_DDL).withColumn("sec", F.unix_timestamp("start_date_time"))
    b = M.adaptive_buckets(df, "sub_id", "sec", target_rows=20)
    per = {r[0]: (r[1], r[2]) for r in b.groupBy("sub_id").agg(F.count_distinct("_b"), F.max(F.col("_b"))).collect()}
    assert per["hot"][0] >= 8
    assert all(v == (1, 0) for k, v in per.items() if k != "hot")
    sizes = [r[0] for r in b.where("sub_id = 'hot'").groupBy("_b").count().select("count").collect()]
    assert max(sizes) <= 2 * 20


def test_bucketed_scan_equals_plain_window_with_a_hot_subscriber(spark):
    rng = random.Random(7)
    rows, start = [], dt.datetime(2026, 3, 1)
    for i in range(3000):
        sub = "hot" if rng.random() < 0.4 else f"s{rng.randint(1, 30)}"
        ts = start + dt.timedelta(seconds=rng.randint(0, 3 * 86400), microseconds=rng.choice([0, 500000]))
        loc = rng.choice(["L1", "L2", "L3", None, "l1", "L1 "])
        rows.append((i * 3, sub, ts, rng.randint(1, 9), loc))
    rows += rows[:50]
    df = spark.createDataFrame(rows, PING_DDL)
    want = {r["id"]: (r["prev_ts"], r["next_ts"], r["visit"]) for r in _brute_force_sequence(df).collect()}
    for target in (1, 7, 100, 10**6):
        rows_got = M.ping_sequence(df, target).collect()
        got = {r["id"]: (r["next_start_date_time"], r["visit"], r["has_prev"]) for r in rows_got}
        assert {k: (v[1], v[2]) for k, v in want.items()} == {k: (v[0], v[1]) for k, v in got.items()}
        assert all(got[k][2] == (want[k][0] is not None) for k in want)


def test_out_of_order_pings_equal_plain_running_max(spark):
    rng = random.Random(3)
    rows = [(i, f"s{rng.randint(1, 4)}", dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randint(0, 500)), 1, "L")
            for i in range(400)]
    df = spark.createDataFrame(rows, PING_DDL)
    w = Window.partitionBy("sub_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = (df.withColumn("lb", F.max("start_date_time").over(w))
            .where(F.col("start_date_time") < F.col("lb")).select("id", "lb").collect())
    got = M.out_of_order_pings(df, id_bucket=16).select("id", "latest_before").collect()
    assert sorted(map(tuple, want)) == sorted(map(tuple, got))


def test_feed_order_runs_equal_global_row_numbers(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 10**6), f"s{rng.randint(1, 5)}", dt.datetime(2026, 3, 1, 0, rng.randint(0, 59)), 1,
             rng.choice(["L1", "L2", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, PING_DDL)
    kept = M.kept_pings(df)
    want = kept.select(
        "id",
        (F.row_number().over(Window.orderBy("id")) - F.row_number().over(Window.partitionBy("location_id").orderBy("id"))).alias("g"),
    ).collect()
    got = M.feed_order_runs(df, id_bucket=1000).select("id", "group_id").collect()
    assert sorted(map(tuple, want)) == sorted(map(tuple, got))


def test_dwell_plans_stay_in_the_jvm(afternoon):
    for df in (M.location_dwell(afternoon, HORIZON, visits="feed_order"), M.location_dwell(afternoon, HORIZON)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_daily_dwell_splits_stays_at_midnight(spark, afternoon):
    rows = [(1, "s", dt.datetime(2026, 3, 1, 23, 0), 1, "L1"), (2, "s", dt.datetime(2026, 3, 3, 1, 30), 1, "L2")]
    df = spark.createDataFrame(rows, PING_DDL)
    got = {(r.location_id, r.day): r.minutes for r in M.daily_location_dwell(df, "2026-03-03 02:00:00").collect()}
    assert got == {("L1", dt.date(2026, 3, 1)): 60.0, ("L1", dt.date(2026, 3, 2)): 1440.0,
                   ("L1", dt.date(2026, 3, 3)): 90.0, ("L2", dt.date(2026, 3, 3)): 30.0}
    days = M.daily_location_dwell(afternoon, HORIZON).groupBy("sub_id").agg(F.sum("minutes")).collect()
    assert {r[0]: r[1] for r in days} == {"R": 240, "T": 235, "V": 200}


def test_cell_handovers(afternoon):
    for target in (1, 10**6):
        got = {(r.from_cell, r.to_cell): (r.handovers, r.subscribers) for r in M.cell_handover_counts(afternoon, target).collect()}
        assert got == {(11, 12): (1, 1), (12, 11): (2, 2), (11, 13): (2, 2), (13, 11): (2, 2)}


def test_revisit_intervals(afternoon):
    for target in (1, 10**6):
        got = {(r.sub_id, r.location_id): tuple(r)[2:] for r in M.location_revisit_intervals(afternoon, HORIZON, target).collect()}
        # R leaves the park at 14:50 and returns at 15:40, leaves at 16:10 and returns at 16:45.
        assert got == {("R", "PARK"): (2, 35.0, 42.5, 50.0)}


def test_a_stray_time_does_not_undo_the_split_of_a_busy_subscriber(spark):
    rows = [(i, "hot", dt.datetime(2026, 3, 1) + dt.timedelta(seconds=40 * i), 1, f"L{i % 3}") for i in range(20_000)]
    rows.append((20_000, "hot", dt.datetime(1970, 1, 1), 1, "L0"))
    df = spark.createDataFrame(rows, PING_DDL)
    b = M.adaptive_buckets(df.withColumn("sec", F.unix_timestamp("start_date_time")), "sub_id", "sec", target_rows=1000)
    assert max(r[1] for r in b.groupBy("_b").count().collect()) <= 2000
    key = lambda r: (r["id"], r["visit"])
    assert sorted(map(key, M.subscriber_visits(df, 1000).collect())) == sorted(map(key, M.subscriber_visits(df).collect()))


def test_feed_order_runs_with_sparse_ids(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(-2**62, 2**62), "s", dt.datetime(2026, 3, 1), 1, rng.choice(["L1", "L2", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, PING_DDL)
    ranks, at, want = 0, {}, {}
    for i, _, _, _, loc in sorted(rows, key=lambda r: r[0]):
        ranks, at[loc] = ranks + 1, at.get(loc, 0) + 1
        want[i] = ranks - at[loc]
    assert {r["id"]: r["group_id"] for r in M.feed_order_runs(df).collect()} == want


def test_co_presence_counts_equal_listed_pairs(spark):
    from cellscope.operators import presence as P

    rng = random.Random(4)
    rows = [(i, f"s{rng.randint(1, 40)}", dt.datetime(2026, 3, 1, rng.randint(0, 23)), 1, "L") for i in range(120)]
    hours = {}
    for _, sub, at, _, _ in rows:
        hours.setdefault(sub, set()).add(at.hour)
    common = [len(hours[a] & hours[b]) for a in hours for b in hours if a < b]
    got = P.location_co_presence(spark.createDataFrame(rows, PING_DDL)).collect()
    assert [tuple(r)[2:] for r in got] == [(sum(c > 0 for c in common), sum(common))]
    bits, people = P.np.array([1, 6, 9, 1 << 23]), P.np.array([5, 2, 7, 1])
    assert P._apart_directly(bits, people) == P._apart_by_subsets(bits, people)
