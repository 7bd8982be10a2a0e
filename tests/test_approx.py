"""Approximate queries stay within their stated error of exact answers, and
audit jobs keep their invariants."""

import tempfile

from cellscope.plans import mobility_jobs, usage_jobs

from tests.helpers import duckdb_over

VALID = r"COALESCE(regexp_full_match(SubscriberId, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*'), false)"


def test_distinct_subscriber_estimates_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r[0]: r[1] for r in usage_jobs.approx_subscribers_per_service(spark, base).collect()}
    exact = dict(duckdb_over(base).execute(
        f"SELECT ServiceName, COUNT(DISTINCT SubscriberId) FROM usage_records WHERE {VALID} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_top_services_cover_every_service_above_one_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r[0]: r[1] for r in usage_jobs.approx_top_services(spark, base).collect()}
    rows = duckdb_over(base).execute(
        f"SELECT ServiceName, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER () FROM usage_records WHERE {VALID} GROUP BY 1").fetchall()
    for name, n, share in rows:
        if share >= 0.01:
            assert abs(got[name] - n) <= 0.02 * n
        if share < 0.005:
            assert name not in got


def test_visit_minute_quantiles_are_actual_values_near_the_target_rank(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.location_id: r for r in mobility_jobs.approx_visit_minutes_quantiles(spark, base).collect()}
    minutes = {}
    for r in mobility_jobs.visit_durations(spark, base).collect():
        minutes.setdefault(r.location_id, []).append(r.minutes)
    assert set(got) == set(minutes)
    for loc, values in minutes.items():
        values.sort()
        row = got[loc]
        assert row.visits == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * len(values)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values)) + 1


def test_visitor_estimates_per_location_day_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {(r[0], r[1]): r[2] for r in mobility_jobs.approx_visitors_per_location_day(spark, base).collect()}
    exact = {(a, b): c for a, b, c in duckdb_over(base).execute(
        "SELECT location_id, CAST(start_date_time AS DATE), COUNT(DISTINCT sub_id) FROM location_pings "
        "WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
