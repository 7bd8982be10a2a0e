"""Ordered outputs and plan shape of the jobs."""

from cellscope.plans import mobility_jobs, ping_log_jobs


def _key(row):
    return tuple((v is not None, v) for v in row)


def test_sorted_ping_log_is_in_order(spark, data_dir):
    rows = [tuple(r) for r in ping_log_jobs.sorted_ping_log_job(spark, f"{data_dir}/sf0.001").collect()]
    assert rows == sorted(rows, key=_key)
    assert len(rows) > 0


def test_dwell_report_is_ordered_by_subscriber_then_location(spark, data_dir):
    rows = [(r[0], r[1]) for r in mobility_jobs.location_dwell_job(spark, f"{data_dir}/sf0.001").collect()]
    assert rows == sorted(rows, key=_key)


def test_dwell_plan_keeps_pings_in_the_jvm_and_partitioned(spark, data_dir):
    df = mobility_jobs.location_dwell_job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
