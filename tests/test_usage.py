"""Subscriber id rules, deduplication and the usage summary on small made-up feeds."""

import datetime as dt
import os

import pytest

from cellscope.functions.ids import int32_subscriber_id, valid_subscriber_id
from cellscope.operators import quality, usage
from cellscope.schemas import USAGE_COLUMNS, USAGE_SCHEMA


def record(sid, start, end, imei, service, total, **extra):
    row = {c: None for c in USAGE_COLUMNS}
    row.update(RecordType="usage_stop", SubscriberId=sid, StartTime=start, EndTime=end, IMEI=imei,
               ServiceName=service, TotalBytes=total, AccessDevice="Phone 1,Maker,GSM,OS", **extra)
    return tuple(row[c] for c in USAGE_COLUMNS)


def at(hms):
    return f"2026-03-01 {hms} +0400"


@pytest.fixture(scope="module")
def feed(spark):
    rows = (
        [record("1", at("08:00:00"), at("08:05:00"), "d2", "web", "100")] * 3
        + [record("1", at("08:10:00"), at("08:20:00"), "d1", "video", "200")]
        + [record("1", at("08:30:00"), at("08:40:00"), "d1", "video", None)]
        + [record("1", at("09:00:00"), at("09:00:30"), "d1", "chat", "50")]
        + [record("2", at("10:00:00"), at("10:00:00"), "d3", "web", "0")]
        + [record(None, at("10:00:00"), at("10:01:00"), "d4", "web", "10")] * 2
        + [record("x9", at("10:00:00"), at("10:01:00"), "d5", "web", "10")]
    )
    return spark.createDataFrame(rows, USAGE_SCHEMA)


VALID_ANY = ["42", "-42", "+42", "007", "2147483647", "-2147483648", " 42 ", "2147483648", "9" * 25, "42\t"]
REJECTED_ANY = [None, "", "   ", "x42", "4.5", "1e3", "1_000", "NULL", "٤٢", "42\n7"]


def test_id_rules(spark):
    df = spark.createDataFrame([(v,) for v in VALID_ANY + REJECTED_ANY], "SubscriberId string")
    got = {r[0]: (r[1], r[2]) for r in df.select("SubscriberId", valid_subscriber_id(), int32_subscriber_id()).collect()}
    for v in VALID_ANY:
        assert got[v][0] is True, v
    for v in REJECTED_ANY:
        assert got[v] == (False, False), v
    for v in ["42", "-42", "+42", "007", "2147483647", "-2147483648"]:
        assert got[v][1] is True, v
    for v in [" 42 ", "2147483648", "9" * 25, "42\t"]:
        assert got[v][1] is False, v


def test_split_and_deduplicate(feed):
    assert quality.rejected_records(feed).count() == 3
    assert quality.valid_records(feed).count() + quality.rejected_records(feed).count() == feed.count()
    distinct = quality.distinct_valid_records(feed)
    assert distinct.count() == 5
    assert quality.distinct_valid_records(distinct).count() == 5
    assert quality.duplicate_records(feed).count() == 1


def test_summary(feed):
    rows = {r["SubscriberId"]: r for r in usage.usage_summary(feed, load_date=dt.date(2026, 3, 2)).collect()}
    assert set(rows) == {"1", "2"}
    one, two = rows["1"], rows["2"]
    assert (one.Total_Bytes, one.Total_Count, one.IMEI, one.Total_Time_In_Mins) == (350, 3, "d2", 60.5)
    assert (one.MostUsedServiceName_1, one.MostUsedServiceName_2) == ("video", "chat")
    assert (two.Total_Bytes, two.Total_Count, two.IMEI, two.Total_Time_In_Mins) == (0, 1, "d3", 0.0)
    assert (two.MostUsedServiceName_1, two.MostUsedServiceName_2) == ("web", "")
    assert one.Insertion_Date == dt.date(2026, 3, 2)
    assert (one.Event_Type, one.MAC_Address, one.Access_Point) == ("Mobile", "N/A", "N/A")


def test_summary_parts_agree_with_summary(feed):
    s = usage.usage_summary(feed).select("SubscriberId", "Total_Bytes", "Total_Count", "IMEI", "Total_Time_In_Mins",
                                         "MostUsedServiceName_1", "MostUsedServiceName_2")
    parts = (usage.subscriber_usage_totals(feed).join(usage.subscriber_device(feed), "SubscriberId")
             .join(usage.subscriber_active_span(feed), "SubscriberId").join(usage.top_two_services(feed), "SubscriberId"))
    assert sorted(s.collect()) == sorted(parts.select(*s.columns).collect())


def test_ranking_keeps_null_names_and_blanks_them_on_request(spark):
    rows = [record("5", at("08:00:00"), at("08:00:00"), "d", None, "1", RecordNumber=str(i)) for i in range(3)]
    rows += [record("5", at("08:00:00"), at("08:00:00"), "d", "NULL", "1", RecordNumber=str(i)) for i in range(2)]
    rows += [record("6", at("08:00:00"), at("08:00:00"), "d", None, "1")]
    df = spark.createDataFrame(rows, USAGE_SCHEMA)
    top = {r[0]: (r[1], r[2]) for r in usage.top_two_services(df).collect()}
    assert top == {"5": (None, "NULL"), "6": (None, "")}
    blank = {r[0]: (r[1], r[2]) for r in usage.top_two_services(df, blank_null_names=True).collect()}
    assert blank == {"5": ("", ""), "6": ("", "")}


def test_dirty_times_and_bytes(spark):
    rows = [
        record("7", "2026-03-01 10:00:00 +0000", "2026-03-01 14:00:00 +0400", "b", "s", " 12"),
        record("7", "2026/03/01 09:00:00 +0400", "2026-03-01T15:00:00", "a", "s", "n/a"),
        record("7", "0000-00-00 00:00:00 +0400", None, "c", "s", "99999999999999999999"),
        record("7", "2026-02-30 10:00:00", "2026-03-01 10:30:00", None, "s", "-1"),
    ]
    df = spark.createDataFrame(rows, USAGE_SCHEMA)
    r = usage.usage_summary(df).collect()[0]
    assert r.Total_Bytes == 11 and r.Total_Count == 4
    assert r.Total_Time_In_Mins == 30.0
    assert r.IMEI == "b"
    assert quality.unparsed_time_records(df).count() == 3


def test_reconciliation_laws(feed):
    r = quality.feed_reconciliation(feed).collect()[0]
    assert r.records == 10 and r.valid_records == 7 and r.rejected_records == 3
    assert (r.distinct_valid_records, r.repeated_valid_records, r.subscribers) == (5, 1, 2)


def test_summary_plan_has_no_python_and_no_join(feed):
    plan = usage.usage_summary(feed)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Join" not in plan


def test_account_report_layout(feed):
    cols = usage.account_report_layout(usage.usage_summary(feed)).columns
    assert cols == ["Account_Number", "MostUsedServiceName_1", "MostUsedServiceName_2", "Event_Type", "IMEI",
                    "MAC_Address", "Access_Point", "Total_Bytes", "Total_Count", "Total_Time", "Insertion_Date"]


def test_service_sessions_split_on_gaps_and_survive_bucketing(spark):
    def rec(sid, hms, service, total, n):
        return record(sid, at(hms), at(hms), "d", service, total, RecordNumber=n)

    rows = [
        rec("1", "08:00:00", "web", "10", "1"),
        rec("1", "08:20:00", "web", "10", "2"),   # 20 minutes after: same session
        rec("1", "09:00:00", "web", "5", "3"),    # 40 minutes after: new session
        rec("1", "09:10:00", "mail", None, "4"),
        rec("1", "09:15:00", None, "1", "5"),
    ] + [rec("2", f"10:{m:02d}:00", "web", "1", str(m)) for m in range(0, 60, 7)]
    df = spark.createDataFrame(rows, USAGE_SCHEMA)
    got = usage.subscriber_service_sessions(df).collect()
    web1 = sorted((r.session, r.records, r.total_bytes) for r in got if r.SubscriberId == "1" and r.ServiceName == "web")
    assert web1 == [(0, 2, 20), (1, 1, 5)]
    assert {r.ServiceName for r in got if r.SubscriberId == "1"} == {"web", "mail", None}
    split = usage.subscriber_service_sessions(df, target_rows=2).collect()
    assert sorted(map(tuple, split), key=str) == sorted(map(tuple, got), key=str)


@pytest.mark.parametrize("target_rows", [1, 10**6])
def test_a_long_record_keeps_its_session_open(spark, target_rows):
    times = [("08:00", "10:00"), ("08:10", "08:15"), ("09:30", "09:31"), ("10:31", "10:40")]
    rows = [
        {"SubscriberId": "5", "ServiceName": "web", "StartTime": f"2026-03-04 {a}:00 +0000", "EndTime": f"2026-03-04 {b}:00 +0000"}
        for a, b in times
    ]
    df = spark.createDataFrame([tuple(r.get(c) for c in USAGE_COLUMNS) for r in rows], USAGE_SCHEMA)
    got = {r.session: r.records for r in usage.subscriber_service_sessions(df, target_rows=target_rows).collect()}
    assert got == {0: 3, 1: 1}


def test_byte_sums_beyond_64_bits_are_null(spark):
    rows = [record("1", at("08:00:00"), at("08:05:00"), "d", s, "9000000000000000000") for s in ("web", "mail")]
    rows.append(record("2", at("08:00:00"), at("08:05:00"), "d", "web", "7"))
    df = spark.createDataFrame(rows, USAGE_SCHEMA)
    want = {"1": None, "2": 7}
    assert {r.SubscriberId: r.Total_Bytes for r in usage.subscriber_usage_totals(df).collect()} == want
    assert {r.SubscriberId: r.Total_Bytes for r in usage.usage_summary(df).collect()} == want


def test_handset_groups_reach_through_others(spark):
    pairs = [("1", "a"), ("2", "a"), ("2", "b"), ("3", "b"), ("4", "c"), ("5", " "), ("6", " "), ("07", "d"), ("7", "d")]
    df = spark.createDataFrame([record(s, at("08:00:00"), at("08:05:00"), i, "web", "1") for s, i in pairs], USAGE_SCHEMA)
    from cellscope.operators.handsets import shared_handset_groups

    assert {tuple(r) for r in shared_handset_groups(df).collect()} == {
        ("1", "1", 3, 2), ("2", "1", 3, 2), ("3", "1", 3, 2), ("07", "07", 2, 1), ("7", "07", 2, 1)}


def test_usage_days_store_each_record_once(feed, scratch):
    from cellscope.plans.usage_jobs import load_usage_days, stored_usage_days

    late = feed.where("ServiceName = 'web'")
    for load in (late, feed, late):
        load_usage_days(load, scratch)
    got = stored_usage_days(feed.sparkSession, scratch)
    assert {r.usage_date for r in got.collect()} == {dt.date(2026, 3, 1)}
    assert sorted(map(str, got.drop("usage_date").collect())) == sorted(map(str, quality.distinct_valid_records(feed).collect()))


def test_usage_days_compare_odd_records_whole(spark, scratch):
    """Records made up for the test: fields null or empty, no day, no valid id; each load is stored without a copy aside."""
    from cellscope.plans.usage_jobs import load_usage_days, stored_usage_days
    from cellscope.session import shared_dir

    make = lambda **fields: tuple((dict.fromkeys(USAGE_COLUMNS) | fields).values())
    day = {"StartTime": "2026-03-01 08:00:00"}
    valid = [make(SubscriberId="1", **day), make(SubscriberId="1", IMEI="", **day), make(SubscriberId=" 1", **day),
             make(SubscriberId="1"), make(SubscriberId="1", StartTime="soon"), make(SubscriberId="1", StartTime="2026-03-02 00:00:00 +0400")]
    rejected = [make(**day), make(SubscriberId="x"), make(SubscriberId="x")]
    for load in (valid[:3] * 2 + rejected, [], valid[1:] * 2 + rejected, valid):
        load_usage_days(spark.createDataFrame(load, USAGE_SCHEMA), scratch)
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert sorted(map(str, map(tuple, stored_usage_days(spark, scratch).collect()))) == sorted(
        str((*r, d)) for r, d in zip(valid, [first, first, first, None, None, second]))
    assert spark.read.parquet(f"{scratch}/rejected/*").count() == 2 * len(rejected)
    assert not os.path.exists(f"{shared_dir(spark)}/cellscope/usage_load")
