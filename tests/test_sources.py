"""Feed-line, ping-log, archive, CSV and declared-table sources, and the writers."""

import csv
import datetime as dt
import io
import os
import tarfile

import pytest

from cellscope.schemas import USAGE_HEADER, USAGE_SCHEMA
from cellscope.sinks.writers import publish_together, read_published, write_csv
from cellscope.sources import ping_log
from cellscope.sources.location_table import declare_ping_table
from cellscope.sources.usage_csv import read_usage_csv

LINES = "file_name string, line_no long, value string"


def line_df(spark, values):
    return spark.createDataFrame([("f.udr", i + 1, v) for i, v in enumerate(values)], LINES)


def csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def test_ping_log_parse(spark):
    values = [
        "K7,2026 03 04 09 30 00,58,PORT",
        "M2,2026 03 04 09 30 00,,YARD\r",
        ",2026 03 04 09 31 00,7,",
        "N5,2026 02 30 09 30 00,1,X",     # no such date
        "N5,2026 03 04 09 30,1,X",        # no seconds
        "N5,2026-03-04 09:30:00,1,X",
        "N5,2026 03 04 09 30 00,1,X,extra",
        "N5,2026 03 04 09 30 00,99999999999,X",
        "",
    ]
    df = line_df(spark, values)
    good = {r.line_no: (r.sub_id, r.start_date_time, r.cell_id, r.location_id) for r in ping_log.parse_ping_log(df).collect()}
    t = dt.datetime(2026, 3, 4, 9, 30)
    assert good == {1: ("K7", t, 58, "PORT"), 2: ("M2", t, None, "YARD"), 3: (None, t.replace(minute=31), 7, None)}
    assert sorted(r.line_no for r in ping_log.ping_log_rejects(df).collect()) == [4, 5, 6, 7, 8]


def _tgz(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in members:
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_usage_csv_round_trip(spark, scratch):
    rows = [tuple(v for v in (["  padded ", "a,b", 'q"uote', "line\nbreak", "\tTab", "ünï", None] + [None] * 29)),
            tuple(["x"] * 36)]
    df = spark.createDataFrame(rows, USAGE_SCHEMA)
    write_csv(df, f"{scratch}/in", header=True)
    back = read_usage_csv(spark, f"{scratch}/in")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_usage_csv_keeps_quoted_empty_strings(spark, scratch):
    df = spark.createDataFrame([tuple([""] + [None] * 35)], USAGE_SCHEMA)
    write_csv(df, f"{scratch}/in", header=True)
    assert read_usage_csv(spark, f"{scratch}/in").collect()[0][0] is None
    assert read_usage_csv(spark, f"{scratch}/in", keep_empty_strings=True).collect()[0][0] == ""


def test_declared_ping_table_is_reused(spark, scratch):
    path = f"{scratch}/pings"
    spark.createDataFrame(
        [(1, "A ", dt.datetime(2026, 3, 1, 1, 2, 3, 500000), None, "zn00001")],
        "id long, sub_id string, start_date_time timestamp_ntz, cell_id int, location_id string",
    ).write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("ignoreTrailingWhiteSpace", "false").csv(path)
    first = declare_ping_table(spark, "pings_reuse_test", path).collect()
    again = declare_ping_table(spark, "pings_reuse_test", path).collect()
    assert first == again
    assert first[0]["sub_id"] == "A " and first[0]["start_date_time"] == dt.datetime(2026, 3, 1, 1, 2, 3, 500000)
    assert first[0]["cell_id"] is None


def test_write_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("a",)], "v string")
    write_csv(df, f"{scratch}/out")
    with pytest.raises(Exception):
        write_csv(df, f"{scratch}/out")


def test_publish_together_hides_uncommitted_runs(spark, scratch):
    root = f"{scratch}/pub"
    a = spark.createDataFrame([(1,)], "n int")
    publish_together(spark, root, {"summary": a, "rejected": a})
    # An interrupted attempt leaves files that are never committed.
    spark.createDataFrame([(99,)], "n int").write.parquet(f"{root}/runs/999999999999999-broken/summary")
    assert [r.n for r in read_published(spark, root, "summary").collect()] == [1]
    b = spark.createDataFrame([(2,)], "n int")
    publish_together(spark, root, {"summary": b, "rejected": b})
    assert [r.n for r in read_published(spark, root, "summary").collect()] == [2]
    assert [r.n for r in read_published(spark, root, "rejected").collect()] == [2]


def test_raw_lines_keep_headers_blanks_and_carriage_returns(spark, scratch):
    from cellscope.sources.raw_lines import read_raw_lines

    with open(f"{scratch}/a.udr", "w", newline="") as fh:
        fh.write(USAGE_HEADER + "\nx,1\r\n\nlast")
    with open(f"{scratch}/b.udr", "w", newline="") as fh:
        fh.write("only\n")
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.value) for r in read_raw_lines(spark, scratch, scratch + "-lines").collect())
    assert got == [("a.udr", 1, USAGE_HEADER), ("a.udr", 2, "x,1\r"), ("a.udr", 3, ""), ("a.udr", 4, "last"),
                   ("b.udr", 1, "only")]


def test_pings_landed_after_the_declaration_are_read(spark, scratch):
    row = lambda i: spark.createDataFrame([(i, "s", None, 1, "")], "id long, sub_id string, start_date_time timestamp_ntz, cell_id int, location_id string")
    path = scratch + "/pings"
    row(1).write.csv(path)
    assert declare_ping_table(spark, "landing_pings", path).count() == 1
    row(2).write.mode("append").csv(path)
    got = declare_ping_table(spark, "landing_pings", path).collect()
    assert sorted(r.id for r in got) == [1, 2] and {r.location_id for r in got} == {""}


def test_a_large_file_is_split_and_keeps_its_line_numbers(spark, scratch):
    lines = [f"{i}," + "x" * (i % 50) for i in range(60_000)]
    with open(f"{scratch}/big.udr", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    from cellscope.sources.raw_lines import read_raw_lines

    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        rows = read_raw_lines(spark, scratch, scratch + "-lines")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spark.read.parquet(scratch + "-lines").select("_split").distinct().count() > 1
    assert [r.value for r in rows.orderBy("line_no").collect()] == lines
    assert [r.line_no for r in rows.select("line_no").orderBy("line_no").collect()] == list(range(1, 60_001))
