"""Incremental jobs: results after stops and restarts equal the batch results."""

import datetime as dt

from cellscope.operators import audit
from cellscope.schemas import LINE_SCHEMA, USAGE_COLUMNS


def record(sid, start, service, total, n="1"):
    row = {c: None for c in USAGE_COLUMNS}
    row.update(RecordNumber=n, SubscriberId=sid, StartTime=f"2026-03-01 {start} +0400",
               EndTime=f"2026-03-01 {start} +0400", IMEI="3500", ServiceName=service, TotalBytes=total)
    return tuple(row[c] for c in USAGE_COLUMNS)


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_fixed_size_sample_is_reproducible_over_files(spark, scratch):
    lines = spark.createDataFrame([("f", i, str(i % 7)) for i in range(500)], LINE_SCHEMA)
    lines.repartition(5).write.parquet(f"{scratch}/lines")
    a = audit.fixed_size_sample(spark.read.parquet(f"{scratch}/lines"), 50, seed=3).collect()
    b = audit.fixed_size_sample(lines, 50, seed=3).collect()
    assert sorted(a) == sorted(b) and len(a) == 50
