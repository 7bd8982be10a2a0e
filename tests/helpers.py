"""Result comparison helpers for tests."""

import datetime as dt
import decimal

import duckdb

TABLES = ["usage_records", "feed_lines", "audit_lines", "location_pings", "ping_log_lines"]


def norm_value(v):
    if isinstance(v, float):
        # Sums of doubles depend on their order beyond twelve digits.
        return float(f"{round(v, 6):.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(norm_value(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def as_multiset(rows):
    return sorted(norm_rows(rows), key=_key)


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
