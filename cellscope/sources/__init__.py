"""Readers for the feeds: Parquet tables, usage CSV files, compressed archives,
raw feed lines, positional ping logs and declared ping tables."""

from cellscope.sources.tables import read_table

__all__ = ["read_table"]
