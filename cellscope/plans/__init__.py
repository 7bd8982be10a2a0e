"""End-to-end jobs and the named queries over a folder of feed tables.

Every named query is a function ``(spark, base_dir) -> DataFrame`` that reads
the tables it needs from ``base_dir`` (``<base_dir>/<table>.parquet``).
"""
