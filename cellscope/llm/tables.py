"""Small DataFrame helpers shared by the text operators."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that no column of ``df`` has."""
    return f"_{stem}_{uuid.uuid4().hex[:8]}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` (written, a few numbers wide) marked for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
