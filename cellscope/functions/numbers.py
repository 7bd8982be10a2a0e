"""Whole-number fields held as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional ASCII whitespace, an optional sign, ASCII digits, optional whitespace.
WHOLE_NUMBER = r"\A[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"


def whole_long(c) -> Column:
    """The field as a signed 64-bit integer, or null when it is not a whole number
    within 64 bits (``n/a``, ``12.5``, an empty text or a value beyond 64 bits)."""
    col = F.col(c) if isinstance(c, str) else c
    # try_cast trims the surrounding whitespace the pattern allows.
    return F.when(col.rlike(WHOLE_NUMBER), col.try_cast("long"))


def exact_sum(c) -> Column:
    """Sum of 64-bit integers as a decimal, which cannot overflow."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(20,0)"))


def long_sum(c) -> Column:
    """Sum of 64-bit integers as one; null when there are none or the sum is beyond 64 bits."""
    return exact_sum(c).try_cast("long")
