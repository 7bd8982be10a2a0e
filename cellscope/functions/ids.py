"""Subscriber id rules.

Two rules decide whether a usage record carries a usable subscriber id:

* the default rule accepts an integer of any size, optionally signed and
  surrounded by ASCII whitespace (what a permissive integer parse accepts);
* the ``int32`` rule accepts only an unpadded, optionally signed integer that
  fits a signed 32-bit value.

Both are null-safe: a null id is rejected by both, so a predicate and its
negation split a feed into two disjoint parts that hold every row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace (space, tab, newline, vertical tab, form feed, carriage return),
# an optional sign, then ASCII digits.  \A and \z anchor the whole text; unlike $,
# \z does not match before a final newline.
ANY_SIZE_INTEGER = r"\A[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"
UNPADDED_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_subscriber_id(c="SubscriberId") -> Column:
    """True when the id is an integer of any size; False (never null) otherwise."""
    return F.coalesce(_col(c).rlike(ANY_SIZE_INTEGER), F.lit(False))


def int32_subscriber_id(c="SubscriberId") -> Column:
    """True when the id is an unpadded integer in [-2^31, 2^31 - 1]; False otherwise."""
    col = _col(c)
    return F.coalesce(col.rlike(UNPADDED_INTEGER) & col.try_cast("int").isNotNull(), F.lit(False))


def subscriber_id_rule(rule: str):
    """The predicate for a rule name: ``"any_size"`` (default) or ``"int32"``."""
    if rule in ("any_size", "default"):
        return valid_subscriber_id
    if rule == "int32":
        return int32_subscriber_id
    raise ValueError(f"unknown subscriber id rule {rule!r}; use 'any_size' or 'int32'")
