"""Time parsing for usage records and pings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usage time: date and time to the second, optionally one space and a +hhmm/-hhmm offset.
USAGE_TIME_WITH_OFFSET = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
USAGE_TIME_NO_OFFSET = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
OFFSET_PATTERN = "yyyy-MM-dd HH:mm:ss Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usage_time(c) -> Column:
    """Parse a usage start or end time into an instant (``timestamp``).

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a real calendar date, optionally
    followed by one space and a ``+hhmm``/``-hhmm`` offset; no offset means UTC.
    Offsets are honoured, so ``+0000`` and ``+0400`` times compare as instants.
    Anything else (slashes, a ``T`` separator, ``0000-00-00``, null) gives null.
    The result does not depend on the session time zone.
    """
    col = _col(c)
    with_offset = (
        F.when(col.rlike(USAGE_TIME_WITH_OFFSET), col)
        .when(col.rlike(USAGE_TIME_NO_OFFSET), F.concat(col, F.lit(" +0000")))
    )
    return F.try_to_timestamp(with_offset, F.lit(OFFSET_PATTERN))


def usage_date(c) -> Column:
    """Calendar date written in a parseable usage time (its offset ignored), else null."""
    col = _col(c)
    return F.when(usage_time(col).isNotNull(), F.to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def usage_wall_time(c) -> Column:
    """Date and time written in a parseable usage time (its offset ignored) as ``timestamp_ntz``, else null."""
    col = _col(c)
    return F.when(usage_time(col).isNotNull(), F.substring(col, 1, 19).try_cast("timestamp_ntz"))


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock ``timestamp_ntz``,
    fraction truncated.  Wall-clock arithmetic, independent of the session zone."""
    return F.unix_timestamp(_col(c))
