"""Who was in the same place in the same hour, counted without listing pairs."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.mobility import LOC, SUB, TS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOURS = 24
_BLOCK = 1024


def _apart_directly(hours, people) -> int:
    """Ordered pairs of people without a common hour, comparing the hour sets in blocks."""
    total = 0
    for i in range(0, len(hours), _BLOCK):
        disjoint = (hours[i:i + _BLOCK, None] & hours[None, :]) == 0
        total += int(people[i:i + _BLOCK] @ (disjoint @ people))
    return total


def _apart_by_subsets(hours, people) -> int:
    """The same count from subset sums over all sets of hours: a fixed amount of work."""
    within = np.zeros(1 << HOURS, np.int64)
    within[hours] = people
    for bit in range(HOURS):
        halves = within.reshape(-1, 2, 1 << bit)
        halves[:, 1] += halves[:, 0]
    return int(people @ within[((1 << HOURS) - 1) & ~hours])


def _count_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """One location and day: ``hours`` are distinct sets of hours as bits, ``people`` who has each."""
    hours, people = group["hours"].to_numpy(np.int64), group["people"].to_numpy(np.int64)
    count = _apart_directly if len(hours) ** 2 < HOURS << HOURS else _apart_by_subsets
    everyone = int(people.sum())
    pairs = (everyone ** 2 - count(hours, people) - everyone) // 2
    hourly = [int(people[(hours >> h) & 1 == 1].sum()) for h in range(HOURS)]
    out = group.iloc[:1][[LOC, "day"]].assign(pairs=pairs, pair_hours=sum(n * (n - 1) // 2 for n in hourly))
    return out[out["pairs"] > 0]


def location_co_presence(pings: DataFrame) -> DataFrame:
    """Per location and day with at least two subscribers together: ``pairs``, the distinct pairs
    seen there in a common clock hour, and ``pair_hours``, counting each for every such hour.

    Every subscriber's hours of a day become one set of 24 bits, and equal sets are counted.  Pairs
    follow from the counts, so a group has at most 2^24 rows however many people it holds.
    """
    sets = (
        pings.select(SUB, TS, LOC).dropna()
        .groupBy(LOC, F.to_date(TS).alias("day"), SUB)
        .agg(F.bit_or(F.expr(f"shiftleft(1, hour({TS}))")).alias("hours"))
        .groupBy(LOC, "day", "hours").agg(F.count("*").alias("people"))
    )
    return sets.groupBy(LOC, "day").applyInPandas(_count_pairs, f"{LOC} string, day date, pairs long, pair_hours long")
