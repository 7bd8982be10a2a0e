"""What subscribers' movements have in common: frequent routes, key places and travel companions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.times import epoch_seconds
from cellscope.operators.mobility import ID, LOC, SUB, TS, kept_pings, location_transitions
from cellscope.sinks.writers import written


# ------------------------------------------------------------------- routes


def day_visits(pings: DataFrame) -> DataFrame:
    """``sub_id, day, place, location_id``: each day's visits of a subscriber in order, a visit being
    consecutive pings at one location; pings without a location are left out."""
    in_order = Window.partitionBy(SUB, "day").orderBy(TS, ID)
    located = kept_pings(pings).where(F.col(LOC).isNotNull()).withColumn("day", F.to_date(TS))
    moved = located.withColumn("_before", F.lag(LOC).over(in_order)).withColumn("place", F.row_number().over(in_order))
    return moved.where(~F.col(LOC).eqNullSafe(F.col("_before"))).select(SUB, "day", "place", LOC)


def frequent_routes(pings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more locations that at least ``min_share`` of all subscribers (two at least)
    visit in this order on some day, other visits between them allowed: ``route, subscribers``.

    Routes grow by one location at a time. For each day that follows a route only the earliest place
    where the route is complete is kept, since whatever can follow a later one follows that too.
    """
    visits = day_visits(pings)
    total = visits.agg(F.count_distinct(SUB)).first()[0]
    least = max(2, -int(-total * min_share // 1))
    often = visits.groupBy(LOC).agg(F.count_distinct(SUB).alias("n")).where(F.col("n") >= least)
    visits = written(visits.join(often.select(LOC), LOC), "route_visits")
    step = visits.select(SUB, "day", F.col("place").alias("_next"), F.col(LOC).alias("_to"))
    reached = visits.groupBy(SUB, "day", F.array(LOC).alias("route")).agg(F.min("place").alias("place"))
    found = None
    while True:
        longer = reached.join(step, [SUB, "day"]).where(F.col("_next") > F.col("place")).groupBy(
            SUB, "day", F.concat("route", F.array("_to")).alias("route")).agg(F.min("_next").alias("place"))
        longer = written(longer, "route_days")
        counted = written(longer.groupBy("route").agg(F.count_distinct(SUB).alias("subscribers")).where(F.col("subscribers") >= least), "routes")
        found = counted if found is None else found.union(counted)
        if counted.isEmpty():
            return found
        reached = longer.join(counted.select("route"), "route")


# ------------------------------------------------------------------- key places


def key_locations(pings: DataFrame, follow: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """The share of steps an endless walk along subscribers' moves spends at each location.

    With probability ``follow`` a step follows a move from the current location, in proportion to
    how often it was made; otherwise, and where no move leaves, it goes anywhere. The shares are in
    proportion to the sum, over all lengths, of walks that end at a location, which is added up
    until what is missing falls below ``precision``.
    """
    moves = location_transitions(pings).where("from_location is not null and to_location is not null")
    leaving = F.sum("moves").over(Window.partitionBy("from_location"))
    places = moves.select(F.explode(F.array("from_location", "to_location")).alias("to_location")).distinct()
    # Every place is also reached from outside, where no location leads: the walk's first step.
    outside = places.select(F.lit(None).cast("string").alias("from_location"), "to_location", F.lit(1.0).alias("chance"))
    chance = (follow * F.col("moves") / leaving).alias("chance")
    edges = written(moves.select("from_location", "to_location", chance).union(outside), "moves")
    start = edges.limit(1).select(F.lit(None).cast("string").alias(LOC), F.lit(1.0).alias("weight"))
    weights, left, steps = start, 1.0, 0
    while left / (1 - follow) > precision:
        walked = edges.join(weights, F.col("from_location").eqNullSafe(F.col(LOC)))
        weights = walked.groupBy(F.col("to_location").alias(LOC)).agg(F.sum(F.col("weight") * F.col("chance")).alias("weight")).union(start)
        left, steps = left * follow, steps + 1
        if steps % 8 == 0:
            weights = written(weights, "place_weights")
    weights = written(weights.where(F.col(LOC).isNotNull()), "place_weights")
    return weights.select(F.col(LOC), (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias("centrality"))


# ------------------------------------------------------------------- companions

BANDS, BAND_HASHES = 40, 3


def _least_hashes(slots: str, n: int) -> Column:
    """For each of ``n`` hash functions the least value over an array of slots."""
    return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.array_min(F.transform(slots, lambda s: F.xxhash64(s, i))))


def travel_companions(pings: DataFrame, min_overlap: float = 0.5, bands: int = BANDS, band_hashes: int = BAND_HASHES) -> DataFrame:
    """Pairs of subscribers seen in the same places in the same hours: ``sub_a, sub_b, shared_slots, overlap``.

    A slot is a location in one clock hour of one day. ``overlap`` is the number of shared slots over
    that of all slots of both; shared slots must cover two locations. Candidates agree on all least
    hashes of some band, as a pair with an overlap of one half does with a chance of 99.5 %; their
    slots are then compared exactly.
    """
    slots = written(
        pings.where(F.col(LOC).isNotNull() & F.col(TS).isNotNull() & F.col(SUB).isNotNull())
        .select(SUB, LOC, F.floor(epoch_seconds(TS) / 3600).alias("hour")).distinct(), "companion_slots")
    sets = slots.groupBy(SUB).agg(F.collect_list(F.xxhash64(LOC, "hour")).alias("_slots"), F.count("*").alias("n"), F.min(LOC).alias("_x"), F.max(LOC).alias("_y"))
    signed = sets.where("_x != _y").select(SUB, "n", _least_hashes("_slots", bands * band_hashes).alias("_h"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("_h", b * band_hashes + 1, band_hashes)))
    banded = written(signed.select(SUB, "n", F.explode(keys).alias("key")), "companion_bands")
    a, b = (banded.select("key", F.col(SUB).alias(f"sub_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    sizes_fit = F.least("n_a", "n_b") >= min_overlap * F.greatest("n_a", "n_b")
    pairs = a.join(b, "key").where((F.col("sub_a") < F.col("sub_b")) & sizes_fit).drop("key").distinct()
    of_a, of_b = (slots.select(F.col(SUB).alias(f"sub_{x}"), LOC, "hour") for x in "ab")
    shared = pairs.join(of_a, "sub_a").join(of_b, ["sub_b", LOC, "hour"]).groupBy("sub_a", "sub_b", "n_a", "n_b").agg(
        F.count("*").alias("shared_slots"), F.min(LOC).alias("_x"), F.max(LOC).alias("_y"))
    overlap = F.col("shared_slots") / (F.col("n_a") + F.col("n_b") - F.col("shared_slots"))
    return shared.where("_x != _y").select("sub_a", "sub_b", "shared_slots", overlap.alias("overlap")).where(F.col("overlap") >= min_overlap)
