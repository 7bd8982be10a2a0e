"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.sinks.writers import written


def _attach_to_least(links: DataFrame) -> DataFrame:
    """Links (node, peer) become links of node and peer to the least peer of that node."""
    least = links.groupBy("node").agg(F.min("peer").alias("least"))
    return links.join(least, "node")


def _pull_larger(links: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the least node it knows."""
    both = links.union(links.select("peer", "node"))
    found = _attach_to_least(both)
    return found.where("peer > node").select(F.col("peer").alias("node"), F.least("least", "node").alias("peer"))


def _pull_smaller(links: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the least of them. Links run from larger to smaller."""
    found = _attach_to_least(links)
    moved = found.where("peer > least").select(F.col("peer").alias("node"), F.col("least").alias("peer"))
    return moved.union(found.select("node", F.col("least").alias("peer")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable, for every node with a link to another.

    ``links`` has two columns of one type, numbers or texts; direction, repeats and self-links do not matter, links
    with a null end are ignored. Each round halves the distance to the least node, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    current = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer")).distinct(),
        "component_links",
    )
    state = None
    while True:
        current = written(_pull_smaller(_pull_larger(current)).distinct(), "component_links")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            return current.select("node", F.col("peer").alias("component"))
        state = tuple(seen)
