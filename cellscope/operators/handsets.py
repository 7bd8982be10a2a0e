"""Subscribers tied together by the handsets they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.components import connected_components
from cellscope.operators.quality import valid_records
from cellscope.sinks.writers import written

SID = "SubscriberId"


def shared_handset_groups(usage: DataFrame) -> DataFrame:
    """Every subscriber linked to another by a common IMEI, directly or through others: the
    group's smallest id, its number of subscribers and of handsets.  A blank IMEI is no handset.

    All subscribers of a handset are linked to its smallest one only, so a handset seen with
    very many subscribers adds one link for each, not one for every pair.
    """
    seen = written(
        valid_records(usage).select(SID, "IMEI").where(F.col("IMEI").rlike(r"[^ \t\n\x0B\f\r]")).distinct(), "handsets_seen"
    )
    first = seen.groupBy("IMEI").agg(F.min(SID).alias("first"))
    found = connected_components(seen.join(first, "IMEI").select(SID, "first"))
    members = found.union(found.select("component", "component")).distinct().toDF(SID, "group_id")
    sizes = seen.join(members, SID).groupBy("group_id").agg(
        F.count_distinct(SID).alias("subscribers"), F.count_distinct("IMEI").alias("handsets")
    )
    return members.join(sizes, "group_id").select(SID, "group_id", "subscribers", "handsets")
