"""Location-ping jobs: stays, visits, dwell reports and ping-table checks."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import mobility, movements, presence, traffic
from cellscope.sources.location_table import declare_ping_table
from cellscope.sources.tables import read_table, table_path

PINGS = "location_pings"

# End of the delivered March 2026 feed: the end time given to every
# subscriber's last stay when a fixed horizon is asked for.
DEFAULT_HORIZON = "2026-03-31 00:00:00"


def _pings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PINGS)


def ping_table_name(location: str) -> str:
    """A catalog name tied to one delivered folder, so two deliveries never share
    a declaration."""
    return "location_pings_" + hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]


def declared_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ping delivery declared as a typed table (only if absent) and scanned."""
    location = table_path(base_dir, PINGS)
    return declare_ping_table(spark, ping_table_name(location), location, fmt="parquet")


def location_dwell_report(spark: SparkSession, location: str, *, table_name: str | None = None,
                          fmt: str = "csv", horizon=None, visits: str = "subscriber") -> DataFrame:
    """Dwell statistics over a ping folder declared as a table: per subscriber and
    location, total, longest and shortest visit minutes, ordered by subscriber
    then location.  ``horizon=None`` ends last stays at the latest ping."""
    pings = declare_ping_table(spark, table_name or ping_table_name(location), location, fmt=fmt)
    return mobility.location_dwell(pings, horizon=horizon, visits=visits)


# ------------------------------------------------------------------ named queries


def location_dwell_job(spark, base_dir):
    return mobility.location_dwell(declared_pings(spark, base_dir), horizon=None)


def location_dwell_fixed_horizon_job(spark, base_dir, horizon=DEFAULT_HORIZON):
    return mobility.location_dwell(declared_pings(spark, base_dir), horizon=horizon)


def location_dwell_feed_order_job(spark, base_dir, horizon=DEFAULT_HORIZON):
    return mobility.location_dwell(declared_pings(spark, base_dir), horizon=horizon, visits="feed_order")


def stays_fixed_horizon(spark, base_dir, horizon=DEFAULT_HORIZON):
    return mobility.stays(_pings(spark, base_dir), horizon).select(
        "id", "sub_id", "location_id", "arrive_at", "leave_at", "stay_minutes")


def stays_data_horizon(spark, base_dir):
    return mobility.stays(_pings(spark, base_dir), None).select(
        "id", "sub_id", "location_id", "arrive_at", "leave_at", "stay_minutes")


def subscriber_visits(spark, base_dir):
    return mobility.subscriber_visits(_pings(spark, base_dir))


def feed_order_runs(spark, base_dir):
    return mobility.feed_order_runs(_pings(spark, base_dir))


def visit_durations(spark, base_dir):
    return mobility.visit_durations(_pings(spark, base_dir))


def latest_ping_time(spark, base_dir):
    return mobility.latest_ping_time(_pings(spark, base_dir))


def previous_ping_gaps(spark, base_dir):
    return mobility.previous_ping_gaps(_pings(spark, base_dir))


def location_gap_totals(spark, base_dir):
    return mobility.location_gap_totals(_pings(spark, base_dir))


def location_visit_stats(spark, base_dir):
    return mobility.location_visit_stats(_pings(spark, base_dir))


def subscriber_mobility_profile(spark, base_dir):
    return mobility.subscriber_mobility_profile(_pings(spark, base_dir))


def location_transitions(spark, base_dir):
    return mobility.location_transitions(_pings(spark, base_dir))


def hourly_location_presence(spark, base_dir):
    return mobility.hourly_location_presence(_pings(spark, base_dir))


def daily_location_dwell(spark, base_dir):
    return mobility.daily_location_dwell(_pings(spark, base_dir))


def location_revisit_intervals(spark, base_dir):
    return mobility.location_revisit_intervals(_pings(spark, base_dir))


def cell_handover_counts(spark, base_dir):
    return mobility.cell_handover_counts(_pings(spark, base_dir))


def location_peak_hour(spark, base_dir):
    return mobility.location_peak_hour(_pings(spark, base_dir))


def duplicate_pings(spark, base_dir):
    return mobility.duplicate_pings(_pings(spark, base_dir))


def out_of_order_pings(spark, base_dir):
    return mobility.out_of_order_pings(_pings(spark, base_dir))


def cell_location_conflicts(spark, base_dir):
    return mobility.cell_location_conflicts(_pings(spark, base_dir))


def visit_rule_differences(spark, base_dir, horizon=DEFAULT_HORIZON):
    return mobility.visit_rule_differences(_pings(spark, base_dir), horizon)


def approx_visit_minutes_quantiles(spark, base_dir, accuracy: int = 10000):
    """Median, 90th and 99th percentile visit minutes per location.  Each is an
    actual visit length whose rank is within 1/accuracy of the target; the
    quantile sketches merge map-side, so a busy location is never gathered."""
    v = mobility.visit_durations(_pings(spark, base_dir))
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("location_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "location_id", "visits",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_visitors_per_location_day(spark, base_dir, rsd: float = 0.01):
    """Estimated distinct subscribers per location and day (HyperLogLog++)."""
    kept = mobility.kept_pings(_pings(spark, base_dir))
    return kept.groupBy("location_id", F.to_date("start_date_time").alias("day")).agg(
        F.approx_count_distinct("sub_id", rsd).cast("double").alias("visitors_estimate")
    )


def location_co_presence(spark, base_dir):
    return presence.location_co_presence(_pings(spark, base_dir))


def traffic_by_location_job(spark, base_dir):
    return traffic.traffic_by_location(read_table(spark, base_dir, "usage_records"), _pings(spark, base_dir))


def location_hour_traffic_job(spark, base_dir):
    return traffic.traffic_by_location_hour(read_table(spark, base_dir, "usage_records"), _pings(spark, base_dir))


def frequent_routes(spark, base_dir):
    return movements.frequent_routes(_pings(spark, base_dir))


def key_locations(spark, base_dir):
    return movements.key_locations(_pings(spark, base_dir))
