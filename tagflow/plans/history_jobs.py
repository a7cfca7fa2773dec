"""Jobs over the stored event histories: filters, movement and occupancy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import schemas
from tagflow.functions import identifiers as ids
from tagflow.functions.times import as_timestamp, micros
from tagflow.operators import catalog as cat
from tagflow.operators import filters as flt
from tagflow.operators import movement as mv
from tagflow.operators import state as st
from tagflow.plans import settings
from tagflow.session import checkpoint_root
from tagflow.sources.catalog import catalog_table
from tagflow.sources.tables import Tables


def min_distance_moves(spark: SparkSession, root: str, distance: float = 5.0) -> DataFrame:
    """Location events that moved at least ``distance`` metres."""
    return flt.min_distance_moves(Tables(spark, root).location_hist, distance)


def zone_transitions_only(spark: SparkSession, root: str) -> DataFrame:
    """Location events where the tag changed zone."""
    return flt.zone_transitions_only(Tables(spark, root).location_hist)


def filter_crossings(spark: SparkSession, root: str, threshold: str = "DOCK DOOR 1", job_id: str | None = None) -> DataFrame:
    """Crossings of one door (and job, when set)."""
    return flt.filter_crossings(Tables(spark, root).crossing_hist, threshold=threshold, job_id=job_id)


def zone_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Zone-to-zone moves per facility."""
    return mv.zone_transition_counts(Tables(spark, root).location_hist)


def door_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Crossings per door job, door, direction and hour."""
    return mv.door_traffic_hourly(Tables(spark, root).crossing_hist)


def zone_occupancy_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tags and reports per zone and hour."""
    return mv.zone_occupancy_hourly(Tables(spark, root).location_hist)


def approx_distinct_tags_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tags per zone and hour."""
    return mv.approx_tags_per_zone(Tables(spark, root).location_hist)


def heavy_hitter_tags(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tags producing at least 1% of all location reports."""
    return mv.heavy_hitters(Tables(spark, root).location_hist, share)


def zone_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Each visit of a tag to a zone with its length."""
    return mv.zone_dwell_times(Tables(spark, root).location_hist)


def approx_dwell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of visit length per zone."""
    return mv.dwell_quantiles(mv.zone_dwell_times(Tables(spark, root).location_hist))


def tag_path_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance each tag travelled per day."""
    return mv.tag_path_distance(Tables(spark, root).location_hist)


def exits_by_door(spark: SparkSession, root: str) -> DataFrame:
    """Tags whose latest crossing was outward, with their product."""
    t = Tables(spark, root)
    last = st.latest_per_tag(t.crossing_hist, "observation_time").where(F.col("to_zone") == "OUT")
    out = cat.resolve_products(last, catalog_table(t), method_col=None)
    return out.select("epc_nbr", "threshold", "job_name", F.col("observation_time").alias("exit_time"), "upc_nbr")


def _event_times(t: Tables) -> DataFrame:
    return (t.location_hist.select("epc_nbr", F.col("obsv_time").alias("event_time"))
            .unionByName(t.crossing_hist.select("epc_nbr", F.col("observation_time").alias("event_time"))))


def products_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of each product across both feeds.

    Events are reduced to one row per tag before products are resolved, so
    decoding runs once per tag, not once per event."""
    t = Tables(spark, root)
    per_tag = _event_times(t).groupBy("epc_nbr").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"))
    resolved = cat.resolve_products(per_tag, catalog_table(t), method_col=None)
    return resolved.groupBy("upc_nbr").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("tags"), F.sum("events").alias("events"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Non-SGTIN tags won by each catalog line, plus the fall-backs."""
    t = Tables(spark, root)
    others = t.location_hist.select("epc_nbr").distinct().where(~ids.is_valid_hex(F.col("epc_nbr")))
    catalog = catalog_table(t)
    matched = cat.match_catalog(others, catalog)
    wins = matched.where(F.col("matched_line").isNotNull()).groupBy("matched_line").agg(F.count(F.lit(1)).alias("tags"))
    lines = t.prefix_catalog.select(F.col("line_no").cast("long").alias("line_no"), F.col("upc").cast("string"))
    per_line = (lines.join(wins, lines.line_no == wins.matched_line, "left")
                .select("line_no", "upc", F.coalesce("tags", F.lit(0)).cast("long").alias("tags")))
    fallback = matched.agg(F.coalesce(F.sum(F.col("matched_line").isNull().cast("long")), F.lit(0)).alias("tags")).select(
        F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("upc"), F.col("tags").cast("long"))
    return per_line.unionByName(fallback)


def missing_tags(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                 period_seconds: int = settings.MISSING_PERIOD_SECONDS) -> DataFrame:
    """Master tags not seen by either feed in the period before ``as_of``."""
    t = Tables(spark, root)
    end = as_timestamp(as_of)
    start = F.timestamp_micros(micros(end) - F.lit(period_seconds * 1_000_000))
    seen = mv.recent_tags(_event_times(t), "event_time", start, end)
    m = t.tag_master.select(*schemas.MASTER_COLUMNS)
    stale = F.col("last_obsv_time").isNull() | (micros("last_obsv_time") < micros(start))
    return (m.where(stale).join(seen, "epc_nbr", "left_anti")
            .select("epc_nbr", "zone_name", "facility", "upc_nbr", "last_obsv_time"))


def co_travel_groups(spark: SparkSession, root: str, within_s: float = 2.0) -> DataFrame:
    """Tags that crossed the same door together, as connected components."""
    from tagflow.operators import graph
    checkpoint_root(spark)
    return graph.co_travel_groups(Tables(spark, root).crossing_hist, within_s)


def hotspot_clusters(spark: SparkSession, root: str, cell_m: float = 2.0, density_factor: float = 3.0) -> DataFrame:
    """Hotspots of dense activity per facility from every location report."""
    from tagflow.operators import patterns
    return patterns.hotspots(Tables(spark, root).location_hist, cell_m, density_factor)


def movement_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day, how unusual its moves are for its product."""
    from tagflow.operators import patterns
    t = Tables(spark, root)
    return patterns.movement_scores(t.location_hist, t.tag_master.select("epc_nbr", "upc_nbr"))
