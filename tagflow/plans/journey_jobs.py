"""Jobs over tags' journeys: traces, stock over time, crowded zones and the way out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.functions.times import as_timestamp
from tagflow.operators import journeys as jn
from tagflow.operators import repair
from tagflow.plans import settings
from tagflow.session import checkpoint_root
from tagflow.sources.catalog import catalog_table
from tagflow.sources.tables import Tables


def trace_items(spark: SparkSession, root: str) -> DataFrame:
    """Where each tag has been, step by step, so that a recall can follow every item."""
    t = Tables(spark, root)
    return jn.traces(t.location_hist, t.crossing_hist, catalog_table(t))


def stock_ledger_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly stock ledger per product and place."""
    t = Tables(spark, root)
    return jn.stock_ledger(jn.stays(t.tag_master, t.location_hist, t.crossing_hist), catalog_table(t))


def zone_capacity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a zone held more tags than it should."""
    t = Tables(spark, root)
    return jn.crowded_hours(t.location_hist, t.zone_capacity)


def dwell_before_exit(spark: SparkSession, root: str) -> DataFrame:
    """How long tags stayed in their last zone before they went out."""
    t = Tables(spark, root)
    return jn.dwell_before_exit(t.location_hist, t.crossing_hist, catalog_table(t))


def shelf_availability(spark: SparkSession, root: str, begin: str = settings.BATCH_ORIGIN, end: str = settings.AS_OF) -> DataFrame:
    """How much of the day each product lay on its department's shelf, and how often and how long it was out."""
    checkpoint_root(spark)
    t = Tables(spark, root)
    home = t.dept.where("facility is not null and zone_name is not null").select("dept_nbr", "facility", "zone_name")
    shelves = t.item_master.select("upc_nbr", "dept_nbr").join(home, "dept_nbr")
    return jn.shelf_times(jn.stays(t.tag_master, t.location_hist, t.crossing_hist), catalog_table(t), shelves, as_timestamp(begin), as_timestamp(end))


def clean_location_history(spark: SparkSession, root: str) -> DataFrame:
    """The location history with one spelling per zone and short gaps filled."""
    return repair.clean_locations(Tables(spark, root).location_hist, settings.LOOKBACK_SECONDS)
