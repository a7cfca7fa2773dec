"""Jobs over tag state: latest events, merged states, master and inventory refresh.

Every job takes a session and the folder holding the stored tables and
returns a lazy DataFrame; nothing reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import schemas
from tagflow.operators import catalog as cat
from tagflow.operators import inventory as inv
from tagflow.operators import state as st
from tagflow.plans import settings
from tagflow.session import work_dir
from tagflow.sinks.snapshots import write_snapshot
from tagflow.sources.catalog import catalog_table
from tagflow.sources.tables import Tables


def latest_location_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's most recent location event, whole row."""
    return st.latest_per_tag(Tables(spark, root).location_hist, "obsv_time").select(*schemas.LOCATION_COLUMNS)


def latest_crossing_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's most recent doorway crossing, whole row."""
    return st.latest_per_tag(Tables(spark, root).crossing_hist, "observation_time").select(*schemas.CROSSING_COLUMNS)


def location_state(spark: SparkSession, root: str) -> DataFrame:
    """Every location event as a tag state at its destination."""
    return st.location_state(Tables(spark, root).location_hist)


def crossing_state(spark: SparkSession, root: str) -> DataFrame:
    """Every crossing as a tag state at the door."""
    return st.crossing_state(Tables(spark, root).crossing_hist)


def fill_absent(spark: SparkSession, root: str) -> DataFrame:
    """The stored master with unknown fields set to 'ABSENT' or 0."""
    return st.fill_absent(Tables(spark, root).tag_master.select(*schemas.MASTER_COLUMNS))


def merged_updates(t: Tables) -> DataFrame:
    """Each tag's newest state over both histories (location wins ties)."""
    return st.merge_states(st.location_state(t.location_hist), st.crossing_state(t.crossing_hist))


def merge_states(spark: SparkSession, root: str) -> DataFrame:
    """One state per tag from both feeds, the later observation winning."""
    return merged_updates(Tables(spark, root))


def upsert_master(spark: SparkSession, root: str) -> DataFrame:
    """The master after upserting merged states under the newer-wins policy,
    without the product step: known tags keep their stored code."""
    t = Tables(spark, root)
    return st.upsert_master(t.tag_master, merged_updates(t), policy="newer", keep_stored_upc=True)


def refreshed_master(t: Tables, catalog: DataFrame | None = None, mode: str = "auto") -> DataFrame:
    """The refresh step: merged states resolved to products, filled, upserted."""
    catalog = catalog if catalog is not None else catalog_table(t)
    updates = cat.resolve_products(merged_updates(t), catalog, mode=mode, method_col=None)
    return st.upsert_master(t.tag_master, st.fill_absent(updates), policy="newer")


def refresh_tag_master(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed tag master (see ``refreshed_master``), from the new snapshot that it is written to."""
    master = refreshed_master(Tables(spark, root))
    return spark.read.schema(master.schema).parquet(write_snapshot(master, work_dir(spark, "tag-master")))


def count_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Tags per product and place in the stored master."""
    return inv.count_inventory(Tables(spark, root).tag_master)


def upsert_inventory(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Fresh counts of the stored master upserted into the stored inventory."""
    t = Tables(spark, root)
    return inv.upsert_inventory(t.upc_inv_loc, inv.count_inventory(t.tag_master), as_of)


def expire_inventory(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                     ttl_seconds: float = settings.INVENTORY_TTL_SECONDS) -> DataFrame:
    """The stored inventory without rows older than the retention period."""
    return inv.expire_inventory(Tables(spark, root).upc_inv_loc, as_of, ttl_seconds)


def refreshed_inventory(t: Tables, master: DataFrame, as_of: str = settings.AS_OF,
                        ttl_seconds: float = settings.INVENTORY_TTL_SECONDS) -> DataFrame:
    """Recount the refreshed master, upsert with the as-of stamp, zero vacated
    places, then apply inventory retention."""
    upserted = inv.upsert_inventory(t.upc_inv_loc, inv.count_inventory(master), as_of, vacated="zero")
    return inv.expire_inventory(upserted, as_of, ttl_seconds)


def match_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog product code of every distinct location tag id."""
    t = Tables(spark, root)
    ids = t.location_hist.select("epc_nbr").distinct()
    return cat.match_catalog(ids, catalog_table(t)).select("epc_nbr", "code", "matched_line")


def resolve_products(spark: SparkSession, root: str) -> DataFrame:
    """Product code of every stored master tag, in mode auto."""
    t = Tables(spark, root)
    return cat.resolve_products(t.tag_master.select("epc_nbr"), catalog_table(t)).select("epc_nbr", "upc_nbr", "method")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The prefix catalog, one row per code with its earliest line."""
    return catalog_table(Tables(spark, root)).select("upc", "priority", "description")
