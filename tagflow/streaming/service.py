"""The whole tracking service as one streaming query.

Every micro-batch of both feeds' messages is ingested into one history per
feed.  Every so many batches the tag master and the inventory are refreshed
from these same histories, and only then do old events expire.

Everything can be run again after a failure: a batch that a history has taken
in is not taken in twice, and a refresh starts from the newest master, which
an event that it has seen before does not change.  So an expired event is
never missed, and neither batches, restarts nor the number of refreshes change
the stock that comes out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagflow import schemas
from tagflow.functions.times import US
from tagflow.operators import catalog as cat
from tagflow.operators import inventory as inv
from tagflow.operators import state as st
from tagflow.plans import settings
from tagflow.sinks import snapshots as snap
from tagflow.streaming.ingest import FEEDS, IngestPaths, history_of, ingest_batch
from tagflow.streaming.refresh import _wall_clock, as_micros

MASTER = T.StructType([*schemas.TAG_MASTER.fields, T.StructField("source", T.StringType())])


class TrackingService:
    """Histories, tag master and inventory under one folder ``root``.

    ``catalog`` resolves tags that hold no product code."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark, self.root, self.catalog = spark, root.rstrip("/"), catalog
        self.paths = {feed: IngestPaths(f"{self.root}/{feed}") for feed in FEEDS}
        self.histories = {feed: history_of(spark, paths, feed) for feed, paths in self.paths.items()}

    def begin_with(self, location_hist: str, crossing_hist: str, master: DataFrame, inventory: DataFrame) -> None:
        """Start a new service from stored tables; one that has begun goes on as it is."""
        self.histories["location"].begin_with(location_hist)
        self.histories["crossing"].begin_with(crossing_hist)
        for name, table in (("tag_master", master.withColumn("source", F.lit(None).cast("string"))), ("upc_inv_loc", inventory)):
            if not snap.versions(self.spark, f"{self.root}/{name}"):
                snap.write_snapshot(table, f"{self.root}/{name}")

    def master(self) -> DataFrame:
        return snap.read_latest(self.spark, f"{self.root}/tag_master", MASTER)

    def inventory(self) -> DataFrame:
        return snap.read_latest(self.spark, f"{self.root}/upc_inv_loc", schemas.INVENTORY)

    def refresh(self, as_of: str, history_ttl_s: int = settings.HISTORY_TTL_SECONDS,
                inventory_ttl_s: int = settings.INVENTORY_TTL_SECONDS) -> None:
        """Bring master and inventory up to date with the histories, then expire old events and stock."""
        seen = st.merge_states(st.location_state(self.histories["location"].read()), st.crossing_state(self.histories["crossing"].read()))
        updates = st.fill_absent(cat.resolve_products(seen, self.catalog, method_col=None))
        snap.write_snapshot(st.upsert_master(self.master(), updates, policy="ranked"), f"{self.root}/tag_master")
        stock = inv.upsert_inventory(self.inventory(), inv.count_inventory(self.master()), as_of)
        snap.write_snapshot(inv.expire_inventory(stock, as_of, inventory_ttl_s), f"{self.root}/upc_inv_loc")
        for name in ("tag_master", "upc_inv_loc"):
            snap.drop_old(self.spark, f"{self.root}/{name}")
        for history in self.histories.values():
            history.expire(as_micros(as_of) - history_ttl_s * US)

    def start(self, messages: dict[str, DataFrame], trigger: dict | None = None, refresh_every: int | None = None,
              as_of: Callable[[int], str] = _wall_clock) -> StreamingQuery:
        """Start the service over the raw message stream of each feed.

        A batch is cut every 25 s unless ``trigger`` says otherwise, and every
        ``refresh_every``-th batch ends with a refresh (by default, as many as
        fill the refresh period).  ``as_of`` gives the refresh stamp of a batch."""
        every = refresh_every or max(1, settings.REFRESH_SECONDS // settings.FLUSH_SECONDS)
        both = None
        for feed, stream in messages.items():
            told = stream.select("seq", "arrived_at", "body", F.lit(feed).alias("feed"))
            both = told if both is None else both.unionByName(told)

        def process(batch: DataFrame, batch_id: int) -> None:
            for feed, f in FEEDS.items():
                ingest_batch(batch.where(F.col("feed") == feed).drop("feed"), batch_id, f, self.histories[feed], self.paths[feed])
            if (batch_id + 1) % every == 0:
                self.refresh(as_of(batch_id))

        w = both.writeStream.foreachBatch(process).option("checkpointLocation", f"{self.root}/checkpoint")
        return w.trigger(**(trigger or {"processingTime": f"{settings.FLUSH_SECONDS} seconds"})).start()
