"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups (catalog, products, departments) up to this many rows are
# broadcast; larger ones fall back to a shuffled join.
BROADCAST_ROW_LIMIT = 500_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup for broadcast when it is proven small.

    Counts at most ``limit + 1`` rows of the lookup; beyond the limit the
    frame is returned unmarked and Spark plans a shuffled join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse input over the cluster's cores before CPU-heavy work.

    A large table already arrives in many splits and is returned as it is;
    an input with fewer partitions than the default parallelism (one small
    file, say) is redistributed round-robin."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
