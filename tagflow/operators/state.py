"""Tag state: map events to states, keep the latest per tag, merge feeds, upsert the master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow import schemas

ABSENT = "ABSENT"
ABSENT_TEXT = ["tag_id", "zone_name", "floor", "facility", "upc_nbr"]
ABSENT_NUMBERS = ["x_coord", "y_coord"]

# Rank of each feed when two states of a tag share an observation time:
# the location event wins over the crossing.
SOURCE_RANK = {"location": 1, "crossing": 0}


def latest_per_tag(df: DataFrame, time_col: str, key: str = "epc_nbr",
                   tie_break: list[Column] | None = None) -> DataFrame:
    """One row per tag: the whole row with the greatest time.

    A single aggregation on the tag, ``max(struct(time, tie..., row))``, so the
    map side pre-aggregates and a tag with a third of all rows costs one row
    per partition in the shuffle.  Ties on time go to the greatest tie-break
    columns, then to the greatest remaining values, so the pick is
    deterministic.
    """
    cols = [c for c in df.columns if c != key]
    tie = tie_break or []
    ranked = F.struct(F.col(time_col).alias("_t"), *[t.alias(f"_tie{i}") for i, t in enumerate(tie)],
                      *[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max(ranked).alias("_best"))
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in cols]))


def location_state(events: DataFrame) -> DataFrame:
    """A location event's destination becomes the tag's current place."""
    return events.select(
        "epc_nbr", F.col("obsv_time").alias("last_obsv_time"), "tag_id",
        F.col("to_zone").alias("zone_name"), F.col("to_floor").alias("floor"), F.col("to_fac").alias("facility"),
        F.col("to_x").alias("x_coord"), F.col("to_y").alias("y_coord"),
        F.col("obsv_time").alias("last_updt_time"), F.lit("location").alias("source"))


def crossing_state(crossings: DataFrame, mapping: str = "door") -> DataFrame:
    """A crossing puts the tag at the door: zone = threshold, floor = door job
    name, facility = direction (``to_zone``), at coordinates (0, 0).

    ``mapping="tag_only"`` instead stores the direction as the chip id and
    leaves the place unknown.
    """
    if mapping == "tag_only":
        zone, floor, fac, tag = F.lit(None), F.lit(None), F.lit(None), F.col("to_zone")
    else:
        zone, floor, fac, tag = F.col("threshold"), F.col("job_name"), F.col("to_zone"), F.lit(ABSENT)
    return crossings.select(
        "epc_nbr", F.col("observation_time").alias("last_obsv_time"), tag.cast("string").alias("tag_id"),
        zone.cast("string").alias("zone_name"), floor.cast("string").alias("floor"),
        fac.cast("string").alias("facility"),
        F.lit(0.0).alias("x_coord"), F.lit(0.0).alias("y_coord"),
        F.col("observation_time").alias("last_updt_time"), F.lit("crossing").alias("source"))


def absent_text(c) -> Column:
    """Null or empty text becomes 'ABSENT'; white space is kept as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.lit(ABSENT)).otherwise(c)


def fill_absent(df: DataFrame) -> DataFrame:
    """Unknown state fields become 'ABSENT' (text) or 0 (coordinates)."""
    out = []
    for c in df.columns:
        if c in ABSENT_TEXT:
            out.append(absent_text(c).alias(c))
        elif c in ABSENT_NUMBERS:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def merge_states(location_states: DataFrame, crossing_states: DataFrame,
                 policy: str = "latest") -> DataFrame:
    """One state per tag from both feeds; whole rows, never mixed.

    ``latest``: the later observation wins, the location on a tie.
    ``location_first``: a tag's location state always wins over its crossing.
    The inputs may hold every event of a feed: the newest per tag is chosen
    in the same single aggregation.
    """
    both = location_states.select(*schemas.STATE_COLUMNS).unionByName(crossing_states.select(*schemas.STATE_COLUMNS))
    rank = F.when(F.col("source") == "location", F.lit(SOURCE_RANK["location"])).otherwise(F.lit(SOURCE_RANK["crossing"]))
    if policy == "location_first":
        return latest_per_tag(both.withColumn("_rank", rank), "_rank",
                              tie_break=[F.col("last_obsv_time")]).drop("_rank")
    if policy != "latest":
        raise ValueError(f"unknown merge policy {policy!r}")
    return latest_per_tag(both, "last_obsv_time", tie_break=[rank])


def upsert_master(master: DataFrame, updates: DataFrame, policy: str = "newer",
                  keep_stored_upc: bool = False) -> DataFrame:
    """Upsert each tag's newest state into the stored master.

    ``newer``: an update replaces the stored row only when its observation is
    strictly later; otherwise the stored row stays exactly (source null).
    ``overwrite``: any update replaces the stored row.
    ``ranked``: as ``newer``, but the stored ``source`` is kept, and a location
    replaces a crossing of the same time.  So the result does not depend on
    how events are dealt to successive upserts.
    Tags without an update keep their stored row; stored rows never vanish.
    ``keep_stored_upc`` keeps the stored product code of a known tag when the
    update wins (for updates that were not resolved to a product); a new
    tag's missing code becomes 'ABSENT'.
    """
    cols = schemas.MASTER_WITH_SOURCE
    source = F.col("source") if policy == "ranked" else F.lit(None).cast("string").alias("source")
    m = master.select(*[F.col(c) for c in schemas.MASTER_COLUMNS], source)
    if "upc_nbr" not in updates.columns:
        updates = updates.withColumn("upc_nbr", F.lit(None).cast("string"))
    u = updates.select(*cols)
    m_s = m.select(F.col("epc_nbr").alias("_k"), F.struct(*cols).alias("m"))
    u_s = u.select(F.col("epc_nbr").alias("_k"), F.struct(*cols).alias("u"))
    j = m_s.join(u_s, "_k", "full_outer")
    if policy == "newer":
        take_update = F.col("m").isNull() | (F.col("u.last_obsv_time") > F.col("m.last_obsv_time"))
    elif policy == "ranked":
        same_time = F.col("u.last_obsv_time") == F.col("m.last_obsv_time")
        outranks = same_time & (F.col("m.source") == "crossing") & (F.col("u.source") == "location")
        take_update = F.col("m").isNull() | (F.col("u.last_obsv_time") > F.col("m.last_obsv_time")) | outranks
    elif policy == "overwrite":
        take_update = F.col("u").isNotNull()
    else:
        raise ValueError(f"unknown upsert policy {policy!r}")
    take_update = F.coalesce(take_update & F.col("u").isNotNull(), F.lit(False))
    out = []
    for c in cols:
        upd = F.col(f"u.{c}")
        if c == "upc_nbr" and keep_stored_upc:
            upd = F.coalesce(F.col("m.upc_nbr"), absent_text(F.col("u.upc_nbr")))
        out.append(F.when(take_update, upd).otherwise(F.col(f"m.{c}")).alias(c))
    return j.select(*out)
