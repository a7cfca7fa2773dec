"""Where tags have been: steps through zones and doors, and what follows from them for stock and zones.

A tag may hold a large share of all events, and a zone a large share of all
tags.  So events are ordered within time slices, and only sums and edges of
the slices are carried on from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.times import HOUR_US, US, from_micros, hour_number, micros, seconds_between, utc_hour
from tagflow.operators import catalog as cat
from tagflow.operators import sequence as seq
from tagflow.operators.lookup import small_side
from tagflow.operators.state import absent_text

# Arrivals and departures of a zone are put in order within slices of a minute.
SLICE_US = 60 * US


def traces(locations: DataFrame, crossings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each tag's steps in order: stays in a zone, and doors passed.

    A report at the time of a crossing comes first.  A crossing is a step of
    its own and ends the stay before it, also if the tag is then reported in
    the same zone."""
    none = F.lit(None).cast("string")
    reports = locations.select("epc_nbr", F.col("obsv_time").alias("time"), F.lit(0).alias("door"), F.col("to_fac").alias("site"),
                               F.col("to_zone").alias("place"), none.alias("direction"), F.lit(None).cast("timestamp").alias("passed"))
    passes = crossings.select("epc_nbr", F.col("observation_time").alias("time"), F.lit(1).alias("door"), F.col("job_name").alias("site"),
                              F.col("threshold").alias("place"), F.col("to_zone").alias("direction"), F.col("observation_time").alias("passed"))
    found = seq.steps(reports.unionByName(passes), "epc_nbr", "time", ["door", "site", "place", "direction", "passed"], ["door"])
    kind = F.when(F.col("door") == 1, "door").otherwise("zone")
    return cat.resolve_products(found, catalog, method_col=None).select(
        "epc_nbr", "step", "upc_nbr", kind.alias("kind"), "site", "place", "direction", F.col("start").alias("start_time"),
        F.col("end").alias("end_time"), F.col("rows").alias("events"))


def stays(master: DataFrame, locations: DataFrame, crossings: DataFrame) -> DataFrame:
    """Each tag's stays at a place (facility, zone_name), from its stored state and all events.

    Of states at one time the stored one counts, else the location's.  Stored
    rows without a time are left out; unknown places are 'ABSENT'."""
    def states(df: DataFrame, time: str, rank: int, facility: str, zone: str) -> DataFrame:
        return df.select("epc_nbr", F.col(time).alias("time"), F.struct(F.lit(rank).alias("rank"), absent_text(facility).alias("facility"),
                                                                        absent_text(zone).alias("zone_name")).alias("state"))
    every = (states(master.where("last_obsv_time is not null"), "last_obsv_time", 0, "facility", "zone_name")
             .unionByName(states(locations, "obsv_time", 1, "to_fac", "to_zone"))
             .unionByName(states(crossings, "observation_time", 2, "to_zone", "threshold")))
    one = every.groupBy("epc_nbr", "time").agg(F.min("state").alias("state"))
    placed = one.select("epc_nbr", "time", "state.facility", "state.zone_name")
    return seq.steps(placed, "epc_nbr", "time", ["facility", "zone_name"])


def _moves(found: DataFrame, place: list[str]) -> DataFrame:
    """Arrivals and departures of stays: ``place``, time, and 1 in or 1 out."""
    def move(time: str, arrived: int):
        return F.struct(F.col(time).alias("time"), F.lit(arrived).alias("arrived"), F.lit(1 - arrived).alias("departed"))
    both = F.explode(F.array(move("start", 1), move("until", 0)))
    return found.select(*place, both.alias("move")).select(*place, "move.*").where("time is not null")


def stock_ledger(found: DataFrame, catalog: DataFrame) -> DataFrame:
    """Opening stock, arrivals, departures and closing stock per hour, product and place with any move, from ``stays``."""
    key = ["upc_nbr", "facility", "zone_name"]
    moves = _moves(cat.resolve_products(found, catalog, method_col=None), key)
    hours = moves.groupBy(utc_hour("time").alias("hour"), *key).agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    # One row per hour, however many tags moved.
    past = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("arrived") - F.col("departed")).over(past)
    return hours.withColumn("closing", closing).select(
        "hour", *key, (F.col("closing") - F.col("arrived") + F.col("departed")).alias("opening"), "arrived", "departed", "closing")


def shelf_times(found: DataFrame, catalog: DataFrame, shelves: DataFrame, begin, end) -> DataFrame:
    """How much of the time from ``begin`` to ``end`` each product lay on its shelf, from ``stays``.

    ``shelves`` holds upc_nbr, dept_nbr and the shelf's facility and
    zone_name.  An outage is an unbroken time without any tag of the product
    there.  A tag that comes as the last one goes leaves no outage.  A product
    never seen on its shelf has one outage, as long as the whole time."""
    shelf = small_side(shelves.distinct())
    place = ["facility", "zone_name"]
    near = found.where(F.col("start") < end).where(F.col("until").isNull() | (F.col("until") > begin)).join(shelf.select(*place).distinct(), place, "left_semi")
    there = cat.resolve_products(near, catalog, method_col=None).join(shelf, ["upc_nbr", *place], "left_semi")
    moves = _moves(there.withColumn("start", F.greatest("start", begin)), ["upc_nbr"]).where(F.col("time") < end)
    opening = shelf.select("upc_nbr", begin.alias("time"), F.lit(0).alias("arrived"), F.lit(0).alias("departed"))
    moments = moves.unionByName(opening).groupBy("upc_nbr", "time").agg(F.sum(F.col("arrived") - F.col("departed")).alias("change"))
    # Written once, as the running count and the gaps read it several times.
    moments = moments.where((F.col("change") != 0) | (F.col("time") == begin)).checkpoint()
    counted = seq.running_sum(moments, ["upc_nbr"], ["time"], "change", "tags").drop(seq.CHUNK)
    gaps = seq.neighbors(counted, ["upc_nbr"], "time", carry=[], prev=False)
    gone = F.when(F.col("tags") == 0, seconds_between(F.coalesce("_next.time", end), "time"))
    # Whole microseconds add up exactly, in whatever order.
    out = gaps.groupBy("upc_nbr").agg(F.coalesce(F.sum(F.round(gone * US).cast("long")), F.lit(0)).alias("out_us"),
                                      F.count(gone).alias("outages"), F.coalesce(F.max(gone), F.lit(0.0)).alias("longest_outage_s"))
    whole = micros(end) - micros(begin)
    return shelf.join(out, "upc_nbr").select("upc_nbr", "dept_nbr", ((whole - F.col("out_us")) / whole).alias("availability"), "outages", "longest_outage_s")


def crowded_hours(locations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Hours in which a zone holds more tags than its capacity at any moment, with the highest count.

    A tag is in a zone from its first report there until it is reported
    elsewhere, also through hours without reports.  Zones without a capacity
    raise no alert."""
    place = ["facility", "zone_name"]
    limits = small_side(capacity.where("capacity is not null and facility is not null and zone_name is not null").select(*place, "capacity").distinct())
    seen = seq.steps(locations.select("epc_nbr", "obsv_time", F.col("to_fac").alias("facility"), F.col("to_zone").alias("zone_name")),
                     "epc_nbr", "obsv_time", place)
    moves = _moves(seen.join(limits.select(*place), place, "left_semi"), place)
    # Moves of one moment count together: a tag that comes as another goes makes no peak.
    moments = moves.groupBy(*place, "time").agg(F.sum(F.col("arrived") - F.col("departed")).alias("change"))
    part = F.floor(micros("time") / F.lit(SLICE_US)).alias("part")
    order = Window.partitionBy(*place, "part").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = moments.withColumn("part", part).withColumn("count", F.sum("change").over(order))
    parts = swept.groupBy(*place, "part").agg(F.max("count").alias("most"), F.sum("change").alias("change"), F.min("time").alias("first"))
    earlier = Window.partitionBy(*place).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("opening", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    hours = parts.groupBy(*place, utc_hour("first").alias("hour")).agg(
        F.max(F.col("opening") + F.col("most")).alias("peak"), F.sum("change").alias("change"), F.min("first").alias("first"))
    first, last = locations.agg(F.min(hour_number("obsv_time")), F.max(hour_number("obsv_time"))).first()
    every = F.array() if first is None else F.sequence(F.lit(first), F.lit(last))
    all_hours = limits.select(*place, "capacity", F.explode(every.cast("array<long>")).alias("hour"))
    all_hours = all_hours.withColumn("hour", from_micros(F.col("hour") * HOUR_US))
    before = Window.partitionBy(*place).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    told = all_hours.join(hours, [*place, "hour"], "left").withColumn("opening", F.coalesce(F.sum("change").over(before), F.lit(0)))
    # What was there before the hour counts unless it changes at the hour's very start.
    kept = F.when(F.col("first").isNull() | (F.col("first") > F.col("hour")), F.col("opening"))
    told = told.withColumn("peak_tags", F.greatest("peak", kept))
    return told.where(F.col("peak_tags") > F.col("capacity")).select(*place, "hour", "capacity", "peak_tags")


def dwell_before_exit(locations: DataFrame, crossings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each outward crossing with the tag's last zone visit before it and how long that lasted.

    Visits and crossings are put in one order per tag, and each crossing takes
    the latest visit that began by then, however long ago.  Crossings of tags
    without an earlier report stay, without a visit.  ``mean_dwell_s`` is the
    mean per door and product."""
    visits = seq.steps(locations, "epc_nbr", "obsv_time", ["to_fac", "to_zone"])
    visit = F.struct(F.col("start").alias("enter_time"), F.col("to_fac").alias("last_fac"), F.col("to_zone").alias("last_zone"))
    begun = visits.select("epc_nbr", F.col("start").alias("exit_time"), F.lit(0).alias("exits"), visit.alias("visit"))
    exits = crossings.where(F.col("to_zone") == "OUT").select("epc_nbr", F.col("observation_time").alias("exit_time"), F.lit(1).alias("exits"), "job_name", "threshold")
    both = begun.unionByName(exits, allowMissingColumns=True)
    last = seq.running_max(both, ["epc_nbr"], "exit_time", "visit", "last", tie=["exits"]).where("exits = 1")
    told = cat.resolve_products(last.select("epc_nbr", "exit_time", "job_name", "threshold", "last"), catalog, method_col=None)
    told = told.select("epc_nbr", "exit_time", "job_name", "threshold", "upc_nbr", "last.last_fac", "last.last_zone", "last.enter_time")
    told = told.withColumn("dwell_s", seconds_between("exit_time", "enter_time"))
    door = ["job_name", "threshold", "upc_nbr"]
    means = small_side(told.groupBy(*door).agg(F.avg("dwell_s").alias("mean_dwell_s")).select(*[F.col(c).alias(f"_{c}") for c in door], "mean_dwell_s"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in door]
    return told.join(means, same[0] & same[1] & same[2]).drop(*[f"_{c}" for c in door])
