"""Repair of stored location reports: zone spellings, and short gaps in zones and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.times import US, micros
from tagflow.operators.lookup import small_side


def zone_spellings(locations: DataFrame) -> DataFrame:
    """The usual spelling of each zone: ``fac``, ``folded`` and ``zone``.

    Within a facility, names that differ only in case or in outer spaces and
    tabs are one zone.  The spelling of most reports wins, on a tie the
    smallest."""
    name = F.trim("to_zone", F.lit(" \t"))
    counts = locations.select(F.col("to_fac").alias("fac"), name.alias("zone")).where("zone != ''").groupBy("fac", "zone").count()
    best = F.min(F.struct(-F.col("count"), "zone")).alias("best")
    return counts.groupBy("fac", F.lower("zone").alias("folded")).agg(best).select("fac", "folded", "best.zone")


def clean_locations(locations: DataFrame, reach_s: float) -> DataFrame:
    """Location reports with one spelling per zone, and gaps filled from the same tag's neighbouring reports.

    A missing zone is that of the latest earlier report with one.  A missing
    position (a coordinate null or NaN, or both 0) lies on the line between
    the closest reports with one, before and after.  Either way those reports
    must be at most ``reach_s`` away and in the same facility; otherwise the
    values are null.  ``zone_filled`` and ``position_filled`` mark filled
    values, which never fill others.

    As only near reports matter, each tag is looked at in time slices that
    also hold the reports near their edges.  So no tag needs a single task."""
    reach = int(reach_s * US)
    width = 6 * reach
    spelled = small_side(zone_spellings(locations))
    folded = F.lower(F.trim("to_zone", F.lit(" \t")))
    d = locations.join(spelled, F.col("to_fac").eqNullSafe(F.col("fac")) & (folded == F.col("folded")), "left").drop("fac", "folded")
    d = d.withColumn("_us", micros("obsv_time"))
    own = F.floor(F.col("_us") / F.lit(width))
    before, after = (F.floor((F.col("_us") + side) / F.lit(width)) for side in (-reach, reach))
    d = d.withColumn("_own", own).withColumn("_slice", F.explode(F.array_distinct(F.array(own, before, after))))
    known = F.col("to_x").isNotNull() & F.col("to_y").isNotNull() & ~F.isnan("to_x") & ~F.isnan("to_y")
    d = d.withColumn("_placed", known & ((F.col("to_x") != 0) | (F.col("to_y") != 0)))
    by_tag = Window.partitionBy("epc_nbr", "_slice")
    earlier = by_tag.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    later = by_tag.orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding, -1)
    spot = F.when(F.col("_placed"), F.struct("_us", "to_fac", "to_x", "to_y"))
    d = (d.withColumn("_zone", F.max(F.when(F.col("zone").isNotNull(), F.struct("_us", "to_fac", "zone"))).over(earlier))
         .withColumn("_from", F.max(spot).over(earlier)).withColumn("_to", F.min(spot).over(later)).where(F.col("_slice") == F.col("_own")))

    def usable(other: str):
        return (F.abs(F.col("_us") - F.col(f"{other}._us")) <= reach) & F.col(f"{other}.to_fac").eqNullSafe(F.col("to_fac"))

    zone_filled = F.coalesce(F.col("zone").isNull() & usable("_zone"), F.lit(False))
    filled = F.coalesce(~F.col("_placed") & usable("_from") & usable("_to"), F.lit(False))
    share = (F.col("_us") - F.col("_from._us")) / (F.col("_to._us") - F.col("_from._us"))
    new = {"to_zone": F.when(zone_filled, F.col("_zone.zone")).otherwise(F.col("zone"))}
    for c in ("to_x", "to_y"):
        start = F.col(f"_from.{c}")
        new[c] = F.when(F.col("_placed"), F.col(c)).when(filled, start + (F.col(f"_to.{c}") - start) * share)
    return d.select(*[new[c].alias(c) if c in new else F.col(c) for c in locations.columns],
                    zone_filled.alias("zone_filled"), filled.alias("position_filled"))
