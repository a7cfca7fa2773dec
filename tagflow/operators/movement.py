"""Movement analytics over the location and crossing histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.times import from_micros, seconds_between, utc_day, utc_hour
from tagflow.operators import sequence as seq


def zone_dwell_times(events: DataFrame) -> DataFrame:
    """Visits: maximal runs of a tag's consecutive reports in one (facility,
    zone), null counting as a value.  leave_time is the next run's first
    report (null for the last visit); dwell_s the seconds between."""
    d = events.select("epc_nbr", "to_fac", "to_zone", "obsv_time")
    r = seq.runs(d, ["epc_nbr"], "obsv_time", ["to_fac", "to_zone"])
    v = (r.groupBy("epc_nbr", "_run_start_us")
         .agg(F.first("to_fac").alias("to_fac"), F.first("to_zone").alias("to_zone"),
              F.count(F.lit(1)).alias("reports"),
              F.max_by(F.col("_next.obsv_time"), F.col("obsv_time")).alias("leave_time")))
    return v.select("epc_nbr", "to_fac", "to_zone", from_micros("_run_start_us").alias("enter_time"), "leave_time",
                    seconds_between("leave_time", from_micros("_run_start_us")).alias("dwell_s"), "reports")


def dwell_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Closed visits per (facility, zone): count, approximate p50 and p95."""
    closed = visits.where(F.col("dwell_s").isNotNull())
    q = F.percentile_approx("dwell_s", [0.5, 0.95], accuracy)
    return (closed.groupBy("to_fac", "to_zone").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("to_fac", "to_zone", "visits", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s")))


def tag_path_distance(events: DataFrame) -> DataFrame:
    """Distance per tag and UTC day over successive positions within the same
    day and facility; reports at (0, 0), with an unknown coordinate or with no
    time are skipped as missing."""
    known = F.col("to_x").isNotNull() & F.col("to_y").isNotNull() & F.col("obsv_time").isNotNull()
    d = (events.where(known & ~((F.col("to_x") == 0) & (F.col("to_y") == 0)))
         .select("epc_nbr", "to_fac", "to_x", "to_y", "obsv_time")
         .withColumn("day", utc_day("obsv_time")))
    n = seq.neighbors(d, ["epc_nbr"], "obsv_time", carry=["to_fac", "to_x", "to_y", "day"], next_=False)
    same = (F.col("_prev.day") == F.col("day")) & F.col("_prev.to_fac").eqNullSafe(F.col("to_fac"))
    step = F.sqrt((F.col("to_x") - F.col("_prev.to_x")) ** 2 + (F.col("to_y") - F.col("_prev.to_y")) ** 2)
    n = n.withColumn("_step", F.when(F.coalesce(same, F.lit(False)), step).otherwise(F.lit(0.0)))
    return n.groupBy("epc_nbr", "day").agg(F.sum("_step").alias("distance"), F.count(F.lit(1)).alias("reports"))


def zone_transition_counts(events: DataFrame) -> DataFrame:
    """Zone-to-zone moves per facility: rows and distinct tags."""
    moves = events.where(F.col("from_zone").isNotNull() & F.col("to_zone").isNotNull()
                         & (F.col("from_zone") != F.col("to_zone")))
    return moves.groupBy("to_fac", "from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("epc_nbr").alias("tags"))


def door_traffic_hourly(crossings: DataFrame) -> DataFrame:
    """Crossings per door job, door, direction and UTC hour."""
    return crossings.groupBy("job_name", "threshold", "to_zone", utc_hour("observation_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("crossings"), F.count_distinct("epc_nbr").alias("tags"),
        F.avg("confidence").alias("avg_confidence"))


def zone_occupancy_hourly(events: DataFrame) -> DataFrame:
    """Distinct tags and reports per facility, zone and UTC hour."""
    return events.groupBy("to_fac", "to_zone", utc_hour("obsv_time").alias("hour")).agg(
        F.count_distinct("epc_nbr").alias("tags"), F.count(F.lit(1)).alias("reports"))


def approx_tags_per_zone(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tags per facility, zone and hour."""
    return events.groupBy("to_fac", "to_zone", utc_hour("obsv_time").alias("hour")).agg(
        F.approx_count_distinct("epc_nbr", rsd).cast("double").alias("approx_tags"))


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags with at least ``share`` of all rows: exact counts per tag (map-side
    combined), compared with the total through a one-row broadcast."""
    counts = events.groupBy("epc_nbr").agg(F.count(F.lit(1)).alias("est_reports"))
    total = events.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    j = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return (j.where(F.col("est_reports") >= F.col("_total") * F.lit(share))
            .select("epc_nbr", "est_reports", (F.col("est_reports") / F.col("_total")).alias("share")))


def recent_tags(times: DataFrame, time_col: str, start, end) -> DataFrame:
    """Distinct tags with a time in [start, end]."""
    return times.where(F.col(time_col).between(start, end)).select("epc_nbr").distinct()
