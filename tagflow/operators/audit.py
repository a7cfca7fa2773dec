"""Feed health: per-batch counts, delivery latency and repeated messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.times import US, bucket_index, bucket_start, seconds_between, utc_hour


def batch_audit(flagged: DataFrame, feed: str, period_s: int, origin: str) -> DataFrame:
    """Messages received, accepted and rejected per arrival batch.

    ``flagged`` holds ``arrived_at`` and a boolean ``accepted``.  Batches are
    ``period_s`` buckets of arrival time from ``origin``; empty ones give no row.
    """
    origin_us = _origin_us(origin)
    k = bucket_index("arrived_at", period_s * US, origin_us)
    out = (flagged.groupBy(k.alias("_k"))
           .agg(F.count(F.lit(1)).alias("received"), F.sum(F.col("accepted").cast("long")).alias("accepted")))
    return out.select(F.lit(feed).alias("feed"), bucket_start("_k", period_s * US, origin_us).alias("batch_start"),
                      "received", "accepted", (F.col("received") - F.col("accepted")).alias("rejected"))


def _origin_us(origin: str) -> int:
    import datetime as dt
    t = dt.datetime.fromisoformat(origin.replace("Z", "+00:00"))
    return int(t.timestamp()) * US + t.microsecond


def latency_seconds(df: DataFrame, time_col: str = "obsv_time") -> DataFrame:
    return df.withColumn("latency", seconds_between("arrived_at", time_col))


def latency_by_job(events: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Exact delivery delay per reading job: count, mean, max and late count."""
    d = latency_seconds(events)
    return d.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("latency").alias("mean_s"), F.max("latency").alias("max_s"),
        F.sum((F.col("latency") > late_after_s).cast("long")).alias("late"))


def latency_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery delay per job.  Each value is
    an actual latency whose rank is within 1/accuracy of the target."""
    d = latency_seconds(events)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("job_id").agg(q.alias("_q")).select(
        "job_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def repeat_counts(df: DataFrame, group_col: str, keys: dict[str, Column], order_col: str = "seq") -> DataFrame:
    """Per ``group_col`` value and key kind: how many rows repeat the key of
    an earlier row (by ``order_col``) anywhere in the input.

    One scan emits a (kind, key) row per key kind; then two aggregations
    replace a self-join: first per (kind, key, group), which collapses the
    copies of a hot key map-side, then per (kind, key) over that small table
    to find the group holding the key's first row."""
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.cast("string").alias("key"))
                                for k, v in keys.items()]))
    e = df.select(group_col, order_col, kinds.alias("_k")).select(group_col, order_col, "_k.kind", "_k.key")
    per = e.groupBy("kind", "key", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first"))
    firsts = per.groupBy("kind", "key").agg(F.min("_first").alias("_key_first"))
    j = per.join(firsts, ["kind", "key"])
    return (j.withColumn("_rep", F.col("_n") - (F.col("_first") == F.col("_key_first")).cast("long"))
            .groupBy(group_col, "kind").agg(F.sum("_rep").alias("repeats"), F.sum("_n").alias("rows")))


def duplicate_rates(events: DataFrame, feed: str, time_col: str) -> DataFrame:
    """Per arrival hour: accepted messages, repeats of an earlier body, and
    repeats of an earlier (tag, event time)."""
    d = events.withColumn("hour", utc_hour("arrived_at"))
    event_key = F.concat_ws("|", F.col("epc_nbr"), F.unix_micros(time_col).cast("string"))
    r = repeat_counts(d, "hour", {"body": F.col("body"), "event": event_key})
    return (r.groupBy("hour").agg(
        F.max(F.when(F.col("kind") == "body", F.col("rows"))).cast("long").alias("messages"),
        F.max(F.when(F.col("kind") == "body", F.col("repeats"))).cast("long").alias("repeats"),
        F.max(F.when(F.col("kind") == "event", F.col("repeats"))).cast("long").alias("same_event"))
        .select(F.lit(feed).alias("feed"), "hour", "messages", "repeats", "same_event"))
