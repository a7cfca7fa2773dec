"""Ordered per-key scans that stay balanced when one key is hot.

A plain ``Window.partitionBy(tag).orderBy(time)`` sends all of a tag's rows
to one task; a forklift tag with a third of all rows would then be one task.
These helpers partition by (key, time chunk) instead.  Each chunk is scanned
on its own, and a small per-chunk summary (one row per key and chunk) carries
the edge values across chunk boundaries.  The summary window is the only
per-key window, and it holds one row per chunk, not per event.

Keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.times import HOUR_US, micros

CHUNK = "_chunk"


def _chunked(df: DataFrame, time_col: str, chunk_us: int) -> DataFrame:
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, F.floor(micros(time_col) / F.lit(chunk_us)).cast("long"))


def neighbors(df: DataFrame, keys: list[str], time_col: str, carry: list[str], tie: list[str] | None = None,
              chunk_us: int = HOUR_US, prev: bool = True, next_: bool = True) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of the previous and next row of
    the same key in (time, tie...) order, holding the order columns and
    ``carry``.  Null at the ends."""
    order = [time_col] + (tie or [])
    fields = order + [c for c in carry if c not in order]
    d = _chunked(df, time_col, chunk_us)
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    if prev:
        d = d.withColumn("_prev", F.lag(row).over(w))
    if next_:
        d = d.withColumn("_next", F.lead(row).over(w))
    s = d.groupBy(*keys, CHUNK).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    s = s.select(*keys, CHUNK, F.lag("_last").over(ws).alias("_pc"), F.lead("_first").over(ws).alias("_nc"))
    d = d.join(s, keys + [CHUNK], "left")
    if prev:
        d = d.withColumn("_prev", F.coalesce("_prev", "_pc"))
    if next_:
        d = d.withColumn("_next", F.coalesce("_next", "_nc"))
    return d.drop("_pc", "_nc")


def running_max(df: DataFrame, keys: list[str], time_col: str, value_col: str, out: str,
                tie: list[str] | None = None, chunk_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: the maximum of ``value_col`` over the key's rows up to and
    including this one in (time, tie...) order; nulls are ignored."""
    order = [time_col] + (tie or [])
    d = _chunked(df, time_col, chunk_us)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.max(value_col).over(w))
    s = d.groupBy(*keys, CHUNK).agg(F.max(value_col).alias("_cm"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    s = s.select(*keys, CHUNK, F.max("_cm").over(ws).alias("_before"))
    return d.join(s, keys + [CHUNK], "left").withColumn(out, F.greatest("_in", "_before")).drop("_in", "_before")


def runs(df: DataFrame, keys: list[str], time_col: str, same: list[str], chunk_us: int = HOUR_US) -> DataFrame:
    """Gaps and islands: label each row with ``_run_start``, the time of the
    first row of its maximal run of consecutive rows with equal ``same``
    values (null equals null), and keep ``_next`` (the following row)."""
    d = neighbors(df, keys, time_col, carry=same, chunk_us=chunk_us)
    cont = None
    for c in same:
        e = F.col(f"_prev.{c}").eqNullSafe(F.col(c))
        cont = e if cont is None else cont & e
    boundary = F.col("_prev").isNull() | ~cont
    d = d.withColumn("_bt", F.when(boundary, micros(time_col)))
    return running_max(d, keys, time_col, "_bt", "_run_start_us", chunk_us=chunk_us).drop("_bt")


def running_sum(df: DataFrame, keys: list[str], order: list[str], value_col: str, out: str, chunk_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over the key's rows up to and including this one."""
    d = _chunked(df, order[0], chunk_us)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = d.groupBy(*keys, CHUNK).agg(F.sum(value_col).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, CHUNK, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return d.withColumn("_in", F.sum(value_col).over(w)).join(totals, keys + [CHUNK]).withColumn(out, F.col("_in") + F.col("_before")).drop("_in", "_before")


def steps(df: DataFrame, key: str, time_col: str, same: list[str], tie: list[str] | None = None, chunk_us: int = HOUR_US) -> DataFrame:
    """Maximal runs of a key's successive rows with equal ``same`` values (null equals null), one row each.

    Columns: key, ``same``, ``step`` (1, 2, ...), ``start`` and ``end`` (first
    and last time), ``rows``, and ``until`` (when the next run starts, null
    for the last).  ``tie`` orders rows of one time and must be among ``same``.

    Runs are first formed within each time slice, so only one row per run and
    slice takes part in joining them across slices."""
    tie = tie or []
    w = Window.partitionBy(key, CHUNK).orderBy(time_col, *tie)
    here = F.struct(*same)
    d = _chunked(df.select(key, time_col, *same), time_col, chunk_us).withColumn("_new", (~here.eqNullSafe(F.lag(here).over(w))).cast("int"))
    d = d.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs_ = d.groupBy(key, CHUNK, "_run", *same).agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"), F.count("*").alias("rows")).drop("_run")
    n = neighbors(runs_, [key], "start", carry=same, tie=tie)
    first = F.col("_prev").isNull() | ~here.eqNullSafe(F.struct(*[F.col(f"_prev.{c}").alias(c) for c in same]))
    counted = running_sum(n.withColumn("_first", first.cast("long")), [key], ["start", *tie], "_first", "step")
    return counted.groupBy(key, "step", *same).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows"), F.max_by("_next.start", "start").alias("until"))
