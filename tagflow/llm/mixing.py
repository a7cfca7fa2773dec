"""Mix sources to target weights by cutting randomly ordered documents at each source's budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import read, running_totals, stage, word_count
from tagflow.operators.lookup import small_side

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """How many words each source should give: source, source_size, target.

    Sources in code point order (null last) weigh ``weights`` in turn and
    divide ``share`` times all words.  No source gives more than ``most``
    times its own size; what it leaves is divided among the others by weight.
    The result has one row per source."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    # A rising level fills each source in proportion to its weight until the source is full.
    by_level = everything.orderBy("level", F.col("source").asc_nulls_last())
    above = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumns({"weight": weight, "full": F.col("source_size") * float(most)})
    s = s.withColumns({"level": F.col("full") / F.col("weight"), "total": F.sum("source_size").over(everything) * share})
    s = s.withColumn("is_full", F.coalesce(F.sum("full").over(below), F.lit(0.0))
                     + F.col("level") * F.sum("weight").over(above) <= F.col("total"))
    rest = F.col("total") - F.sum(F.when(F.col("is_full"), F.col("full")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    s = s.withColumns({"rest": rest, "open_weight": open_weight})
    target = F.when(F.col("is_full"), F.col("full")).otherwise(F.col("rest") * F.col("weight") / F.col("open_weight"))
    return s.select("source", "source_size", target.alias("target"))


def mixing_key(seed: int = 17):
    """The random position of a document in its source; the same in every run."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mixing_plan(sizes: DataFrame, **targets) -> DataFrame:
    """One row per source that says which of its documents the mix takes.

    ``sizes`` has source, key and size.  Documents stand in the order of
    their keys; a source gives ``epochs`` whole passes, then all documents
    before ``cut_key`` once more, and ``room`` of the ``cut_size`` words at
    that key.  Rows with equal keys (repeated documents) share one cut."""
    goal = source_targets(sizes, **targets)
    budget = F.round("target").cast("long")
    size = F.greatest(F.col("source_size"), F.lit(1))
    goal = goal.withColumn("epochs", F.floor(budget / size).cast("long"))
    goal = stage(goal.withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "targets")
    units = sizes.groupBy(F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("name"),
                          "key").agg(F.sum("size").alias("cut_size"))
    units = running_totals(units, ["no_source", "name"], ["key"], {"start": "cut_size"})
    units = units.select(F.when(~F.col("no_source"), F.col("name")).alias("unit_source"), "key", "cut_size", "start")
    at_cut = units.join(small_side(goal), F.col("unit_source").eqNullSafe(F.col("source"))).where(
        (F.col("start") < F.col("rest")) & (F.col("start") + F.col("cut_size") >= F.col("rest")))
    at_cut = at_cut.select("unit_source", F.col("key").alias("cut_key"), "cut_size",
                           (F.col("rest") - F.col("start")).alias("room"))
    joined = goal.join(at_cut, F.col("source").eqNullSafe(F.col("unit_source")), "left")
    return stage(joined.select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "cut_key",
                               "cut_size", "room"), "mixing-plan")


def with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    return df.join(small_side(plan), F.col("source").eqNullSafe(F.col("plan_source")))


def mix(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """Words that the mix takes from each document: doc_id, source, size,
    source_size, target, taken.

    A null text has no words and is taken 0 times.  An empty table gives an
    empty result.  Repeated rows are counted and taken each."""
    sizes = stage(docs.select("doc_id", "source", mixing_key(seed).alias("key"), word_count(F.col("text")).alias("size")),
                  "sizes")
    again = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"),
        F.floor(F.col("room") * F.col("size") / F.greatest(F.col("cut_size"), F.lit(1)))).otherwise(0)
    taken = F.col("epochs") * F.col("size") + F.coalesce(again, F.lit(0))
    return with_plan(sizes, mixing_plan(sizes, **targets)).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mixed corpus: each document once per pass that takes it, whole.

    The document at a source's cut is kept if at least half of it fits, so a
    source misses its target by half a document at most."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing_key(seed).alias("key"))
    plan = mixing_plan(stage(sizes, "sizes"), **targets)
    last = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (2 * F.col("room") >= F.col("cut_size")))
    passes = F.col("epochs") + F.when(last, 1).otherwise(0)
    rows = docs.select(F.struct("*").alias("row"), "source", mixing_key(seed).alias("key"))
    taken = with_plan(rows, plan).select("row", passes.cast("int").alias("passes")).where("passes > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source weights 3, 1, 2 to one and a half times the corpus."""
    return mix(read(spark, root, "documents"))
