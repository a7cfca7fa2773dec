"""Steps that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.session import table_path, work_dir

# ASCII white space, which separates words in every job of this package.
BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps start from the files, so neither a lost executor nor a second
    use repeats the work before them."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most so many rows at once to the Python functions of the jobs that run meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Add sums over all earlier rows of the same group, at any group size.

    ``totals`` maps a new column to the long column it sums.  Rows are range
    sorted on (by, order) and staged; each partition's rows are summed in
    order, and each partition starts from the sum of those before it.  So a
    group that holds most rows still spreads over many tasks.  ``by`` columns
    must not be null; equal rows get consecutive sums in any order."""
    placed = stage(df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "sorted")
    part = ["_part", *by]
    bases = placed.groupBy(part).agg(*(F.sum(c).alias(f"_{n}") for n, c in totals.items()))
    before = Window.partitionBy(*by, *([] if by else [F.lit(0)])).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = bases.select(*part, *(F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in totals))
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *(F.sum(c).over(within).alias(n) for n, c in totals.items()))
    joined = summed.join(bases, part)
    return joined.select(*df.columns, *((F.col(n) - F.col(c) + F.col(f"_{n}")).alias(n) for n, c in totals.items()))
