"""The product-prefix catalog: from its CSV file or a stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import schemas
from tagflow.operators.catalog import catalog_from_lines


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog CSV (description, upc; no header), every line kept.

    Line order decides ties, and Spark tables have no row order, so the
    position is fixed once here: ``monotonically_increasing_id`` grows with
    the file offset across the ordered splits of the file.
    """
    lines = (spark.read.schema(schemas.CATALOG_FILE).option("header", "false").csv(path)
             .withColumn("line_no", F.monotonically_increasing_id() + 1))
    return catalog_from_lines(lines)


def catalog_table(t) -> DataFrame:
    """The catalog from a stored table of lines (line_no, description, upc)."""
    return catalog_from_lines(t.prefix_catalog.select(
        F.col("line_no").cast("long"), F.col("description").cast("string"), F.col("upc").cast("string")))
