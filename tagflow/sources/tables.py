"""Stored tables of a data folder, read by name with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import schemas
from tagflow.session import table_path

SCHEMAS = {
    "location_hist": schemas.LOCATION_HISTORY,
    "crossing_hist": schemas.CROSSING_HISTORY,
    "location_msgs": schemas.MESSAGE,
    "crossing_msgs": schemas.MESSAGE,
    "tag_master": schemas.TAG_MASTER,
    "upc_inv_loc": schemas.INVENTORY,
    "item_master": schemas.ITEM,
    "dept": schemas.DEPT,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, cast to the table's declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, root).location_hist``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
