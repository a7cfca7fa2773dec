"""Relational export and import over JDBC.

Tables are created with declared column types and primary keys, then
replaced by bulk load (``truncate`` keeps the declared definition).  Reads
split the table into parallel slices of a time column; Spark's slice
predicates cover everything below the first and above the last bound, so no
row is lost or repeated at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types and keys of the exported tables.
TABLE_DDL = {
    "location_hist": ("epc_nbr VARCHAR(128) NOT NULL, tag_id VARCHAR(128), job_id VARCHAR(128), "
                      "from_zone VARCHAR(256), from_floor VARCHAR(128), to_zone VARCHAR(256), to_floor VARCHAR(128), "
                      "from_fac VARCHAR(128), to_fac VARCHAR(128), from_x DOUBLE, from_y DOUBLE, to_x DOUBLE, "
                      "to_y DOUBLE, obsv_time TIMESTAMP NOT NULL", ["epc_nbr", "obsv_time"]),
    "crossing_hist": ("epc_nbr VARCHAR(128) NOT NULL, observation_time TIMESTAMP NOT NULL, from_zone VARCHAR(64), "
                      "to_zone VARCHAR(64), threshold VARCHAR(256), confidence DOUBLE, job_id VARCHAR(128), "
                      "job_name VARCHAR(1024)", ["epc_nbr", "observation_time"]),
    "tag_master": ("epc_nbr VARCHAR(128) NOT NULL, last_obsv_time TIMESTAMP, tag_id VARCHAR(128), "
                   "zone_name VARCHAR(256), floor VARCHAR(128), facility VARCHAR(128), x_coord DOUBLE, "
                   "y_coord DOUBLE, last_updt_time TIMESTAMP, upc_nbr VARCHAR(24)", ["epc_nbr"]),
    "upc_inv_loc": ("upc_nbr VARCHAR(24) NOT NULL, floor VARCHAR(128) NOT NULL, zone_name VARCHAR(256) NOT NULL, "
                    "facility VARCHAR(128) NOT NULL, qty BIGINT, last_updt_time TIMESTAMP",
                    ["upc_nbr", "floor", "zone_name", "facility"]),
}


def _execute(spark: SparkSession, url: str, statement: str, properties: dict[str, str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def create_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None) -> None:
    """Create an export table with its declared types and primary key."""
    cols, key = TABLE_DDL[name]
    _execute(spark, url, f"CREATE TABLE {name} ({cols}, PRIMARY KEY ({', '.join(key)}))", properties or {})


def write_table(df: DataFrame, url: str, name: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000, partitions: int | None = None) -> None:
    """Replace a table's content by parallel batched inserts."""
    out = df.repartition(partitions) if partitions else df
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, name, properties=properties or {}))


def read_table(spark: SparkSession, url: str, name: str, time_col: str, slices: int = 8,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``slices`` parallel ranges of ``time_col``."""
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({time_col}) AS lo, MAX({time_col}) AS hi FROM {name}) b",
                              properties=props).first())
    if bounds is None or bounds["LO"] is None:
        df = spark.read.jdbc(url, name, properties=props)
        return df.toDF(*[c.lower() for c in df.columns])
    lo, hi = bounds["LO"], bounds["HI"]
    df = spark.read.jdbc(url, name, column=time_col, lowerBound=str(lo), upperBound=str(hi),
                         numPartitions=max(1, slices), properties=props)
    return df.toDF(*[c.lower() for c in df.columns])
