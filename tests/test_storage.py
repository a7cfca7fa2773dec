import datetime as dt

import pytest
from tagflow import schemas


def test_ensure_tables_creates_only_missing(spark, tmp_path):
    from tagflow.sinks.tables import ensure_tables
    from tagflow.sources.tables import SCHEMAS, read_table
    root = str(tmp_path)
    keep = spark.createDataFrame([(7, "Shoes", "Z1", "F", "X")], schemas.DEPT)
    keep.write.parquet(f"{root}/dept.parquet")
    ensure_tables(spark, root)
    ensure_tables(spark, root)
    for name, schema in SCHEMAS.items():
        df = read_table(spark, root, name)
        assert df.schema == schema
        assert df.count() == (1 if name == "dept" else 0)
