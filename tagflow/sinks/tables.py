"""Creates the stored tables a data folder lacks.

A new deployment starts with no history, master, inventory, product or
department tables.  ``ensure_tables`` writes each missing one as an empty
Parquet table with its declared schema; existing tables are left alone
(``mode("ignore")``), so it is safe to run before every job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagflow.session import table_path
from tagflow.sources.tables import SCHEMAS


def ensure_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Create the missing tables among ``names`` (default: every stored
    table) under ``root`` and return the paths of all of them."""
    paths = []
    for name in names or list(SCHEMAS):
        path = table_path(root, name)
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)
        paths.append(path)
    return paths
