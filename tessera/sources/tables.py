"""Reading the input tables.

Every table lives as ``<base>/<name>.parquet``.  Reads are plain Parquet scans, so
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
