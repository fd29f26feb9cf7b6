"""Repeated and corrected deliveries of keyed records.

Records can arrive more than once: as exact repeats, or as corrections that
carry the same key and a later load time.  The current state of a key is its
latest delivery.  Picking it is an aggregation (``max`` of a struct led by the
load time), which combines map-side and is the same whatever order the
deliveries come in, so applying them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    Rows are hash-partitioned by ``key`` and sorted by ``order`` within each
    key; the first of each key is kept.  A max of a whole-row struct would also
    work but its buffer is not fixed-width, so Spark would sort on both sides
    of the shuffle instead of one.  Rows that tie on ``(key, order)`` must be
    copies for the choice not to matter.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct full row; nulls compare equal."""
    return df.dropDuplicates()


def versions(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Keys delivered in two or more versions (distinct ``order`` values), first and latest value.

    Rows equal in ``key`` and ``order`` are copies, so the first and latest
    versions are well defined.  Copies are collapsed per ``(key, order)`` first,
    then ``min_by`` and ``max_by`` pick the values; with fixed-width values both
    steps are hash aggregations that combine map-side.
    """
    one_per_version = df.groupBy(key, order).agg(F.first(value, ignorenulls=False).alias(value))
    agg = one_per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(value, order).alias(f"first_{value}"),
        F.max_by(value, order).alias(f"latest_{value}"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"latest_{order}"),
    )
    return agg.filter(F.col("versions") >= 2)
