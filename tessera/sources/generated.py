"""Seeded synthetic points, generated in parallel.

Each coordinate is a hash of ``(seed, id, axis)``: the integer value of the first
eight hex digits of ``md5('<seed>:<id>:<axis>')`` modulo the range.  The same id
gives the same point on any cluster, in any partitioning, and in SQL engines
that have ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hashed_coordinate(seed: int, ident: Column, axis: str, extent: int) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), ident.cast("string"), F.lit(axis)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(extent)


def random_points(spark: SparkSession, n: int, seed: int = 42, x_range: int = 10000, y_range: int = 10000) -> DataFrame:
    """``n`` uniform integer points ``id, x, y`` in ``[0, x_range) x [0, y_range)``."""
    ids = spark.range(n)
    return ids.select(
        F.col("id"),
        hashed_coordinate(seed, F.col("id"), "x", x_range).alias("x"),
        hashed_coordinate(seed, F.col("id"), "y", y_range).alias("y"),
    )


def random_points_like(table: DataFrame, seed: int = 42, x_range: int = 10000, y_range: int = 10000) -> DataFrame:
    """One seeded point per row of ``table``, ids ``0..n-1``.

    Only the row count of ``table`` is used; it is computed by the cluster and the
    points are generated by ``spark.range``, so nothing but one number passes
    through the driver.
    """
    n = table.count()
    return random_points(table.sparkSession, n, seed, x_range, y_range)
