"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ and quantiles its Greenwald-Khanna
summaries, both merged map-side like any partial aggregate.  Heavy hitters use
its frequent-items sketch: each task keeps a bounded number of keys and the sketches
are merged, so no exact per-key count of the whole input is ever formed.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """One row: an estimate of the distinct non-null values of ``column`` (relative SD ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def approx_quantiles(
    df: DataFrame,
    value: str,
    keys: list[str],
    quantiles: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact row count ``n`` and one approximate quantile column per entry.

    Each quantile is a value of the group whose rank is within ``n / accuracy``
    of the exact one.  Rows with a null value are left out.
    """
    present = df.filter(F.col(value).isNotNull())
    probs = list(quantiles.values())
    agg = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, column: str, min_share: float, counters: int = 65_536) -> DataFrame:
    """Keys holding at least about ``min_share`` of the non-null rows: ``key, est_count``.

    An estimate is never below the exact count and at most ``3.5 * N / counters``
    above it, so every key with a share of at least ``min_share`` is reported, and
    none whose share is below ``min_share - 3.5 / counters``.  ``min_share`` should be
    well above ``3.5 / counters``.
    """
    most = min(counters, ceil(2 / min_share)) if min_share else counters
    found = (
        df.select(F.col(column).cast("long").alias("key"))
        .filter("key is not null")
        .agg(F.expr(f"approx_top_k(key, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        found.select("rows", F.inline("top").alias("key", "est_count"))
        .filter(F.col("est_count") >= F.col("rows") * F.lit(min_share))
        .select("key", "est_count")
    )
