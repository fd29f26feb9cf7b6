"""Running totals in a global order, without one task that sees every row.

A window ordered over a whole table, or over a group that holds a third of it,
sorts all those rows in one task.  Here the caller cuts the order into slices
(any column that never decreases along the order).  Rows are sorted and summed
inside their slice, and the sums of the slices before, one row per slice, are
added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def slice_count(spark: SparkSession) -> int:
    """Slices to cut an order into: one for each shuffle partition of the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Tasks for a step that has to hold its share of ``df`` in memory: more of them for a larger table."""
    return max(slice_count(df.sparkSession), -(-df.count() // rows_per_task))


def running_total(
    df: DataFrame, groups: list[str], part: str, order: list[Column], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group up to and with this one.

    Rows are ordered by ``part`` and then ``order``.  ``groups`` and ``part``
    hold no nulls.  ``df`` is read twice, so it should be a written table or a
    checkpoint.
    """
    return running_totals(df, groups, part, order, {name: value})


def running_totals(
    df: DataFrame, groups: list[str], part: str, order: list[Column], values: dict[str, str]
) -> DataFrame:
    """As :func:`running_total` for several columns at once, given as new name and value."""
    keys = [*groups, part]
    sums = df.groupBy(*keys).agg(*(F.sum(value).alias(f"_sum_{name}") for name, value in values.items()))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in values)
    offsets = sums.select(*keys, *before)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumns({f"_within_{name}": F.sum(value).over(inside) for name, value in values.items()})
    return (
        within.join(offsets, keys)
        .withColumns({name: F.col(f"_before_{name}") + F.col(f"_within_{name}") for name in values})
        .drop(*(f"_{kind}_{name}" for kind in ("before", "within") for name in values))
    )
