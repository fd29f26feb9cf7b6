"""Dense global ranking without moving all rows to one partition.

A window with an ``orderBy`` and no ``partitionBy`` sorts every row in a single
task.  Instead the rows are range-partitioned on the ordering, numbered inside
each partition, and shifted by the sizes of the partitions before them.  Only
the per-partition sizes, one row per partition, are gathered, and they are
broadcast back.  The numbered rows are written once to the shared checkpoint
folder, and both the sizes and the ranks are taken from that copy: a second
range partitioning could sample other bounds, and then the sizes of one would be
applied to the rows of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.storage import shared_root

_PID = "_rank_pid"
_LOCAL = "_rank_local"


def global_rank(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, kind: str = "int"
) -> DataFrame:
    """Add ``name``: 1..n in the given order, with no gaps.

    The ordering must be total (end it with a unique key) for the result to be
    repeatable.  ``partitions`` defaults to the session's shuffle partitions;
    ``kind`` is the type of the rank, ``long`` for tables of 2^31 rows or more.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias("_rank_mid"),
    ).withColumn(_LOCAL, F.col("_rank_mid") - F.shiftleft(F.col(_PID).cast("long"), 33) + 1)
    shared_root(spark)
    numbered = numbered.checkpoint()
    sizes = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rank_size"))
    offsets = sizes.select(
        _PID,
        (F.sum("_rank_size").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_rank_offset"
        ),
    )
    return (
        numbered.join(F.broadcast(offsets), _PID, "inner")
        .withColumn(name, (F.coalesce(F.col("_rank_offset"), F.lit(0)) + F.col(_LOCAL)).cast(kind))
        .drop(_PID, _LOCAL, "_rank_mid", "_rank_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, ranked 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and
    only those are merged, so the cost does not grow with the input beyond a scan.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: Column | int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k within it.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so
    each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("int"))
    limit = F.lit(k) if isinstance(k, int) else k
    return ranked.filter(F.col(name) <= limit)
