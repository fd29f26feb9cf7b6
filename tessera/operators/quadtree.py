"""Squares that are small where points are dense and large where they are sparse.

Points are counted once, on the finest level.  The counts of all coarser levels are sums of
these, so the points are read a single time however deep the division goes.  A square
with more than its share of the points is split, and since no square holds more than the
one it lies in, whether a square exists depends on the one above it alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import shared_root

SQUARE = ["level", "ix", "iy"]


def adaptive_squares(points: DataFrame, extent: float = 10000.0, parts: int = 1000, depth: int = 10) -> DataFrame:
    """``level, ix, iy, side, point_count`` of the squares that cover ``0..extent`` on both axes.

    A square that holds more than one in ``parts`` of all points is split into four, down to
    level ``depth``.  Squares are half-open, but the last column and row include the upper
    border.  Points with a null, NaN or outside coordinate are left out.  Empty
    squares are listed too; without points there is one, the whole extent.
    """
    shared_root(points.sparkSession)
    finest = 1 << depth

    def index(v: Column) -> Column:
        return F.least(F.floor(v.cast("double") * finest / extent), F.lit(finest - 1))

    inside = F.col("x").between(0, extent) & F.col("y").between(0, extent)
    counted = points.filter(inside).groupBy(index(F.col("x")).alias("fx"), index(F.col("y")).alias("fy")).count()
    level = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    lifted = counted.select(level, "fx", "fy", "count").select(
        "level", *(F.call_function("shiftright", f, F.lit(depth) - F.col("level")).alias(i) for f, i in (("fx", "ix"), ("fy", "iy"))), "count"
    )
    squares = lifted.groupBy(*SQUARE).agg(F.sum("count").alias("point_count")).checkpoint()
    total = squares.filter("level = 0").agg(F.sum("point_count")).first()[0] or 0

    full = F.col("point_count") * parts > total
    # fewer than ``parts`` squares of a level can be full
    split = squares.filter(full & (F.col("level") < depth)).select(*SQUARE)
    half = F.explode(F.sequence(F.lit(0), F.lit(1)))
    children = (
        split.withColumn("dx", half)
        .withColumn("dy", half)
        .select((F.col("level") + 1).alias("level"), (2 * F.col("ix") + F.col("dx")).alias("ix"), (2 * F.col("iy") + F.col("dy")).alias("iy"))
    )
    root = points.sparkSession.range(1).select(F.lit(0).alias("level"), F.lit(0).cast("long").alias("ix"), F.lit(0).cast("long").alias("iy"))
    listed = children.unionByName(root)
    held = squares.join(F.broadcast(listed), SQUARE, "left_semi")
    counts = held.unionByName(listed.withColumn("point_count", F.lit(0).cast("long"))).groupBy(*SQUARE)
    final = counts.agg(F.sum("point_count").alias("point_count")).filter(~full | (F.col("level") == depth))
    return final.select(*SQUARE, (F.lit(extent) / F.pow(F.lit(2.0), "level")).alias("side"), "point_count")
