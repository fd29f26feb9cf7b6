"""Iterated neighbourhood averaging of cell values.

One step replaces every cell's value with the mean over its in-grid 3 x 3 block:
``(v(c) + sum of v over c's neighbours) / (1 + degree(c))``.  A step spreads
each cell's value onto its block and sums per target, which is one shuffle over
nine rows per cell, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import BLOCK_OFFSETS, GridSpec, degree, in_grid
from tessera.operators.grid import cells


def smooth_step(values: DataFrame, spec: GridSpec, value: str = "v") -> DataFrame:
    """One averaging step over a table holding every cell: ``cx, cy, value``."""
    dims = spec.dims()
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in BLOCK_OFFSETS])
    spread = values.select("cx", "cy", value, F.explode(block).alias("_o")).select(
        (F.col("cx") + F.col("_o.dx")).alias("cx"), (F.col("cy") + F.col("_o.dy")).alias("cy"), value
    )
    summed = spread.filter(in_grid(F.col("cx"), F.col("cy"), dims)).groupBy("cx", "cy").agg(F.sum(value).alias("_s"))
    return summed.select(
        "cx", "cy", (F.col("_s") / (degree(F.col("cx"), F.col("cy"), dims) + 1).cast("double")).alias(value)
    )


def smooth_counts(spark: SparkSession, counts: DataFrame, spec: GridSpec, steps: int = 5) -> DataFrame:
    """``cell_id, cx, cy, smoothed`` for every cell after ``steps`` averaging steps.

    ``counts`` holds ``cx, cy, point_count`` of occupied cells; empty cells start
    at 0.  The full cell table is bounded by the grid configuration.
    """
    grid = cells(spark, spec).select("cell_id", "cx", "cy")
    values = grid.join(counts.select("cx", "cy", "point_count"), ["cx", "cy"], "left").select(
        "cx", "cy", F.coalesce(F.col("point_count"), F.lit(0)).cast("double").alias("v")
    )
    for _ in range(steps):
        values = smooth_step(values, spec)
    return grid.join(values, ["cx", "cy"]).select("cell_id", "cx", "cy", F.col("v").alias("smoothed"))
