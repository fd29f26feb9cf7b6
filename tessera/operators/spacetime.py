"""Cells and days with significantly many readings around them (Getis-Ord Gi*).

Readings are counted per cell and UTC day.  Only these counts, at most one row per cell
and day, go on: each is added to the up to 27 cells and days around it.  Cells
and days with nothing around them cannot stand out, so the empty part of the cube enters
through the mean and the deviation alone and is never written out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec, cell_id, in_grid
from tessera.functions.timefmt import utc_day
from tessera.operators.grid import assign_cells
from tessera.plans.storage import shared_root

#: The score that chance exceeds in one of a hundred cases, both directions counted.
CONFIDENT = 2.58


def space_time_hotspots(points: DataFrame, spec: GridSpec, least: float = CONFIDENT) -> DataFrame:
    """``day, cell_id, point_count, neighbourhood_count, z_score`` where the score reaches ``least``.

    The cube holds all cells of the grid on each day from the first to the last with a placed
    reading.  A neighbourhood is a cell and day with all that are at most one step away in
    column, row and day.  Readings that the grid cannot place are left out.  If all counts
    of the cube are equal, nothing stands out.
    """
    shared_root(points.sparkSession)
    placed = assign_cells(points.select("x", "y", "recorded_at"), spec, on_invalid="drop")
    day = F.unix_date(utc_day(F.col("recorded_at"))).alias("day")
    counts = placed.groupBy("cx", "cy", day).agg(F.count("*").alias("x")).checkpoint()
    x = F.col("x").cast("decimal(38,0)")
    first, last, total, squares = counts.agg(F.min("day"), F.max("day"), F.sum(x), F.sum(x * x)).first()
    if first is None:
        first, last, total, squares = 0, 0, 0, 0
    cells = spec.n_cells * (last - first + 1)
    total, squares = int(total), int(squares)
    spread = cells * squares - total * total  # the variance times the square of the number of cells, exactly
    deviation, mean = math.sqrt(spread) / cells, total / cells

    around = F.array(*(F.lit(d) for d in (-1, 0, 1)))
    dims = spec.dims()
    reached = counts
    for axis in ("cx", "cy", "day"):
        reached = reached.withColumn(f"d{axis}", F.explode(around))
    own = F.when((F.col("dcx") == 0) & (F.col("dcy") == 0) & (F.col("dday") == 0), F.col("x")).otherwise(0)
    reached = reached.select(
        *((F.col(axis) + F.col(f"d{axis}")).alias(axis) for axis in ("cx", "cy", "day")), "x", own.alias("own")
    ).filter(in_grid(F.col("cx"), F.col("cy"), dims) & F.col("day").between(first, last))
    sums = reached.groupBy("cx", "cy", "day").agg(F.sum("own").alias("point_count"), F.sum("x").alias("neighbourhood_count"))

    def width(v: Column, low: int, high: int) -> Column:
        return 1 + (v > low).cast("int") + (v < high).cast("int")

    size = width(F.col("cx"), 0, spec.nx - 1) * width(F.col("cy"), 0, spec.ny - 1) * width(F.col("day"), first, last)
    size = size.cast("double")
    scale = F.lit(deviation) * F.sqrt((cells * size - size * size) / max(cells - 1, 1))
    score = F.try_divide(F.col("neighbourhood_count") - mean * size, scale)
    return (
        sums.withColumn("z_score", score)
        .filter(F.lit(spread > 0) & (F.col("z_score") >= least))
        .select(
            F.date_from_unix_date("day").alias("day"),
            cell_id(F.col("cx"), F.col("cy"), dims).alias("cell_id"),
            "point_count",
            "neighbourhood_count",
            "z_score",
        )
    )
