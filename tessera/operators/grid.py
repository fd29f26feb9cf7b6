"""Grid operators: cell tables, adjacency, point-to-cell assignment and cell counts.

Binning is arithmetic on the coordinates (see :mod:`tessera.functions.grid`), so
assigning points never joins the points against a cell table.  Counting uses a
plain ``groupBy``, whose map-side partial aggregation absorbs hot cells and hot
devices before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import (
    NEIGHBOUR_OFFSETS,
    GridDims,
    GridSpec,
    accepted,
    cell_id,
    cell_index,
    in_grid,
    int_div,
    label,
    rejection_reason,
    truncate,
)

ON_INVALID = ("drop", "error")


def cells(spark: SparkSession, spec: GridSpec) -> DataFrame:
    """Every cell of a grid: ``cell_id, cx, cy, x1, y1, x2, y2, label``.

    The table is generated by ``spark.range`` over the cell count, so it is built
    in parallel on the executors and never held on the driver.
    """
    dims = spec.dims()
    w = F.lit(spec.cell_size).cast("long")
    base = spark.range(spec.n_cells).select(
        int_div(F.col("id"), dims.ny).alias("cx"), (F.col("id") % dims.ny).alias("cy")
    )
    cid = cell_id(F.col("cx"), F.col("cy"), dims)
    return base.select(
        cid.alias("cell_id"),
        "cx",
        "cy",
        (F.col("cx") * w).alias("x1"),
        (F.col("cy") * w).alias("y1"),
        (F.col("cx") * w + w).alias("x2"),
        (F.col("cy") * w + w).alias("y2"),
        label(cid).alias("label"),
    )


def neighbour_offsets() -> Column:
    """The eight offsets as an array of ``struct<pos, dx, dy>``, pos from 1 in report order."""
    return F.array(
        *[
            F.struct(F.lit(i + 1).alias("pos"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for i, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS)
        ]
    )


def adjacency(cell_table: DataFrame, dims: GridDims) -> DataFrame:
    """One row per (cell, in-grid neighbour): input columns plus ``pos, ncx, ncy, neighbour_id``.

    ``cell_table`` needs ``cx`` and ``cy`` and any columns ``dims`` refers to.
    Neighbours are numbered by position (dx first, then dy), under both numberings.
    """
    off = cell_table.select("*", F.explode(neighbour_offsets()).alias("_o"))
    ncx = F.col("cx") + F.col("_o.dx")
    ncy = F.col("cy") + F.col("_o.dy")
    return (
        off.select("*", F.col("_o.pos").alias("pos"), ncx.alias("ncx"), ncy.alias("ncy"))
        .filter(in_grid(F.col("ncx"), F.col("ncy"), dims))
        .withColumn("neighbour_id", cell_id(F.col("ncx"), F.col("ncy"), dims))
        .drop("_o")
    )


def assign_cells(
    points: DataFrame,
    spec: GridSpec | GridDims,
    x: str = "x",
    y: str = "y",
    on_invalid: str = "error",
) -> DataFrame:
    """Half-open cell of every point: input columns plus ``cx, cy, cell_id``.

    A point outside the binning domain fails the query, unless
    ``on_invalid="drop"`` leaves such points out (see :func:`invalid_points` to
    keep them).  The guard sits inside ``cx`` itself, so the optimizer cannot
    prune it away.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    dims = spec.dims() if isinstance(spec, GridSpec) else spec
    xc, yc = F.col(x), F.col(y)
    ok = accepted(xc, yc, dims)
    cx = cell_index(xc, dims.nx, dims.cell_size)
    cy = cell_index(yc, dims.ny, dims.cell_size)
    if on_invalid == "drop":
        df = points.filter(ok)
    else:
        df = points
        message = F.concat(
            F.lit("point outside the grid domain: x="),
            F.coalesce(xc.cast("string"), F.lit("null")),
            F.lit(", y="),
            F.coalesce(yc.cast("string"), F.lit("null")),
        )
        cx = F.when(ok, cx).otherwise(F.raise_error(message).cast("long"))
    df = df.withColumn("cx", cx).withColumn("cy", cy)
    return df.withColumn("cell_id", cell_id(F.col("cx"), F.col("cy"), dims))


def invalid_points(points: DataFrame, spec: GridSpec, x: str = "x", y: str = "y") -> DataFrame:
    """Points the binning cannot place, with ``reason`` 'null', 'nan' or 'out_of_range'."""
    reason = rejection_reason(F.col(x), F.col(y), spec.dims())
    return points.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def within_box(points: DataFrame, x1: int, y1: int, x2: int, y2: int, x: str = "x", y: str = "y") -> DataFrame:
    """Points whose truncated coordinates lie in the closed box; adds ``xi, yi``.

    Null and NaN coordinates truncate to null and fail the test.
    """
    xi, yi = truncate(F.col(x)), truncate(F.col(y))
    return (
        points.withColumn("xi", xi)
        .withColumn("yi", yi)
        .filter(F.col("xi").between(x1, x2) & F.col("yi").between(y1, y2))
    )


def assign_closed_cells(points: DataFrame, spec: GridSpec, x: str = "x", y: str = "y") -> DataFrame:
    """Every closed cell that contains each point: input columns plus ``cx, cy, cell_id``.

    A point on a shared edge matches two cells and one on a shared corner four.
    On each axis a coordinate ``v`` lies in cell ``v div w``, and also in the
    cell before when it sits exactly on a border; so an interior point expands
    to one candidate, and only border points to two or four.  There is no join
    against a cell table.  Points outside the extent match nothing.
    """
    dims = spec.dims()
    w = F.lit(spec.cell_size).cast("long")

    def candidates(v: Column) -> Column:
        q = int_div(v, w)
        on_border = (v % w == 0) & (v > 0)
        return F.when(on_border, F.array(q - 1, q)).otherwise(F.array(q))

    xi, yi = truncate(F.col(x)), truncate(F.col(y))
    base = points.withColumn("_xi", xi).withColumn("_yi", yi).filter(
        F.col("_xi").isNotNull() & F.col("_yi").isNotNull()
    )
    exploded = base.withColumn("cx", F.explode(candidates(F.col("_xi")))).withColumn(
        "cy", F.explode(candidates(F.col("_yi")))
    )
    cx, cy = F.col("cx"), F.col("cy")
    contains = (
        in_grid(cx, cy, dims)
        & F.col("_xi").between(cx * w, cx * w + w)
        & F.col("_yi").between(cy * w, cy * w + w)
    )
    return (
        exploded.filter(contains)
        .withColumn("cell_id", cell_id(cx, cy, dims))
        .drop("_xi", "_yi")
    )


def cell_counts(assigned: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Points per occupied cell: ``keys + cell_id, cx, cy, point_count``.

    Empty cells get no row.  ``cell_id`` is a function of ``(cx, cy)``, so it is
    carried along as a grouping key at no extra cost.
    """
    return assigned.groupBy(*keys, "cell_id", "cx", "cy").agg(F.count(F.lit(1)).alias("point_count"))
