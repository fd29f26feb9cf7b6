"""Column expressions for a regular 2-D grid of square cells.

A grid covers ``[0, x_range) x [0, y_range)`` from the origin with cells of side
``cell_size``.  Cells are indexed by zero-based ``(cx, cy)`` and numbered from 1 in
one of two orders:

* ``x_major``: ``cell_id = cx * ny + cy + 1`` (x is the outer loop)
* ``y_major``: ``cell_id = cy * nx + cx + 1`` (y is the outer loop)

Points are binned with half-open cells.  A coordinate less than one cell outside
the extent lands in the border cell, and the upper border folds into the last
cell.  All of it is integer arithmetic on Spark columns, so it stays inside
whole-stage code generation and needs no lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

X_MAJOR = "x_major"
Y_MAJOR = "y_major"

# Neighbour offsets (dx, dy) in report order: dx ascending, then dy ascending,
# the cell itself excluded.
NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]

# The 3 x 3 block around a cell, the cell itself included.
BLOCK_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


@dataclass(frozen=True)
class GridSpec:
    """A grid configuration whose values become literals in the plan."""

    x_range: int = 10000
    y_range: int = 10000
    cell_size: int = 500
    order: str = X_MAJOR

    def __post_init__(self) -> None:
        if self.cell_size <= 0 or self.x_range <= 0 or self.y_range <= 0:
            raise ValueError("grid ranges and cell size must be positive")
        if self.x_range % self.cell_size or self.y_range % self.cell_size:
            raise ValueError("cell size must divide both ranges exactly")
        if self.order not in (X_MAJOR, Y_MAJOR):
            raise ValueError(f"unknown cell order {self.order!r}")

    @property
    def nx(self) -> int:
        return self.x_range // self.cell_size

    @property
    def ny(self) -> int:
        return self.y_range // self.cell_size

    @property
    def n_cells(self) -> int:
        return self.nx * self.ny

    def dims(self) -> "GridDims":
        return GridDims(
            F.lit(self.x_range),
            F.lit(self.y_range),
            F.lit(self.cell_size),
            F.lit(self.nx).cast("long"),
            F.lit(self.ny).cast("long"),
            F.lit(self.order),
        )


@dataclass(frozen=True)
class GridDims:
    """Grid parameters as columns, either literals or per-row values.

    Per-row values let one plan evaluate several grid configurations at once,
    as when every row of a configuration table is scored in a single pass.
    """

    x_range: Column
    y_range: Column
    cell_size: Column
    nx: Column
    ny: Column
    order: Column


def coordinate_ok(v: Column, extent: Column, w: Column) -> Column:
    """True when a coordinate is present, a number, and within one cell of the extent."""
    return v.isNotNull() & ~F.isnan(v) & (v > -w) & (v < extent + w)


def accepted(x: Column, y: Column, dims: GridDims) -> Column:
    """The binning domain: both coordinates non-null, not NaN, and -w < v < range + w.

    The result is never null, so it can be used directly as a filter or a flag.
    """
    return F.coalesce(
        coordinate_ok(x, dims.x_range, dims.cell_size) & coordinate_ok(y, dims.y_range, dims.cell_size),
        F.lit(False),
    )


def rejection_reason(x: Column, y: Column, dims: GridDims) -> Column:
    """Why a point cannot be binned: 'null', 'nan', 'out_of_range', or null if it can."""
    return (
        F.when(x.isNull() | y.isNull(), F.lit("null"))
        .when(F.isnan(x) | F.isnan(y), F.lit("nan"))
        .when(~accepted(x, y, dims), F.lit("out_of_range"))
    )


def truncate(v: Column) -> Column:
    """Truncate toward zero to a long; null for null, NaN or values beyond a long."""
    return F.when(~F.isnan(v), v.try_cast("long"))


def cell_index(v: Column, n: Column, w: Column) -> Column:
    """Half-open bin of an accepted coordinate, the upper border folded into the last cell.

    ``div`` truncates toward zero, so values in (-w, 0) fall in cell 0.  Guard the
    input with :func:`accepted` first: ``least`` skips nulls.
    """
    return F.least(int_div(truncate(v), w), n - 1)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def cell_id(cx: Column, cy: Column, dims: GridDims) -> Column:
    """Number a cell from 1 in the grid's order."""
    return F.when(dims.order == F.lit(X_MAJOR), cx * dims.ny + cy + 1).otherwise(cy * dims.nx + cx + 1)


def label(cid: Column) -> Column:
    """Display label of a cell, ``grid_<cell_id>``."""
    return F.concat(F.lit("grid_"), cid.cast("string"))


def degree(cx: Column, cy: Column, dims: GridDims) -> Column:
    """Number of in-grid neighbours of a cell, diagonals included (3, 5 or 8 on a grid of 2 x 2 or more)."""
    span_x = F.lit(1) + (cx > 0).cast("int") + (cx < dims.nx - 1).cast("int")
    span_y = F.lit(1) + (cy > 0).cast("int") + (cy < dims.ny - 1).cast("int")
    return (span_x * span_y - 1).cast("int")


def in_grid(cx: Column, cy: Column, dims: GridDims) -> Column:
    return (cx >= 0) & (cx < dims.nx) & (cy >= 0) & (cy < dims.ny)
