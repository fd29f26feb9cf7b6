"""Relative density of grid cells and the hotspot reports built on it.

The relative density index (RDI) of an occupied cell is its point count divided
by the mean count of its in-grid neighbours, empty neighbours counting 0.  The
mean is floored (integer division by the number of neighbours), and a mean of 0
gives a null RDI.

The neighbour sums need no join: each occupied cell's count is spread onto its
3 x 3 block and summed per target cell.  That is one extra shuffle over at most
nine rows per occupied cell, independent of the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import BLOCK_OFFSETS, GridDims, GridSpec, cell_id, degree, in_grid, label
from tessera.functions.text import float32_text, four_places
from tessera.operators.grid import adjacency
from tessera.operators.ranking import global_rank, top_k, top_k_per_group

EMPTY_NEIGHBOURS = ("zero", "error")

# Cell tables with at most this many cells are broadcast when neighbours are
# looked up; the bound comes from the grid configuration, not from the data.
BROADCAST_CELL_LIMIT = 1_000_000


def _dims(spec: GridSpec | GridDims) -> GridDims:
    return spec.dims() if isinstance(spec, GridSpec) else spec


def rdi_order() -> list[Column]:
    """Ranking order: RDI descending with nulls last, ties by the smaller cell id."""
    return [F.col("rdi").desc_nulls_last(), F.col("cell_id").asc()]


def relative_density(
    counts: DataFrame,
    spec: GridSpec | GridDims,
    keys: tuple[str, ...] = (),
    empty_neighbours: str = "zero",
) -> DataFrame:
    """Score occupied cells: ``keys + cell_id, cx, cy, point_count, degree, neighbour_mean, rdi``.

    ``counts`` holds ``keys + cx, cy, point_count`` for occupied cells only (see
    :func:`tessera.operators.grid.cell_counts`).  ``keys`` scores independent
    grids side by side, such as one per day or one per configuration; columns
    that ``spec`` refers to must be among them.

    ``empty_neighbours="error"`` fails the query when any occupied cell has an
    empty neighbour, the strict form of the lookup.  The check is part of the
    ``rdi`` value, so every plan that orders or reads RDIs evaluates it.
    """
    if empty_neighbours not in EMPTY_NEIGHBOURS:
        raise ValueError(f"empty_neighbours must be one of {EMPTY_NEIGHBOURS}")
    dims = _dims(spec)
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in BLOCK_OFFSETS])
    spread = counts.select(*keys, "cx", "cy", "point_count", F.explode(block).alias("_o"))
    is_self = (F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)
    spread = spread.select(
        *keys,
        (F.col("cx") + F.col("_o.dx")).alias("tcx"),
        (F.col("cy") + F.col("_o.dy")).alias("tcy"),
        F.when(is_self, F.col("point_count")).otherwise(F.lit(0)).alias("own"),
        F.when(is_self, F.lit(0)).otherwise(F.col("point_count")).alias("nb"),
        F.when(is_self, F.lit(0)).otherwise(F.lit(1)).alias("nb_occupied"),
    ).filter(in_grid(F.col("tcx"), F.col("tcy"), dims))
    summed = (
        spread.groupBy(*keys, "tcx", "tcy")
        .agg(
            F.sum("own").cast("long").alias("point_count"),
            F.sum("nb").cast("long").alias("neighbour_sum"),
            F.sum("nb_occupied").cast("int").alias("occupied_neighbours"),
        )
        .filter(F.col("point_count") > 0)
        .withColumnRenamed("tcx", "cx")
        .withColumnRenamed("tcy", "cy")
    )
    deg = degree(F.col("cx"), F.col("cy"), dims)
    cid = cell_id(F.col("cx"), F.col("cy"), dims)
    scored = summed.select(
        *keys,
        cid.alias("cell_id"),
        "cx",
        "cy",
        "point_count",
        deg.alias("degree"),
        "neighbour_sum",
        "occupied_neighbours",
    ).withColumn(
        "neighbour_mean",
        F.call_function("div", F.col("neighbour_sum"), F.nullif(F.col("degree").cast("long"), F.lit(0))),
    )
    rdi = F.try_divide(F.col("point_count").cast("double"), F.nullif(F.col("neighbour_mean"), F.lit(0)).cast("double"))
    if empty_neighbours == "error":
        message = F.concat(
            F.lit("cell "),
            label(F.col("cell_id")),
            F.lit(" has an empty neighbour"),
        )
        rdi = F.when(F.col("occupied_neighbours") < F.col("degree"), F.raise_error(message).cast("double")).otherwise(
            rdi
        )
    return scored.withColumn("rdi", rdi).drop("neighbour_sum", "occupied_neighbours")


def rank_cells(density: DataFrame) -> DataFrame:
    """All scored cells with ``rank`` 1..n by RDI (see :func:`rdi_order`)."""
    return global_rank(density, rdi_order(), "rank")


def hotspots(density: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best cells by RDI with ``rank`` 1..k, or all of them if fewer."""
    return top_k(density, rdi_order(), k, "rank")


def hotspots_per_group(density: DataFrame, keys: list[str], k: Column | int) -> DataFrame:
    """The best ``k`` cells of each group (a day, a configuration) with ``rank`` within it."""
    return top_k_per_group(density, keys, rdi_order(), k, "rank")


def neighbour_edges(
    top: DataFrame,
    density: DataFrame,
    spec: GridSpec | GridDims,
    keys: tuple[str, ...] = (),
    max_cells: int | None = None,
) -> DataFrame:
    """One row per (top cell, in-grid neighbour) with the neighbour's count and RDI.

    Adds ``pos, neighbour_id, neighbour_count, neighbour_rdi, neighbour_occupied``
    to the columns of ``top``.  Neighbour values come from all scored cells, not
    only the top ones.  An empty neighbour has count 0 and RDI 0.0; an occupied
    neighbour with a null RDI keeps the null.  ``keys`` separates independent
    grids scored side by side.

    The scored cells are broadcast when the grid bounds their number below
    :data:`BROADCAST_CELL_LIMIT`: ``spec.n_cells`` for a single grid, or
    ``max_cells``, the sum over the grids, when ``keys`` tells several apart.
    Otherwise Spark chooses the join.
    """
    dims = _dims(spec)
    bound = spec.n_cells if isinstance(spec, GridSpec) and not keys else max_cells
    edges = adjacency(top, dims).drop("ncx", "ncy")
    lookup = density.select(
        *keys,
        F.col("cell_id").alias("neighbour_id"),
        F.col("point_count").alias("_n_count"),
        F.col("rdi").alias("_n_rdi"),
    )
    if bound is not None and bound <= BROADCAST_CELL_LIMIT:
        lookup = F.broadcast(lookup)
    joined = edges.join(lookup, [*keys, "neighbour_id"], "left")
    occupied = F.col("_n_count").isNotNull()
    return (
        joined.withColumn("neighbour_occupied", occupied)
        .withColumn("neighbour_count", F.coalesce(F.col("_n_count"), F.lit(0).cast("long")))
        .withColumn("neighbour_rdi", F.when(occupied, F.col("_n_rdi")).otherwise(F.lit(0.0)))
        .drop("_n_count", "_n_rdi")
    )


def render_slash_report(edges: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """``label, rdi, neighbours, neighbours_rdi`` per top cell (after the ``group`` columns).

    Neighbour labels and their RDIs are ``/``-joined in neighbour position order,
    RDIs with four decimals rounded half up; an empty neighbour prints
    ``0.0000`` and a null RDI ``null``, so the two lists stay aligned.
    """
    keys = [*group, "cell_id", "rdi", "rank"]
    rdi_txt = F.when(~F.col("neighbour_occupied"), F.lit("0.0000")).otherwise(
        F.coalesce(four_places(F.col("neighbour_rdi")), F.lit("null"))
    )
    parts = F.sort_array(
        F.collect_list(F.struct(F.col("pos"), label(F.col("neighbour_id")).alias("n"), rdi_txt.alias("r")))
    )
    return edges.groupBy(*keys).agg(
        F.array_join(F.transform(parts, lambda p: p["n"]), "/").alias("neighbours"),
        F.array_join(F.transform(parts, lambda p: p["r"]), "/").alias("neighbours_rdi"),
    ).select(*group, label(F.col("cell_id")).alias("label"), "rdi", "neighbours", "neighbours_rdi", "rank")


def render_pairs_report(edges: DataFrame) -> DataFrame:
    """``label, rdi, text`` per top cell, ``text`` like ``List({grid_2:0.5}, {grid_3:1.0})``.

    Each neighbour's RDI is written as a 32-bit float in its shortest round-trip
    form; ``0.0`` for an empty neighbour and ``null`` for a null RDI.
    """
    keys = ["cell_id", "rdi", "rank"]
    r = F.when(~F.col("neighbour_occupied"), F.lit("0.0")).otherwise(
        F.coalesce(float32_text(F.col("neighbour_rdi")), F.lit("null"))
    )
    item = F.concat(F.lit("{"), label(F.col("neighbour_id")), F.lit(":"), r, F.lit("}"))
    parts = F.sort_array(F.collect_list(F.struct(F.col("pos"), item.alias("t"))))
    return edges.groupBy(*keys).agg(
        F.concat(F.lit("List("), F.array_join(F.transform(parts, lambda p: p["t"]), ", "), F.lit(")")).alias("text")
    ).select(label(F.col("cell_id")).alias("label"), "rdi", "text", "rank")
