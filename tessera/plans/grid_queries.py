"""Grid-density queries over a folder of input tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  The grids are fixed configurations:

* the coarse grid, 10000 x 10000 with 500-unit cells (20 x 20), numbered x-major;
* the fine grid, 10000 x 10000 with 20-unit cells (500 x 500), numbered y-major;
* every row of the ``grid_specs`` table, for the queries that say so.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import X_MAJOR, Y_MAJOR, GridDims, GridSpec, accepted, cell_index, int_div, truncate
from tessera.functions.timefmt import utc_day
from tessera.operators import density as dens
from tessera.operators import grid as grid_ops
from tessera.operators.clustering import cluster_summary
from tessera.operators.clusters import density_clusters as dense_clusters
from tessera.operators.encounters import encounters
from tessera.operators.quadtree import adaptive_squares
from tessera.operators.readings import late_readings, longest_gaps, source_cell_spread
from tessera.operators.regions import connected_regions
from tessera.operators.sketches import heavy_hitters
from tessera.operators.smoothing import smooth_counts
from tessera.operators.spacetime import space_time_hotspots as hot_cells_and_days
from tessera.operators.tracks import cell_flows as flows
from tessera.sources.generated import random_points_like
from tessera.sources.grid_specs import indexed_dims, indexed_value, load_specs
from tessera.sources.tables import read_table

COARSE = GridSpec(10000, 10000, 500, X_MAJOR)
COARSE_Y_MAJOR = GridSpec(10000, 10000, 500, Y_MAJOR)
FINE = GridSpec(10000, 10000, 20, Y_MAJOR)
TOP_K = 50

# Closed box of the box selection, inclusive on all four sides.
BOX = (6000, 2500, 6500, 3000)

# A cell is hot when its RDI is at least this.
HOT_RDI = 1.5

# Heavy fine-grid cells: report shares of about 0.2% of the accepted points.
HEAVY_SHARE = 0.002

RANKED_COLUMNS = ["cell_id", "point_count", "neighbour_mean", "rdi", "rank"]


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "points")


def _density(points: DataFrame, spec: GridSpec, empty_neighbours: str = "zero") -> DataFrame:
    assigned = grid_ops.assign_cells(points.select("x", "y"), spec, on_invalid="drop")
    return dens.relative_density(grid_ops.cell_counts(assigned), spec, empty_neighbours=empty_neighbours)


# ---- cell tables -----------------------------------------------------------


def grid_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of every configuration in ``grid_specs``, with bounds and label."""
    specs = load_specs(read_table(spark, base, "grid_specs"))
    parts = [grid_ops.cells(spark, s.grid).select(F.lit(s.spec_id).alias("spec_id"), "*") for s in specs]
    return _union(parts)


def grid_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Each cell's in-grid neighbours with their position, for every configuration."""
    specs = load_specs(read_table(spark, base, "grid_specs"))
    parts = []
    for s in specs:
        cells = grid_ops.cells(spark, s.grid).select("cell_id", "cx", "cy")
        parts.append(
            grid_ops.adjacency(cells, s.grid.dims()).select(
                F.lit(s.spec_id).alias("spec_id"), "cell_id", F.col("pos").cast("int"), "neighbour_id"
            )
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- assignment and counts -------------------------------------------------


def point_cells(spark: SparkSession, base: str) -> DataFrame:
    """The half-open coarse cell of every accepted point."""
    pts = _points(spark, base).select("point_id", "x", "y")
    return grid_ops.assign_cells(pts, COARSE, on_invalid="drop").select("point_id", "cx", "cy", "cell_id")


def invalid_points(spark: SparkSession, base: str) -> DataFrame:
    """Points the coarse grid cannot place, with the reason."""
    pts = _points(spark, base).select("point_id", "source_id", "x", "y")
    return grid_ops.invalid_points(pts, COARSE).select("point_id", "source_id", "x", "y", "reason")


def points_in_box(spark: SparkSession, base: str) -> DataFrame:
    """Points whose truncated coordinates lie in the closed box."""
    pts = _points(spark, base).select("point_id", "x", "y")
    return grid_ops.within_box(pts, *BOX).select("point_id", "xi", "yi")


def point_cells_closed(spark: SparkSession, base: str) -> DataFrame:
    """Every closed coarse cell containing each point; border points match two or four."""
    pts = _points(spark, base).select("point_id", "x", "y")
    return grid_ops.assign_closed_cells(pts, COARSE).select("point_id", "cell_id")


def cell_counts(spark: SparkSession, base: str) -> DataFrame:
    """Points per occupied coarse cell."""
    assigned = grid_ops.assign_cells(_points(spark, base).select("x", "y"), COARSE, on_invalid="drop")
    return grid_ops.cell_counts(assigned).select("cell_id", "cx", "cy", "point_count")


def cell_counts_closed(spark: SparkSession, base: str) -> DataFrame:
    """Points per coarse cell when border points count in every cell they touch."""
    matched = grid_ops.assign_closed_cells(_points(spark, base).select("x", "y"), COARSE)
    return matched.groupBy("cell_id").agg(F.count(F.lit(1)).alias("point_count"))


# ---- density and rankings --------------------------------------------------


def cell_density(spark: SparkSession, base: str) -> DataFrame:
    """RDI of every occupied coarse cell."""
    return _density(_points(spark, base), COARSE).select(
        "cell_id", "cx", "cy", "point_count", "degree", "neighbour_mean", "rdi"
    )


def cell_density_closed(spark: SparkSession, base: str) -> DataFrame:
    """RDI of every coarse cell from closed-cell counts, border points weighing in every cell they touch."""
    matched = grid_ops.assign_closed_cells(_points(spark, base).select("x", "y"), COARSE)
    counts = matched.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("point_count"))
    return dens.relative_density(counts, COARSE).select(
        "cell_id", "cx", "cy", "point_count", "degree", "neighbour_mean", "rdi"
    )


def cells_ranked(spark: SparkSession, base: str) -> DataFrame:
    """All occupied coarse cells ranked by RDI."""
    return dens.rank_cells(_density(_points(spark, base), COARSE)).select(*RANKED_COLUMNS)


def grid_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The 50 coarse cells with the highest RDI."""
    return dens.hotspots(_density(_points(spark, base), COARSE), TOP_K).select(*RANKED_COLUMNS)


def grid_hotspots_fine(spark: SparkSession, base: str) -> DataFrame:
    """The 50 fine cells with the highest RDI, y-major numbering."""
    return dens.hotspots(_density(_points(spark, base), FINE), TOP_K).select(*RANKED_COLUMNS)


def _edges(points: DataFrame, spec: GridSpec, empty_neighbours: str = "zero") -> DataFrame:
    scored = _density(points, spec, empty_neighbours)
    top = dens.hotspots(scored, TOP_K).select("cell_id", "cx", "cy", "rdi", "rank")
    return dens.neighbour_edges(top, scored, spec)


def hotspot_report(spark: SparkSession, base: str) -> DataFrame:
    """Top 50 coarse cells with aligned ``/``-joined neighbour labels and four-place RDIs."""
    report = dens.render_slash_report(_edges(_points(spark, base), COARSE))
    return report.select("label", "rdi", "neighbours", "neighbours_rdi")


def hotspot_report_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Top 50 coarse cells, y-major, with ``List({label:rdi}, ...)`` neighbour text."""
    report = dens.render_pairs_report(_edges(_points(spark, base), COARSE_Y_MAJOR))
    return report.select("label", "rdi", "text")


def hotspot_report_strict(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`hotspot_report_pairs`, failing if any occupied cell has an empty neighbour."""
    report = dens.render_pairs_report(_edges(_points(spark, base), COARSE_Y_MAJOR, "error"))
    return report.select("label", "rdi", "text")


def hotspot_neighbour_edges(spark: SparkSession, base: str) -> DataFrame:
    """The coarse hotspot report as one row per (top cell, neighbour)."""
    edges = _edges(_points(spark, base), COARSE)
    return edges.select("cell_id", "rank", F.col("pos").cast("int"), "neighbour_id", "neighbour_count", "neighbour_rdi")


def hotspot_points(spark: SparkSession, base: str) -> DataFrame:
    """The accepted points lying in the top 50 coarse cells, with the cell's rank.

    The top cells are at most 50 rows, so they are broadcast and the points are
    streamed past them with no shuffle.
    """
    pts = _points(spark, base)
    top = dens.hotspots(_density(pts, COARSE), TOP_K).select("cell_id", "rank")
    assigned = grid_ops.assign_cells(pts.select("point_id", "source_id", "recorded_at", "x", "y"), COARSE, on_invalid="drop")
    return assigned.join(F.broadcast(top), "cell_id").select("point_id", "source_id", "recorded_at", "cell_id", "rank")


def _density_per_spec(spark: SparkSession, base: str) -> tuple[DataFrame, list, GridDims]:
    """All grids of ``grid_specs`` scored side by side from one count of the points.

    Points are counted once in squares that divide the cells of every grid: the
    side is the greatest common divisor of the cell sizes, so all points of a
    square fall into the same cell of each grid.  Only these counts are paired with
    the configurations.  Rows carry the configuration's index, ``spec_idx``, from
    which the grid's parameters are looked up as literals.
    """
    specs = load_specs(read_table(spark, base, "grid_specs"))
    if not specs:
        raise ValueError("grid_specs holds no configuration")
    idx = F.col("spec_idx")
    dims = indexed_dims(specs, idx)
    side = F.lit(gcd(*[s.grid.cell_size for s in specs])).cast("long")
    squares = (
        _points(spark, base)
        .select(*[(int_div(truncate(F.col(v)), side) * side).cast("double").alias(v) for v in ("x", "y")])
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("points"))
    )
    paired = squares.select("*", F.explode(F.array(*[F.lit(i) for i in range(len(specs))])).alias("spec_idx"))
    assigned = paired.filter(accepted(F.col("x"), F.col("y"), dims)).select(
        "spec_idx",
        cell_index(F.col("x"), dims.nx, dims.cell_size).alias("cx"),
        cell_index(F.col("y"), dims.ny, dims.cell_size).alias("cy"),
        "points",
    )
    counts = assigned.groupBy("spec_idx", "cx", "cy").agg(F.sum("points").alias("point_count"))
    scored = dens.relative_density(counts, dims, keys=("spec_idx",))
    scored = scored.withColumn("spec_id", indexed_value(specs, idx, "spec_id")).withColumn(
        "top_k", indexed_value(specs, idx, "top_k")
    )
    return scored, specs, dims


def hotspots_per_spec(spark: SparkSession, base: str) -> DataFrame:
    """The top `top_k` cells of every configuration in `grid_specs`.

    Ranking uses the largest `top_k` as a literal limit, so Spark keeps at most
    that many rows per configuration in each task before the shuffle; each
    configuration's own `top_k` is applied after.
    """
    scored, specs, _ = _density_per_spec(spark, base)
    top = dens.hotspots_per_group(scored, ["spec_idx"], max(s.top_k for s in specs))
    return top.filter(F.col("rank") <= F.col("top_k")).select(
        "spec_id", "rank", "cell_id", "point_count", "neighbour_mean", "rdi"
    )


def hotspot_report_per_spec(spark: SparkSession, base: str) -> DataFrame:
    """The neighbour report of the top `top_k` cells of every configuration in `grid_specs`.

    All grids come from one pass over the points; neighbour RDIs are looked up
    among all scored cells of the same configuration.
    """
    scored, specs, dims = _density_per_spec(spark, base)
    top = dens.hotspots_per_group(scored, ["spec_idx"], max(s.top_k for s in specs)).filter(
        F.col("rank") <= F.col("top_k")
    )
    top = top.select("spec_idx", "spec_id", "cell_id", "cx", "cy", "rdi", "rank")
    edges = dens.neighbour_edges(
        top, scored, dims, keys=("spec_idx",), max_cells=sum(s.grid.n_cells for s in specs)
    )
    report = dens.render_slash_report(edges, group=("spec_id",))
    return report.select("spec_id", "rank", "label", "rdi", "neighbours", "neighbours_rdi")


def cell_density_per_spec(spark: SparkSession, base: str) -> DataFrame:
    """RDI of every occupied cell of every configuration in `grid_specs`."""
    return _density_per_spec(spark, base)[0].select(
        "spec_id", "cell_id", "cx", "cy", "point_count", "degree", "neighbour_mean", "rdi"
    )


def daily_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of recording, the ten coarse cells with the highest RDI that day."""
    pts = _points(spark, base).select("x", "y", utc_day(F.col("recorded_at")).alias("day"))
    assigned = grid_ops.assign_cells(pts, COARSE, on_invalid="drop")
    counts = grid_ops.cell_counts(assigned, keys=("day",))
    scored = dens.relative_density(counts, COARSE, keys=("day",))
    top = dens.hotspots_per_group(scored, ["day"], 10)
    return top.select("day", "rank", "cell_id", "point_count", "neighbour_mean", "rdi")


def hotspot_persistence(spark: SparkSession, base: str) -> DataFrame:
    """Per coarse cell: on how many UTC days it is among that day's ten highest RDIs, and its best rank."""
    daily = daily_hotspots(spark, base)
    return daily.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("rank").alias("best_rank"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def hotspot_regions(spark: SparkSession, base: str) -> DataFrame:
    """Connected regions of hot coarse cells (RDI at least 1.5), diagonals connecting."""
    hot = _density(_points(spark, base), COARSE).filter(F.col("rdi") >= HOT_RDI)
    return connected_regions(hot.select("cell_id", "cx", "cy"), COARSE)


def density_smoothing(spark: SparkSession, base: str) -> DataFrame:
    """Coarse cell counts after five steps of 3 x 3 neighbourhood averaging, all 400 cells."""
    assigned = grid_ops.assign_cells(_points(spark, base).select("x", "y"), COARSE, on_invalid="drop")
    smoothed = smooth_counts(spark, grid_ops.cell_counts(assigned), COARSE, steps=5)
    return smoothed.select("cell_id", "smoothed")


def approx_heavy_cells(spark: SparkSession, base: str) -> DataFrame:
    """Fine cells holding about 0.2% or more of the accepted points, from mergeable summaries."""
    assigned = grid_ops.assign_cells(_points(spark, base).select("x", "y"), FINE, on_invalid="drop")
    heavy = heavy_hitters(assigned.select("cell_id"), "cell_id", HEAVY_SHARE)
    return heavy.select(F.col("key").alias("cell_id"), "est_count")


def point_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """k-means (k = 8) over the accepted points' locations: centre, size and spread per cluster."""
    pts = _points(spark, base).select("x", "y").filter(accepted(F.col("x"), F.col("y"), COARSE.dims()))
    return cluster_summary(pts, k=8, seed=42)


# ---- device checks -----------------------------------------------------------


def source_cell_spread_query(spark: SparkSession, base: str) -> DataFrame:
    """Per device: rows sent, rows placed, distinct coarse cells and its busiest cell."""
    pts = _points(spark, base).select("source_id", "x", "y")
    return source_cell_spread(pts, COARSE).select("source_id", "n_rows", "n_accepted", "n_cells", "top_cell")


def late_readings_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Per device with late readings (over an hour): rows, late rows and the largest delay."""
    pts = _points(spark, base).select("source_id", "recorded_at", "received_at")
    return late_readings(pts, 3600).select("source_id", "n_rows", "n_late", "max_delay_seconds")


def source_hotspot_share(spark: SparkSession, base: str) -> DataFrame:
    """Per device with placed readings: how many, and the share lying in the top 50 coarse cells.

    The top cells (50 rows) are broadcast; the readings stream past them and are
    counted per device with map-side combining, so a dominant device costs no
    more than any other.
    """
    pts = _points(spark, base)
    top = dens.hotspots(_density(pts, COARSE), TOP_K).select("cell_id", F.lit(True).alias("in_top"))
    placed = grid_ops.assign_cells(pts.select("source_id", "x", "y"), COARSE, on_invalid="drop")
    joined = placed.join(F.broadcast(top), "cell_id", "left")
    counts = joined.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_accepted"),
        F.count_if(F.coalesce(F.col("in_top"), F.lit(False))).cast("long").alias("n_in_top"),
    )
    return counts.withColumn("share_in_top", F.col("n_in_top") / F.col("n_accepted"))


def device_track_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per device: readings sent and the longest gap between consecutive readings, by recording time."""
    pts = _points(spark, base).select("source_id", "recorded_at")
    return longest_gaps(pts).select("source_id", "n_rows", "max_gap_seconds")


def late_readings_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of recording: readings, those more than an hour late, and the largest delay."""
    pts = _points(spark, base).select("recorded_at", "received_at")
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("recorded_at"))
    return (
        pts.withColumn("day", utc_day(F.col("recorded_at")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > F.lit(3_600_000_000)).cast("long").alias("n_late"),
            F.call_function("div", F.max(delay), F.lit(1_000_000)).alias("max_delay_seconds"),
        )
    )


# ---- generated points --------------------------------------------------------


def random_points(spark: SparkSession, base: str) -> DataFrame:
    """One seeded uniform integer point per ``points`` row (seed 42)."""
    return random_points_like(_points(spark, base).select("point_id"), seed=42)


def random_point_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The coarse hotspot ranking over the seeded points instead of the readings."""
    pts = random_points_like(_points(spark, base).select("point_id"), seed=42)
    return dens.hotspots(_density(pts, COARSE), TOP_K).select(*RANKED_COLUMNS)


# ---- movement, density without a fixed grid, and time --------------------------


def device_encounters(spark: SparkSession, base: str) -> DataFrame:
    """Devices that were within 50 units on both axes and five minutes of each other, how often and when first."""
    return encounters(_points(spark, base))


def adaptive_grid(spark: SparkSession, base: str) -> DataFrame:
    """Squares over the extent, split until each holds at most a thousandth of the readings."""
    return adaptive_squares(_points(spark, base))


def space_time_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Coarse cells and days with significantly more readings around them than chance allows."""
    return hot_cells_and_days(_points(spark, base), COARSE)


def cell_flows(spark: SparkSession, base: str) -> DataFrame:
    """How often devices move from one coarse cell to another, and how many do."""
    return flows(_points(spark, base), COARSE)


def density_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Dense clusters of readings of any shape: core readings have a thousandth of all within 50 units."""
    return dense_clusters(_points(spark, base))
