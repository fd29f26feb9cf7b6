"""Properties that hold for any input, checked on the small scale tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec, accepted
from tessera.operators import density as dens
from tessera.operators import grid as grid_ops
from tessera.operators.ranking import global_rank
from tessera.plans import grid_queries as g


@pytest.fixture(scope="module")
def points(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/points.parquet")


def test_half_open_counts_sum_to_accepted_points(spark, data_root, points):
    counts = g.cell_counts(spark, f"{data_root}/sf0.001")
    n_accepted = points.filter(accepted(F.col("x"), F.col("y"), g.COARSE.dims())).count()
    assert counts.agg(F.sum("point_count")).first()[0] == n_accepted


@pytest.mark.parametrize("spec", [GridSpec(10000, 10000, 500), GridSpec(12000, 8000, 400, "y_major"), GridSpec(30, 10, 10)])
def test_adjacency_is_symmetric(spark, spec):
    cells = grid_ops.cells(spark, spec).select("cell_id", "cx", "cy")
    edges = grid_ops.adjacency(cells, spec.dims()).select("cell_id", "neighbour_id")
    reverse = edges.select(F.col("neighbour_id").alias("cell_id"), F.col("cell_id").alias("neighbour_id"))
    assert edges.exceptAll(reverse).count() == 0
    assert edges.filter(F.col("cell_id") == F.col("neighbour_id")).count() == 0


def test_numberings_agree_on_cells(points):
    def scored(spec):
        placed = grid_ops.assign_cells(points.select("x", "y"), spec, on_invalid="drop")
        return {(r.cx, r.cy): (r.point_count, r.rdi) for r in dens.relative_density(grid_ops.cell_counts(placed), spec).collect()}

    assert scored(GridSpec(10000, 10000, 500, "x_major")) == scored(GridSpec(10000, 10000, 500, "y_major"))


def test_repartitioning_changes_nothing(points):
    def report(df):
        placed = grid_ops.assign_cells(df.select("x", "y"), g.COARSE, on_invalid="drop")
        scored = dens.relative_density(grid_ops.cell_counts(placed), g.COARSE)
        return sorted(tuple(r) for r in dens.hotspots(scored, 50).collect())

    assert report(points) == report(points.repartition(13)) == report(points.coalesce(1))


def test_uniform_grid_has_rdi_one(spark):
    spec = GridSpec(50, 50, 10)
    rows = [(float(10 * cx + 5), float(10 * cy + 5)) for cx in range(5) for cy in range(5) for _ in range(4)]
    placed = grid_ops.assign_cells(spark.createDataFrame(rows, "x float, y float"), spec, on_invalid="drop")
    rdis = {r.rdi for r in dens.relative_density(grid_ops.cell_counts(placed), spec).collect()}
    assert rdis == {1.0}


@pytest.mark.parametrize("n,parts", [(0, 4), (1, 4), (57, 3), (1000, 8)])
def test_global_rank_matches_a_sort(spark, n, parts):
    rng = random.Random(n)
    rows = [(i, rng.choice([None, rng.random()])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ranked = {r.id: r.rank for r in global_rank(df, order, partitions=parts).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert ranked == {r[0]: i + 1 for i, r in enumerate(want)}


def test_cells_ranked_has_ranks_one_to_n(spark, data_root):
    ranked = g.cells_ranked(spark, f"{data_root}/sf0.001").collect()
    assert sorted(r.rank for r in ranked) == list(range(1, len(ranked) + 1))
    top = g.grid_hotspots(spark, f"{data_root}/sf0.001").collect()
    by_rank = {r.rank: r.cell_id for r in ranked}
    assert all(by_rank[r.rank] == r.cell_id for r in top)


def test_days_do_not_depend_on_the_session_time_zone(spark, data_root):
    base = f"{data_root}/sf0.001"
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(
                (
                    sorted(tuple(r) for r in g.daily_hotspots(spark, base).collect()),
                    sorted(tuple(r) for r in g.late_readings_by_day(spark, base).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
