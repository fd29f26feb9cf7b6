"""Hand-computed grid cases: binning borders, neighbour means, RDIs and report text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec
from tessera.functions.text import float32_text, four_places
from tessera.operators import density as dens
from tessera.operators import grid as grid_ops

# Point counts of the full 3 x 3 test grid, by (cx, cy).
FULL_COUNTS = {(0, 0): 1, (1, 0): 2, (2, 0): 3, (0, 1): 4, (1, 1): 20, (2, 1): 6, (0, 2): 7, (1, 2): 8, (2, 2): 9}

# cell (cx, cy): (x_major id, y_major id, degree, neighbour_mean, rdi to four places)
FULL_EXPECTED = {
    (1, 1): (5, 5, 8, 5, "4.0000"),
    (1, 2): (6, 8, 5, 9, "0.8889"),
    (2, 2): (9, 9, 3, 11, "0.8182"),
    (2, 1): (8, 6, 5, 8, "0.7500"),
    (0, 2): (3, 7, 3, 10, "0.7000"),
    (0, 1): (2, 4, 5, 7, "0.5714"),
    (1, 0): (4, 2, 5, 6, "0.3333"),
    (2, 0): (7, 3, 3, 9, "0.3333"),
    (0, 0): (1, 1, 3, 8, "0.1250"),
}

SMALL = GridSpec(30, 30, 10, "x_major")
SMALL_Y = GridSpec(30, 30, 10, "y_major")


def _points(spark, counts):
    rows = [(float(10 * cx + 5), float(10 * cy + 5)) for (cx, cy), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "x float, y float")


def _density(spark, counts, spec, empty="zero"):
    placed = grid_ops.assign_cells(_points(spark, counts), spec, on_invalid="drop")
    return dens.relative_density(grid_ops.cell_counts(placed), spec, empty_neighbours=empty)


@pytest.mark.parametrize("spec,idx", [(SMALL, 0), (SMALL_Y, 1)])
def test_full_grid_density(spark, spec, idx):
    rows = _density(spark, FULL_COUNTS, spec).withColumn("r4", four_places(F.col("rdi"))).collect()
    got = {(r.cx, r.cy): (r.cell_id, r.degree, r.neighbour_mean, r.r4) for r in rows}
    want = {k: (v[idx], v[2], v[3], v[4]) for k, v in FULL_EXPECTED.items()}
    assert got == want


def test_full_grid_rank_order_breaks_ties_by_cell_id(spark):
    top = dens.hotspots(_density(spark, FULL_COUNTS, SMALL), 9).orderBy("rank").collect()
    assert [r.cell_id for r in top] == [5, 6, 9, 8, 3, 2, 4, 7, 1]
    assert [r.rank for r in top] == list(range(1, 10))


def test_report_uses_rdi_of_cells_outside_the_top(spark):
    scored = _density(spark, FULL_COUNTS, SMALL)
    top = dens.hotspots(scored, 2).select("cell_id", "cx", "cy", "rdi", "rank")
    report = {r.label: r for r in dens.render_slash_report(dens.neighbour_edges(top, scored, SMALL)).collect()}
    assert report["grid_5"].neighbours == "grid_1/grid_2/grid_3/grid_4/grid_6/grid_7/grid_8/grid_9"
    assert report["grid_5"].neighbours_rdi == "0.1250/0.5714/0.7000/0.3333/0.8889/0.3333/0.7500/0.8182"
    assert report["grid_6"].neighbours == "grid_2/grid_3/grid_5/grid_8/grid_9"
    assert report["grid_6"].neighbours_rdi == "0.5714/0.7000/4.0000/0.7500/0.8182"


@pytest.mark.parametrize("spec,order", [(SMALL, [1, 2, 5, 7, 8]), (SMALL_Y, [1, 4, 5, 3, 6])])
def test_neighbour_order_is_by_position_not_id(spark, spec, order):
    cell = spark.createDataFrame([(1, 0)], "cx long, cy long")
    rows = grid_ops.adjacency(cell, spec.dims()).orderBy("pos").collect()
    assert [r.neighbour_id for r in rows] == order


@pytest.mark.parametrize(
    "counts,expected",
    [
        ({(0, 0): 9, (1, 0): 6}, {"grid_4": (6.0, "4.5000/0.0000/0.0000/0.0000/0.0000"), "grid_1": (4.5, "0.0000/6.0000/0.0000")}),
        ({(0, 0): 9, (1, 0): 1}, {"grid_4": (1.0, "null/0.0000/0.0000/0.0000/0.0000"), "grid_1": (None, "0.0000/1.0000/0.0000")}),
    ],
)
def test_sparse_grid_reports(spark, counts, expected):
    scored = _density(spark, counts, SMALL)
    top = dens.hotspots(scored, 50).select("cell_id", "cx", "cy", "rdi", "rank")
    report = {r.label: (r.rdi, r.neighbours_rdi) for r in dens.render_slash_report(dens.neighbour_edges(top, scored, SMALL)).collect()}
    assert report == expected


def test_null_rdi_sorts_last(spark):
    top = dens.hotspots(_density(spark, {(0, 0): 9, (1, 0): 1}, SMALL), 50).orderBy("rank").collect()
    assert [r.cell_id for r in top] == [4, 1]


def test_strict_mode_fails_on_an_empty_neighbour(spark):
    scored = _density(spark, {(0, 0): 9, (1, 0): 6}, SMALL, empty="error")
    with pytest.raises(Exception, match="empty neighbour"):
        dens.hotspots(scored, 50).collect()


def test_strict_mode_passes_on_a_full_grid(spark):
    scored = _density(spark, FULL_COUNTS, SMALL, empty="error")
    assert dens.hotspots(scored, 50).count() == 9


@pytest.mark.parametrize(
    "v,cell",
    [(-500, None), (-499, 0), (-0.9, 0), (0, 0), (499.9, 0), (500, 1), (9999, 19), (10000, 19), (10499, 19), (10500, None)],
)
def test_half_open_binning_borders(spark, v, cell):
    spec = GridSpec(10000, 10000, 500)
    df = spark.createDataFrame([(float(v), 5.0)], "x float, y float")
    rows = grid_ops.assign_cells(df, spec, on_invalid="drop").collect()
    assert (rows[0].cx if rows else None) == cell


def test_float32_border_value_changes_cell(spark):
    spec = GridSpec(10000, 10000, 500)
    df = spark.createDataFrame([(499.99999, 5.0)], "x double, y double").select(
        F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y")
    )
    assert grid_ops.assign_cells(df, spec, on_invalid="drop").first().cx == 1


@pytest.mark.parametrize(
    "point,cells",
    [((5, 5), [1]), ((10, 5), [1, 4]), ((10, 10), [1, 2, 4, 5]), ((0, 0), [1]), ((30, 30), [9]), ((31, 5), []), ((-1, 5), [])],
)
def test_closed_cells(spark, point, cells):
    df = spark.createDataFrame([(float(point[0]), float(point[1]))], "x float, y float")
    got = sorted(r.cell_id for r in grid_ops.assign_closed_cells(df, SMALL).collect())
    assert got == cells


def test_closed_cells_equal_a_containment_join(spark):
    # Made-up points on and around cell borders.
    pts = [(float(x), float(y)) for x in range(-5, 36, 5) for y in range(-5, 36, 5)]
    df = spark.createDataFrame(pts, "x float, y float")
    got = sorted((r.x, r.y, r.cell_id) for r in grid_ops.assign_closed_cells(df, SMALL).collect())
    want = sorted(
        (x, y, cx * 3 + cy + 1)
        for x, y in pts
        for cx in range(3)
        for cy in range(3)
        if cx * 10 <= int(x) <= cx * 10 + 10 and cy * 10 <= int(y) <= cy * 10 + 10
    )
    assert got == want


def test_invalid_points_modes(spark):
    # Made-up coordinates covering each rejection reason.
    df = spark.createDataFrame(
        [(1.0, 1.0), (None, 1.0), (float("nan"), 1.0), (-600.0, 1.0), (1.0, 3.4e38)], "x float, y float"
    )
    spec = GridSpec(10000, 10000, 500)
    reasons = sorted(r.reason for r in grid_ops.invalid_points(df, spec).collect())
    assert reasons == ["nan", "null", "out_of_range", "out_of_range"]
    assert grid_ops.assign_cells(df, spec, on_invalid="drop").count() == 1
    with pytest.raises(Exception, match="outside the grid domain"):
        grid_ops.assign_cells(df, spec, on_invalid="error").collect()


def test_one_by_one_grid_has_null_rdi(spark):
    spec = GridSpec(10, 10, 10)
    scored = _density(spark, {(0, 0): 3}, spec).collect()
    assert [(r.degree, r.neighbour_mean, r.rdi) for r in scored] == [(0, None, None)]


def test_non_square_grid_numbering(spark):
    spec = GridSpec(40, 20, 10, "x_major")
    ids = {(r.cx, r.cy): r.cell_id for r in grid_ops.cells(spark, spec).collect()}
    assert len(ids) == 8
    assert ids[(3, 1)] == 3 * 2 + 1 + 1
    spec_y = GridSpec(40, 20, 10, "y_major")
    ids_y = {(r.cx, r.cy): r.cell_id for r in grid_ops.cells(spark, spec_y).collect()}
    assert ids_y[(3, 1)] == 1 * 4 + 3 + 1


def test_edge_counts_of_the_two_grids(spark):
    for spec, edges in [(GridSpec(10000, 10000, 500), 2964), (GridSpec(10000, 10000, 20, "y_major"), 1994004)]:
        cells = grid_ops.cells(spark, spec).select("cx", "cy")
        assert grid_ops.adjacency(cells, spec.dims()).count() == edges


@pytest.mark.parametrize(
    "value,text",
    [(0.5, "0.5"), (1.0, "1.0"), (8 / 9, "0.8888889"), (4.0, "4.0"), (44 / 355, "0.123943664"), (0.00099, "0.00099")],
)
def test_float32_text(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(float32_text(F.col("v"))).first()[0] == text


def test_four_places_rounds_half_up(spark):
    assert spark.createDataFrame([(57 / 800,)], "v double").select(four_places(F.col("v"))).first()[0] == "0.0713"
