"""Physical-plan checks: pushdown, pruning, no Python per row, no point-to-cell join, top-k."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import grid_queries as g
from tessera.plans import line_queries as ln
from tessera.plans import transaction_queries as t

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


ALL_QUERIES = [
    g.point_cells, g.cell_counts, g.cell_density, g.cells_ranked, g.grid_hotspots, g.hotspot_report,
    g.hotspot_report_pairs, g.hotspot_neighbour_edges, g.hotspot_points, g.hotspots_per_spec, g.daily_hotspots,
    g.approx_heavy_cells, g.source_cell_spread_query, g.late_readings_by_source, t.amount_stats_t2, t.low_share_customers_t6,
    t.customer_profile, t.purchase_corrections, ln.line_tokens, ln.token_counts, ln.lines_head,
]


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, base, query):
    text = plan(query(spark, base))
    assert not any(node in text for node in PYTHON_NODES)


def test_amount_filter_reaches_the_scan(spark, base):
    text = plan(t.purchases_t1(spark, base))
    assert "PushedFilters: [IsNotNull(transaction_amount), GreaterThanOrEqual(transaction_amount,200.00)]" in text


def test_grid_scan_reads_only_coordinates(spark, base):
    text = plan(g.cell_density(spark, base))
    assert "ReadSchema: struct<x:float,y:float>" in text


def test_density_has_no_join(spark, base):
    text = plan(g.cell_density(spark, base))
    assert "Join" not in text


def test_top_k_is_take_ordered(spark, base):
    assert "TakeOrderedAndProject" in plan(g.grid_hotspots(spark, base))
    assert "TakeOrderedAndProject" in plan(ln.lines_head(spark, base))


def test_low_share_scans_once_without_join(spark, base):
    text = plan(t.low_share_customers_t6(spark, base))
    assert text.count("FileScan parquet") == 1 or text.count("Scan parquet") == 1
    assert "Join" not in text


def test_hotspot_points_broadcasts_only_the_top_cells(spark, base):
    df = g.hotspot_points(spark, base)
    text = plan(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_ranking_does_not_sort_in_one_partition(spark, base):
    ranks = g.cells_ranked(spark, base).groupBy(F.spark_partition_id().alias("part"))
    parts = ranks.agg(F.min("rank").alias("low"), F.max("rank").alias("high"), F.count("rank").alias("rows")).collect()
    assert len(parts) > 1
    assert all(p.high - p.low + 1 == p.rows for p in parts)


def test_report_scans_the_points_once(spark, base):
    df = g.hotspot_report(spark, base)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert "ReusedExchange" in final


def test_per_spec_ranking_limits_groups_before_the_shuffle(spark, base):
    assert "WindowGroupLimit" in plan(g.hotspots_per_spec(spark, base))


def test_points_are_counted_before_grids_are_paired(spark, base):
    text = plan(g.cell_density_per_spec(spark, base))
    assert text.rindex("partial_count(1)") > text.rindex("Generate explode")
