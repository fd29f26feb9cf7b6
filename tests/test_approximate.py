"""Approximate and learned queries against exact, brute-force answers."""

from __future__ import annotations

import math
from collections import deque

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec
from tessera.operators import grid as grid_ops
from tessera.operators.regions import connected_regions
from tessera.operators.sketches import heavy_hitters
from tessera.plans import grid_queries as g
from tessera.plans import line_queries as ln
from tessera.plans import transaction_queries as t


def _duck(base, sql):
    con = duckdb.connect()
    for name in ["points", "purchases", "purchase_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_root, folder):
    base = data_root / folder
    est = t.approx_distinct_customers(spark, str(base)).first().distinct_customers
    exact = _duck(base, "SELECT count(DISTINCT cust_id) FROM purchases")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_tokens_within_five_percent(spark, data_root):
    base = data_root / "sf0.01"
    est = ln.approx_distinct_tokens(spark, str(base)).first().distinct_tokens
    exact = ln.distinct_tokens(spark, str(base)).count()
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_have_ranks_within_tolerance(spark, data_root, folder):
    base = data_root / folder
    got = t.approx_amount_quantiles(spark, str(base)).collect()
    values = {}
    for items, amount in _duck(base, "SELECT num_of_items, transaction_amount FROM purchases WHERE transaction_amount IS NOT NULL"):
        values.setdefault(items, []).append(amount)
    assert {r.num_of_items for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.num_of_items])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "quantile must be a value of the group"
            tol = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_cells_guarantees(spark, data_root, folder):
    base = data_root / folder
    got = {r.cell_id: r.est_count for r in g.approx_heavy_cells(spark, str(base)).collect()}
    placed = grid_ops.assign_cells(spark.read.parquet(f"{base}/points.parquet").select("x", "y"), g.FINE, on_invalid="drop")
    exact = {r.cell_id: r.n for r in placed.groupBy("cell_id").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    for cell, n in exact.items():
        if n >= 0.0025 * total:
            assert cell in got
        if n < 0.0015 * total:
            assert cell not in got
    for cell, est in got.items():
        assert abs(est - exact[cell]) <= 0.0005 * total


def test_heavy_hitters_bound_with_few_counters(spark):
    # A made-up skewed key column: key k occurs 1000 // (k + 1) times.
    rows = [(k,) for k in range(200) for _ in range(1000 // (k + 1))]
    df = spark.createDataFrame(rows, "key long").repartition(4)
    n = len(rows)
    counters = 20
    got = {r.key: r.est_count for r in heavy_hitters(df, "key", 0.0, counters).collect()}
    exact = {k: 1000 // (k + 1) for k in range(200)}
    for k, est in got.items():
        assert exact[k] <= est <= exact[k] + 3.5 * n / counters
    assert 0 in got and 1 in got


def _bfs_regions(hot: set[tuple[int, int]]) -> dict[tuple[int, int], set[tuple[int, int]]]:
    out, seen = {}, set()
    for start in hot:
        if start in seen:
            continue
        comp, queue = set(), deque([start])
        seen.add(start)
        while queue:
            cx, cy = queue.popleft()
            comp.add((cx, cy))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cx + dx, cy + dy)
                    if nb in hot and nb not in seen:
                        seen.add(nb)
                        queue.append(nb)
        for c in comp:
            out[c] = comp
    return out


def test_regions_on_a_hand_made_grid(spark):
    spec = GridSpec(50, 50, 10)
    hot = {(0, 0), (1, 1), (3, 3), (4, 4), (4, 2), (0, 4)}
    df = spark.createDataFrame([(cx * 5 + cy + 1, cx, cy) for cx, cy in hot], "cell_id long, cx long, cy long")
    got = {r.cell_id: (r.region_id, r.region_size) for r in connected_regions(df, spec).collect()}
    comps = _bfs_regions(hot)
    want = {cx * 5 + cy + 1: (min(a * 5 + b + 1 for a, b in comps[(cx, cy)]), len(comps[(cx, cy)])) for cx, cy in hot}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regions_equal_breadth_first_search(spark, data_root, folder):
    base = str(data_root / folder)
    dens = g.cell_density(spark, base).filter(F.col("rdi") >= g.HOT_RDI).collect()
    hot = {(r.cx, r.cy) for r in dens}
    comps = _bfs_regions(hot)
    got = {r.cell_id: (r.region_id, r.region_size) for r in g.hotspot_regions(spark, base).collect()}
    want = {cx * 20 + cy + 1: (min(a * 20 + b + 1 for a, b in comps[(cx, cy)]), len(comps[(cx, cy)])) for cx, cy in hot}
    assert got == want


def test_regions_on_a_long_winding_region(spark):
    spec = GridSpec(200, 200, 10)
    # A made-up serpentine path of hot cells plus a separate blob.
    path = [(x, y) for y in (0, 3) for x in range(8)]
    links = [(7, 1), (7, 2)]
    hot = set(path) | set(links) | {(2, 6), (3, 6)}
    df = spark.createDataFrame([(cx * 20 + cy + 1, cx, cy) for cx, cy in hot], "cell_id long, cx long, cy long")
    got = {r.cell_id: (r.region_id, r.region_size) for r in connected_regions(df, spec).collect()}
    comps = _bfs_regions(hot)
    want = {cx * 20 + cy + 1: (min(a * 20 + b + 1 for a, b in comps[(cx, cy)]), len(comps[(cx, cy)])) for cx, cy in hot}
    assert got == want
