"""Dense clusters against a brute-force search over all pairs of readings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.operators import clusters
from tessera.operators.clusters import density_clusters
from tessera.sources.tables import read_table

SCHEMA = "point_id long, source_id long, x float, y float, n int, cluster_id string"


def brute_force(rows, parts: int) -> set[tuple]:
    rows = list({r[0]: r for r in rows if None not in r[2:4] and np.isfinite(r[2:4]).all()}.values())
    ids, xy = [r[0] for r in rows], np.array([r[2:4] for r in rows], np.float32)
    wide = xy.astype(np.float64)
    near = ((wide[:, None] - wide[None]) ** 2).sum(axis=2) <= 2500
    core = near.sum(axis=1) * parts >= len(rows)
    found, done = set(), set()
    for start in np.flatnonzero(core):
        if start in done:
            continue
        members, front = {start}, [start]
        while front:
            new = set(np.flatnonzero(near[front.pop()] & core)) - members
            members |= new
            front += new
        done |= members
        own = sorted(members)
        border = (near[own].any(axis=0) & ~core).sum()
        low, high = xy[own].min(axis=0), xy[own].max(axis=0)
        devices = len({rows[i][1] for i in own})
        found.add((min(ids[i] for i in own), len(own), int(border), devices, *map(float, (low[0], high[0], low[1], high[1]))))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_equal_brute_force(spark, seed):
    """Invented readings: winding lines, places exactly at reach, repeats, extremes and missing values."""
    rng, rows = random.Random(seed), []
    for _ in range(6):
        x, y = rng.uniform(-300, 900), rng.uniform(-300, 900)
        for _ in range(120):
            x, y = x + rng.uniform(-30, 33), y + rng.uniform(-30, 33)
            rows.append((x, y))
    rows += [(3000.0 + 50 * (i // 12), 4000.0) for i in range(60)] + [(3000.0 + 30 * (i // 9), 5000.0 + 40 * (i // 9)) for i in range(45)]
    rows += [(rng.uniform(-500, 10500), rng.uniform(-500, 10500)) for _ in range(300)]
    rows += [(3.4e38, 0.0)] * 20 + [(3.3e38, 0.0)] * 3 + [(-2.0e13, 7.0)] * 20 + [(0.0, -0.0), (-0.0, 0.0)] * 9
    rows += [(None, 1.0), (float("nan"), 1.0), (1.0, float("-inf"))]
    rng.shuffle(rows)
    rows = [(7 * i - 900, rng.randrange(9), x, y, 1, "x") for i, (x, y) in enumerate(rows)]
    found = density_clusters(spark.createDataFrame(rows + rows[:50], SCHEMA), parts=100).collect()
    want = brute_force(rows, 100)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_of_readings(spark, data_root, folder):
    points = read_table(spark, str(data_root / folder), "points")
    rows = [tuple(r) for r in points.select("point_id", "source_id", "x", "y").collect()]
    assert {tuple(r) for r in density_clusters(points).collect()} == brute_force(rows, 1000)


def test_halved_squares_change_no_cluster(spark, monkeypatch):
    """Invented readings: dense spots with ragged edges, some of them just within or out of reach of each other."""
    rng, rows = random.Random(4), []
    for x, y in ((0, 0), (62, 0), (-140, -30), (300, 300), (300, 371), (301, 460)):
        rows += [(rng.gauss(x, 9), rng.gauss(y, 9)) for _ in range(150)]
    rows += [(rng.uniform(-250, 500), rng.uniform(-250, 600)) for _ in range(400)] + [(3.3e38, 0.0)] * 200
    rows = [(3 * i, rng.randrange(9), x, y, 1, "x") for i, (x, y) in enumerate(rows)]
    for name, value in (("_FEW", 0), ("_WORTH", 0), ("_FINEST", 2)):
        monkeypatch.setattr(clusters, name, value)
    halved, seen = clusters._halved, []
    monkeypatch.setattr(clusters, "_halved", lambda cut, split: seen.append(split) or halved(cut, split))
    found = density_clusters(spark.createDataFrame(rows, SCHEMA), parts=12).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 12) and len(found) > 1
    assert {16, 32} <= set(seen)


def test_no_readings_no_clusters(spark):
    assert density_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
