"""Encounters, flows and adaptive squares on small tables with odd rows, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tessera.functions.grid import GridSpec
from tessera.operators import tracks
from tessera.operators.encounters import encounters
from tessera.operators.quadtree import adaptive_squares
from tessera.operators.spacetime import space_time_hotspots
from tessera.operators.tracks import cell_flows

SCHEMA = "point_id long, source_id long, x float, y float, recorded_at timestamp, part int, level int"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def exact(v: float) -> Fraction:
    return Fraction(float(np.float32(v)))


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented readings: a crowded place, values on and beside borders, extremes and repeats."""
    rng = random.Random(5)
    places = [0.0, 50.0, 50.000004, -50.0, 99.99999, 100.0, 1e-40, -1e-40, 3.4e38, -3.4e38, 9999.5, 10000.0]
    found = []
    for i in range(700):
        x, y = (rng.choice(places) if rng.random() < 0.5 else rng.uniform(0, 400) for _ in "xy")
        at = START + dt.timedelta(seconds=rng.choice([0, 299, 300, 600, 900, 3600]), microseconds=rng.choice([0, 0, 1]))
        found.append((i, rng.randrange(6), x, y, at))
    found += [(900, 1, None, 0.0, START), (901, 2, float("nan"), 0.0, START), (902, 3, 0.0, float("inf"), START)]
    return found + found[:40]


@pytest.mark.parametrize("part_rows", [3, 4096])
def test_encounters_equal_brute_force(spark, rows, part_rows):
    sound = [r for r in dict.fromkeys(rows) if r[2] is not None and np.isfinite(r[2]) and np.isfinite(r[3])]
    want: dict = {}
    for a in sound:
        for b in sound:
            near = a[1] < b[1] and abs(a[4] - b[4]) <= dt.timedelta(minutes=5)
            if near and all(abs(exact(a[i]) - exact(b[i])) <= 50 for i in (2, 3)):
                count, first = want.get((a[1], b[1]), (0, a[4]))
                want[a[1], b[1]] = count + 1, min(first, a[4], b[4])
    found = encounters(table(spark, rows), part_rows=part_rows).selectExpr("*", "unix_micros(first_at) t").collect()
    got = {(r.source_a, r.source_b): (r.n_encounters, START + dt.timedelta(microseconds=r.t - int(START.timestamp() * 10**6))) for r in found}
    assert got == want
    assert len(found) == len(got)


def test_flows_follow_each_device(spark, rows):
    spec = GridSpec(10000, 10000, 500)
    tracks: dict = {}
    for r in sorted(dict.fromkeys(r for r in rows if r[2] is not None), key=lambda r: (r[4], r[0])):
        if all(-500 < v < 10500 for v in r[2:4]):
            cx, cy = (min(int(float(np.float32(v))) // 500 if v > 0 else 0, 19) for v in r[2:4])
            tracks.setdefault(r[1], []).append(cx * 20 + cy + 1)
    want: dict = {}
    for source, cells in tracks.items():
        for move in pairwise(cells):
            if move[0] != move[1]:
                want.setdefault(move, []).append(source)
    found = {(r.from_cell, r.to_cell): (r.n_moves, r.n_devices) for r in cell_flows(table(spark, rows), spec).collect()}
    assert found == {move: (len(s), len(set(s))) for move, s in want.items()}


def test_squares_cover_the_extent_once(spark, rows):
    squares = adaptive_squares(table(spark, rows), parts=20).collect()
    inside = [r for r in rows if r[2] is not None and all(0 <= v <= 10000 for v in r[2:4])]
    assert sum(s.point_count for s in squares) == len(inside)
    assert sum(Fraction(1, 4**s.level) for s in squares) == 1
    for s in squares:
        assert s.side == 10000 / 2**s.level
        held = sum(all(i * s.side <= np.float32(v) < (i + 1) * s.side or (v == 10000 and (i + 1) * s.side == 10000)
                       for i, v in ((s.ix, r[2]), (s.iy, r[3]))) for r in inside)
        assert held == s.point_count and (s.level == 10 or 20 * held <= len(inside))


def test_empty_and_even_tables(spark):
    none = table(spark, [])
    assert [tuple(r) for r in adaptive_squares(none).collect()] == [(0, 0, 0, 10000.0, 0)]
    assert encounters(none).count() == 0
    assert cell_flows(none, GridSpec()).count() == 0
    assert space_time_hotspots(none, GridSpec()).count() == 0
    even = table(spark, [(i, 1, 250.0 + 500 * (i // 2), 250.0 + 500 * (i % 2), START) for i in range(4)])
    assert space_time_hotspots(even, GridSpec(1000, 1000, 500)).count() == 0


def test_encounters_cross_spans_of_time_and_store_only_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tessera.operators.encounters.new_work_dir", lambda session, name: f"{tmp_path}/{name}")
    places = [(i, i % 2, 10.0, 10.0, START + dt.timedelta(seconds=150 * i)) for i in range(40)]
    (found,) = encounters(table(spark, places)).collect()
    assert (found.source_a, found.source_b, found.n_encounters) == (0, 1, 39)
    stored = spark.read.parquet(f"{tmp_path}/encounters/readings")
    assert stored.columns == ["point_id", "source_id", "x", "y", "recorded_at"]


def test_more_readings_are_sorted_by_more_tasks(spark, rows, monkeypatch):
    spec = GridSpec(10000, 10000, 50)
    want = cell_flows(table(spark, rows), spec).collect()
    monkeypatch.setattr(tracks, "TASK_ROWS", 10)
    flows = cell_flows(table(spark, rows), spec)
    assert sorted(flows.collect()) == sorted(want)
    tasks = -(-len(rows) // 10)
    plan = flows._jdf.queryExecution().optimizedPlan().toString()
    assert all(f"{tasks}" in line for line in plan.splitlines() if "RepartitionByExpression" in line)
    assert plan.count("RepartitionByExpression") >= 3
