"""Per-device checks on hand-made readings."""

from __future__ import annotations

import datetime as dt

from tessera.functions.grid import GridSpec
from tessera.operators.readings import late_readings, longest_gaps, source_cell_spread

T0 = dt.datetime(2026, 3, 1)


def test_longest_gap_spans_buckets_and_ignores_copies(spark):
    times = {
        1: [0, 10, 10, 7300, 7310],  # seconds; the gap 10 -> 7300 crosses two hour buckets
        2: [5],
        3: [100, 3599, 3601],
    }
    rows = [(s, T0 + dt.timedelta(seconds=t)) for s, ts in times.items() for t in ts]
    df = spark.createDataFrame(rows, "source_id long, recorded_at timestamp").repartition(3)
    got = {r.source_id: (r.n_rows, r.max_gap_seconds) for r in longest_gaps(df).collect()}
    assert got == {1: (5, 7290), 2: (1, None), 3: (3, 3499)}


def test_late_readings_and_spread(spark):
    rows = [
        (1, 5.0, 5.0, T0, T0 + dt.timedelta(hours=2, seconds=1, microseconds=900000)),
        (1, 505.0, 5.0, T0, T0 + dt.timedelta(minutes=5)),
        (1, 505.0, 5.0, T0, T0 + dt.timedelta(minutes=5)),
        (2, None, 5.0, T0, T0 + dt.timedelta(hours=1)),
    ]
    df = spark.createDataFrame(rows, "source_id long, x float, y float, recorded_at timestamp, received_at timestamp")
    late = {r.source_id: (r.n_rows, r.n_late, r.max_delay_seconds) for r in late_readings(df).collect()}
    assert late == {1: (3, 1, 7201)}
    spread = {r.source_id: tuple(r)[1:] for r in source_cell_spread(df, GridSpec(10000, 10000, 500)).collect()}
    assert spread == {1: (3, 3, 2, 21), 2: (1, 0, 0, None)}
