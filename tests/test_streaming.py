"""Streaming jobs over files landed by the test, stopped and restarted between landings."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from tessera.functions.grid import GridSpec
from tessera.operators import grid as grid_ops
from tessera.operators import transactions as tx
from tessera.operators.density import hotspots, relative_density
from tessera.plans.tables import BatchLog, UpsertLog
from tessera.sources.files import read_transactions
from tessera.streaming import jobs as sj

SPEC = GridSpec(30, 30, 10)
T0 = dt.datetime(2026, 3, 1)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/staging-{name}")
    src = spark.read.parquet(f"{folder}/staging-{name}")
    src.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/landing/{name}")


def _points(n, start):
    return [(i, float(i % 30), float((i * 7) % 30), T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5)) for i in range(start, start + n)]


POINT_SCHEMA = "point_id long, x float, y float, recorded_at timestamp, received_at timestamp"


def test_batch_log_keeps_one_copy_of_a_replayed_batch(spark, scratch):
    log = BatchLog(f"{scratch}/log")
    df = spark.createDataFrame([(1,), (2,)], "v long")
    log.write(df, 0)
    log.write(df, 0)
    log.write(df, 1)
    assert sorted(r.v for r in log.read(spark, df.schema).collect()) == [1, 1, 2, 2]


def test_upsert_log_orders_by_column(spark, scratch):
    table = UpsertLog(f"{scratch}/t", ["k"], order="ts")
    schema = "k long, ts long, v string"
    table.write(spark.createDataFrame([(1, 5, "new")], schema), 0)
    table.write(spark.createDataFrame([(1, 3, "old"), (2, 1, "x")], schema), 1)
    got = {r.k: r.v for r in table.current(spark, spark.createDataFrame([], schema).schema).collect()}
    assert got == {1: "new", 2: "x"}


def test_cell_counts_survive_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    first, second = _points(40, 0), _points(50, 40)
    _land(spark, first, POINT_SCHEMA, scratch, "a")
    schema = spark.createDataFrame([], POINT_SCHEMA).schema
    job = sj.CellCounts(f"{landing}/*", f"{scratch}/out", schema, SPEC)
    job.run(spark)
    _land(spark, second, POINT_SCHEMA, scratch, "b")
    # A new job object on the same folders is a restart from the checkpoint.
    restarted = sj.CellCounts(f"{landing}/*", f"{scratch}/out", schema, SPEC)
    restarted.run(spark)
    restarted.run(spark)
    got = {r.cell_id: r.point_count for r in job.current(spark).collect()}
    everything = spark.createDataFrame(first + second, POINT_SCHEMA)
    want = {r.cell_id: r.point_count for r in grid_ops.cell_counts(grid_ops.assign_cells(everything, SPEC, on_invalid="drop")).collect()}
    assert got == want


PURCHASE_SCHEMA = (
    "trans_id long, cust_id long, transaction_amount decimal(18,2), num_of_items int, description string, "
    "purchased_at timestamp, loaded_at timestamp"
)


def _purchases(start, n, late_every=0):
    rows = []
    for i in range(start, start + n):
        bought = T0 + dt.timedelta(hours=i)
        delay = dt.timedelta(days=3) if late_every and i % late_every == 0 else dt.timedelta(minutes=10)
        rows.append((i, i % 3, Decimal(100 * (i % 8)), 1, "made up", bought, bought + delay))
    return rows


def test_low_share_and_daily_streams_equal_batch(spark, scratch):
    landing = f"{scratch}/landing"
    first, second = _purchases(0, 60, late_every=7), _purchases(60, 60, late_every=7)
    _land(spark, first, PURCHASE_SCHEMA, scratch, "a")
    schema = spark.createDataFrame([], PURCHASE_SCHEMA).schema
    low = sj.LowShareCustomers(f"{landing}/*", f"{scratch}/low", schema)
    daily = sj.DailyAmounts(f"{landing}/*", f"{scratch}/daily", schema)
    low.run(spark)
    daily.run(spark)
    _land(spark, second, PURCHASE_SCHEMA, scratch, "b")
    low.run(spark)
    daily.run(spark)
    everything = spark.createDataFrame(first + second, PURCHASE_SCHEMA)
    want_low = sorted(r.cust_id for r in tx.low_share_customers(everything).collect())
    assert sorted(r.cust_id for r in low.members(spark).collect()) == want_low
    on_time = [r for r in first + second if r[6] - r[5] <= dt.timedelta(hours=48)]
    want_days = {}
    for r in on_time:
        n, total = want_days.get(r[5].date(), (0, Decimal(0)))
        want_days[r[5].date()] = (n + 1, total + r[2])
    got_days = {r.day: (r.n, r.total) for r in daily.current(spark).collect()}
    assert got_days == want_days
    dropped = daily.dropped.read(spark, schema).count()
    assert dropped == len(first + second) - len(on_time)
    closed = {r.day: (r.n, r.total) for r in daily.closed_days(spark).collect()}
    assert closed, "days older than the watermark are emitted as final"
    assert all(got_days[d] == v for d, v in closed.items())
    assert daily.closed_days(spark).count() == len(closed)


def test_upsert_log_compaction_keeps_the_current_table(spark, scratch):
    schema_text = "k long, ts long, v string"
    schema = spark.createDataFrame([], schema_text).schema
    table = UpsertLog(f"{scratch}/c", ["k"], order="ts")
    table.write(spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], schema_text), 0)
    table.write(spark.createDataFrame([(1, 7, "c")], schema_text), 1)
    before = sorted(tuple(r) for r in table.current(spark, schema).collect())
    table.compact(spark, schema)
    assert table.batches_since_snapshot(spark) == 0
    assert sorted(tuple(r) for r in table.current(spark, schema).collect()) == before
    table.write(spark.createDataFrame([(2, 0, "old"), (3, 1, "d")], schema_text), 2)
    got = {r.k: r.v for r in table.current(spark, schema).collect()}
    assert got == {1: "c", 2: "b", 3: "d"}


def test_one_wrong_clock_costs_no_other_reading(spark, scratch):
    """Invented readings and purchases, the first of each dated far ahead, in a file before all others."""
    schema = spark.createDataFrame([], POINT_SCHEMA).schema
    ahead = [(1, 5.0, 5.0, T0 + dt.timedelta(hours=12), T0)]
    on_time = [(2 + i, 5.0, 5.0, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1)) for i in range(10)]
    late = [(98 + i, 50.0, 5.0, T0 + dt.timedelta(hours=8 * i - 3), T0 + dt.timedelta(hours=4)) for i in range(2)]
    hourly = sj.HourlyCellCounts(f"{scratch}/landing/*", f"{scratch}/hourly", schema, SPEC)
    for name, rows in (("a", ahead), ("b", on_time), ("c", late)):
        _land(spark, rows, POINT_SCHEMA, scratch, name)
        hourly.run(spark)
    assert {(r.window_start, r.point_count) for r in hourly.current(spark).collect()} == {(T0, 10), (T0 + dt.timedelta(hours=12), 1)}
    assert [r.point_id for r in hourly.dropped_rows(spark).collect()] == [98]
    assert [(r.window_start, r.point_count) for r in hourly.closed(spark).collect()] == [(T0, 10)]

    schema = spark.createDataFrame([], PURCHASE_SCHEMA).schema
    bought = [(1, 1, Decimal(5), 1, "made up", T0 + dt.timedelta(days=10), T0)]
    bought += [(2 + i, 1, Decimal(7), 1, "made up", T0, T0 + dt.timedelta(hours=i)) for i in range(10)]
    daily = sj.DailyAmounts(f"{scratch}/shop/landing/*", f"{scratch}/daily", schema)
    for name, rows in (("a", bought[:1]), ("b", bought[1:])):
        _land(spark, rows, PURCHASE_SCHEMA, f"{scratch}/shop", name)
        daily.run(spark)
    assert {(r.day, r.n, r.total) for r in daily.current(spark).collect()} == {
        (T0.date(), 10, Decimal(70)), (T0.date() + dt.timedelta(days=10), 1, Decimal(5))
    }


def test_ingest_keeps_bad_lines_over_a_restart(spark, scratch):
    """Made-up lines of transactions and points, some of them damaged."""
    text = "file_name string, line_no long, line string"
    schema = spark.createDataFrame([], text).schema
    jobs = [make(f"{scratch}/landing/*", f"{scratch}/{make.__name__}", schema) for make in (sj.PurchaseLineIngest, sj.PointLineIngest)]
    landed = {"a": ["x,y", "1,2,3.00,4,d", "1.5,2"], "b": ["x,y", "1,2,abc,4,d", "", "7,7"]}
    for name, lines in landed.items():
        _land(spark, [(name, i, line) for i, line in enumerate(lines, 1)], text, scratch, name)
        for job in jobs:
            job.run(spark)
    purchases, points = jobs
    assert [(r.file_name, r.trans_id) for r in purchases.result(spark).collect()] == [("a", 1)]
    assert {(r.file_name, r.line_no) for r in purchases.rejected(spark).collect()} == {("a", 1), ("a", 3), ("b", 1), ("b", 2), ("b", 4)}
    assert sorted((r.file_name, r.x) for r in points.result(spark).collect()) == [("a", 1.5), ("b", 7.0)]
    assert {(r.file_name, r.line) for r in points.rejected(spark).collect()} == {("a", "1,2,3.00,4,d"), ("b", "1,2,abc,4,d")}


def _write(folder, name, lines):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_text_files_rank_cells_and_sum_purchases(spark, scratch):
    """Invented text files that land in two parts, with a header, damaged lines and points off the grid."""
    rng = random.Random(8)
    points = {f"dt=1/{i}.csv": ["x,y", *(f"{rng.randrange(30)}.5,{rng.randrange(12)}" for _ in range(40)), "99,1", "oops"] for i in range(4)}
    sales = {f"{i}.csv": [f"{i}{j},{j % 3},{rng.choice([100, 250.5, 600, 900])},{j % 2},made up" for j in range(30)] + ["bad"] for i in range(4)}
    for part in (slice(0, 2), slice(2, 4)):
        for folder, files in (("points", points), ("sales", sales)):
            for name in sorted(files)[part]:
                _write(f"{scratch}/{folder}", name, files[name])
        hot = sj.PointFileHotspots(f"{scratch}/points", f"{scratch}/hot", SPEC, k=5, max_files_per_trigger=1)
        shop = sj.TransactionFiles(f"{scratch}/sales", f"{scratch}/shop", max_files_per_trigger=1)
        hot.run(spark)
        shop.run(spark)
    placed = [tuple(map(float, line.split(","))) for lines in points.values() for line in lines[1:-2]]
    counts = grid_ops.cell_counts(grid_ops.assign_cells(spark.createDataFrame(placed, "x float, y float"), SPEC))
    want = hotspots(relative_density(counts, SPEC), 5).select(*hot.ranking_schema.names)
    assert sorted(map(tuple, hot.ranking(spark).collect())) == sorted(map(tuple, want.collect()))
    reasons = sorted((r.line_no, r.line, r.reason) for r in hot.rejected(spark).collect())
    assert reasons == [(42, "99,1", "out_of_range")] * 4 + [(43, "oops", "unparsable")] * 4

    everything = read_transactions(spark, f"{scratch}/sales").filter("trans_id is not null")
    stats = tx.amount_stats(tx.at_least(everything)).select(*shop.amount_stats(spark).columns)
    assert sorted(map(tuple, shop.amount_stats(spark).collect())) == sorted(map(tuple, stats.collect()))
    low = tx.low_share_customers(everything).select("cust_id")
    assert sorted(shop.low_share_customers(spark).collect()) == sorted(low.collect())
    assert shop.purchases(spark).count() == 120 and shop.rejected(spark).count() == 4
    assert shop.purchases(spark, tx.HIGH).count() == tx.at_least(everything, tx.HIGH).count()
