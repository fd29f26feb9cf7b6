"""End-to-end jobs: every table they write agrees with the operators run directly."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.grid import accepted
from tessera.operators import transactions as tx
from tessera.plans import jobs
from tessera.plans.grid_queries import COARSE
from tessera.sources.raw_lines import BAD, GOOD, parse_point_lines, parse_purchase_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_transaction_job_tables(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/purchase_lines.parquet")
    out = jobs.transaction_job_run(lines, f"{scratch}/tx")
    good = parse_purchase_lines(lines).filter(F.col("status") == GOOD).select(*jobs.PURCHASE_FIELDS)
    assert out["count"].first().row_count == good.count()
    assert out["t1"].count() == tx.at_least(good, tx.LOW).count()
    assert out["t4"].count() == tx.at_least(good, tx.HIGH).count()
    assert _rows(out["t2"]) == _rows(tx.amount_stats(tx.at_least(good, tx.LOW)).drop("n"))
    assert _rows(out["t3"]) == _rows(tx.customer_counts(good, tx.LOW, "transactions_count_t3"))
    assert _rows(out["t5"]) == _rows(tx.customer_counts(good, tx.HIGH, "transactions_count_t5"))
    assert _rows(out["t6"]) == _rows(tx.low_share_customers(good).select("cust_id"))


def test_grid_job_quarantines_and_rejects(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/point_lines.parquet")
    out = jobs.grid_job_run(lines, COARSE, f"{scratch}/grid", "slash")
    parsed = parse_point_lines(lines)
    good = parsed.filter(F.col("status") == GOOD)
    assert out["quarantine"].count() == parsed.filter(F.col("status") == BAD).count()
    assert out["rejected"].count() == good.filter(~accepted(F.col("x"), F.col("y"), COARSE.dims())).count()
    assert out["report"].count() == 50
    counts = spark.read.parquet(f"{scratch}/grid/ingest/counts").first()
    assert counts.lines_read == lines.count()
    assert counts.accepted + counts.out_of_range == good.count()


def test_merge_is_idempotent_and_order_free(spark, data_root, scratch):
    from tessera.plans.tables import UpsertLog
    from tessera.plans.transaction_queries import merge_purchases

    purchases = spark.read.parquet(f"{data_root}/odd/purchases.parquet")
    root = f"{scratch}/latest"
    first = _rows(merge_purchases(purchases, root))
    again = _rows(merge_purchases(purchases, root))
    written = UpsertLog(root, ["trans_id"]).log.read(spark, purchases.schema)
    assert written.count() == len(first)
    assert first == again
    halves = purchases.randomSplit([0.5, 0.5], seed=3)
    other = f"{scratch}/latest_halves"
    merge_purchases(halves[1], other)
    assert _rows(merge_purchases(halves[0], other)) == first
    assert len(first) == purchases.select("trans_id").distinct().count()
