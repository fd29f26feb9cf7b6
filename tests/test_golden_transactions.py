"""Hand-computed transaction cases: threshold edges, T2 to T6, deliveries and bands."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import deliveries as dl
from tessera.operators import transactions as tx

# Made-up transactions: trans_id, cust_id, amount as written, items, description.
RAW = [
    ("1", "1", "199.99", "1", "below T1"),
    ("2", "1", "200", "1", "on T1 edge"),
    ("3", "1", "250.50", "1", "a"),
    ("4", "1", "300", "2", "b"),
    ("5", "1", "400", "2", "c"),
    ("6", "1", "599.99", "2", "below T4"),
    ("7", "1", "600", "3", "on T4 edge"),
    ("8", "2", "200", "3", "d"),
    ("9", "2", "210", "3", "e"),
    ("10", "2", "220", "3", "f"),
    ("11", "2", "230", "3", "g"),
    ("12", "2", "1000", "3", "lexical trap"),
    ("13", "3", "300", "1", "no T4 row"),
    ("14", "4", None, "1", "null amount"),
    ("15", "4", "abc", "1", "bad amount"),
]


@pytest.fixture()
def purchases(spark):
    raw = spark.createDataFrame(RAW, "t string, c string, a string, i string, d string")
    return raw.select(
        F.col("t").cast("long").alias("trans_id"),
        F.col("c").cast("long").alias("cust_id"),
        F.col("a").try_cast("decimal(18,2)").alias("transaction_amount"),
        F.col("i").cast("int").alias("num_of_items"),
        F.col("d").alias("description"),
        F.col("a").alias("amount_text"),
    )


def test_count_and_filters(purchases):
    assert purchases.count() == 15
    assert sorted(r.trans_id for r in tx.at_least(purchases, tx.LOW).collect()) == list(range(2, 14))
    assert sorted(r.trans_id for r in tx.at_least(purchases, tx.HIGH).collect()) == [7, 12]


def test_t2_numeric(purchases):
    rows = {r.num_of_items: r for r in tx.amount_stats(tx.at_least(purchases, tx.LOW)).collect()}
    assert rows[1].total_transaction_amount == Decimal("750.50")
    assert rows[1].amount_average == pytest.approx(750.50 / 3)
    assert (rows[1].min_amount, rows[1].max_amount) == (Decimal("200.00"), Decimal("300.00"))
    assert rows[2].total_transaction_amount == Decimal("1299.99")
    assert rows[2].amount_average == pytest.approx(433.33)
    assert (rows[3].total_transaction_amount, rows[3].amount_average) == (Decimal("2460.00"), pytest.approx(410.0))
    assert (rows[3].min_amount, rows[3].max_amount) == (Decimal("200.00"), Decimal("1000.00"))


def test_t2_lexical_compares_text(purchases):
    t1 = tx.at_least(purchases, tx.LOW)
    rows = {r.num_of_items: r for r in tx.amount_stats(t1, extrema="lexical", text="amount_text").collect()}
    assert (rows[3].min_amount, rows[3].max_amount) == ("1000", "600")


def test_t3_t5(purchases):
    t3 = {r.cust_id: r.transactions_count_t3 for r in tx.customer_counts(purchases, tx.LOW, "transactions_count_t3").collect()}
    t5 = {r.cust_id: r.transactions_count_t5 for r in tx.customer_counts(purchases, tx.HIGH, "transactions_count_t5").collect()}
    assert t3 == {1: 6, 2: 5, 3: 1}
    assert t5 == {1: 1, 2: 1}


def test_t6_and_zero_variant(purchases):
    assert [r.cust_id for r in tx.low_share_customers(purchases).collect()] == [1]
    zero = sorted(r.cust_id for r in tx.low_share_customers(purchases, include_zero=True).collect())
    assert zero == [1, 3]


def test_t6_fused_equals_inner_join(purchases, spark):
    t3 = tx.customer_counts(purchases, tx.LOW, "t3")
    t5 = tx.customer_counts(purchases, tx.HIGH, "t5")
    joined = sorted(r.cust_id for r in t3.join(t5, "cust_id").filter(F.col("t5") * 5 < F.col("t3")).collect())
    assert joined == sorted(r.cust_id for r in tx.low_share_customers(purchases).collect())


def test_null_customer_is_left_out_of_t6(spark):
    rows = [(1, None, Decimal("700.00")), (2, None, Decimal("200.00"))] + [(i, None, Decimal("300.00")) for i in range(3, 10)]
    df = spark.createDataFrame(rows, "trans_id long, cust_id long, transaction_amount decimal(18,2)")
    assert tx.low_share_customers(df).count() == 0
    assert tx.customer_counts(df, tx.LOW, "n").collect()[0].cust_id is None


def test_bands(purchases):
    rows = {(r.num_of_items, r.band): (r.n, r.total) for r in tx.amount_band_counts(purchases).collect()}
    assert rows[(1, "below_200")] == (1, Decimal("199.99"))
    assert rows[(1, "unknown")] == (2, None)
    assert rows[(3, "600_plus")] == (2, Decimal("1600.00"))
    assert rows[(2, "200_to_600")] == (3, Decimal("1299.99"))


def _deliveries(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (1, Decimal("10.00"), t0),
        (1, Decimal("10.00"), t0),
        (1, Decimal("12.00"), t0 + dt.timedelta(days=2)),
        (2, None, t0),
        (2, Decimal("5.00"), t0 + dt.timedelta(hours=1)),
        (3, Decimal("7.00"), t0),
    ]
    return spark.createDataFrame(rows, "trans_id long, transaction_amount decimal(18,2), loaded_at timestamp")


def test_latest_delivery_wins_in_any_order(spark):
    df = _deliveries(spark)
    want = {1: Decimal("12.00"), 2: Decimal("5.00"), 3: Decimal("7.00")}
    for ordered in (df, df.orderBy(F.col("loaded_at").desc()), df.union(df)):
        got = {r.trans_id: r.transaction_amount for r in dl.latest_per_key(ordered, "trans_id", "loaded_at").collect()}
        assert got == want


def test_versions_and_dedup(spark):
    df = _deliveries(spark)
    rows = {r.trans_id: r for r in dl.versions(df, "trans_id", "loaded_at", "transaction_amount").collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].versions, rows[1].first_transaction_amount, rows[1].latest_transaction_amount) == (
        2,
        Decimal("10.00"),
        Decimal("12.00"),
    )
    assert rows[2].first_transaction_amount is None
    assert dl.distinct_rows(df).count() == 5
