"""The history of purchases, merged in parts and in any order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import transaction_queries as t

from compare import as_multiset


@pytest.mark.parametrize("seed", [1, 2])
def test_parts_in_any_order_give_the_same_history(spark, data_root, scratch, seed):
    deliveries = t.read_table(spark, str(data_root / "odd"), "purchases")
    whole = as_multiset(t.merge_history(deliveries, f"{scratch}/whole").collect())
    parts = [deliveries.filter(F.pmod(F.xxhash64("loaded_at"), F.lit(4)) == i) for i in range(4)]
    random.Random(seed).shuffle(parts)
    for part in [*parts, parts[0]]:
        merged = t.merge_history(part, f"{scratch}/parts")
    assert as_multiset(merged.collect()) == whole


def test_a_late_older_delivery_splits_a_span(spark, scratch):
    def delivery(hour: int, amount: int):
        return spark.sql(
            f"SELECT 7L trans_id, 1L cust_id, {amount}.00BD transaction_amount, 1 num_of_items, 'made up' description,"
            f" timestamp '2026-03-01 00:00:00' purchased_at, timestamp '2026-03-02 {hour}:00:00' loaded_at"
        )

    t.merge_history(delivery(10, 5).unionByName(delivery(14, 6)), scratch + "/h")
    rows = t.merge_history(delivery(12, 9), scratch + "/h").orderBy("version").collect()
    assert [(r.version, int(r.transaction_amount), r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in rows] == [
        (1, 5, 10, 12), (2, 9, 12, 14), (3, 6, 14, None)
    ]


def test_the_current_rows_are_the_latest_deliveries(spark, data_root):
    base = str(data_root / "odd")
    current = t.purchase_history(spark, base).filter("is_current").withColumnRenamed("valid_from", "loaded_at")
    latest = t.purchases_latest(spark, base)
    assert as_multiset(current.select(*latest.columns).collect()) == as_multiset(latest.collect())
    again = t.purchases_latest(spark, base)
    assert as_multiset(again.collect()) == as_multiset(latest.collect())
