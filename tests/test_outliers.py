"""Unusual purchases at the very limit, and with amounts of any size."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from tessera.operators.outliers import unusual_purchases

SCHEMA = "trans_id long, cust_id long, purchased_at timestamp, transaction_amount decimal(18,2), rows int, day string"
START = dt.datetime(2026, 3, 1)


def test_unusual_purchases_equal_exact_fractions(spark):
    """Invented purchases: even customers, extreme amounts, refunds, equal instants and missing values."""
    rng, rows = random.Random(4), []

    def buy(customer, hours, amount):
        at = None if hours is None else START + dt.timedelta(hours=hours)
        rows.append((len(rows), customer, at, None if amount is None else Decimal(amount), 1, "x"))

    for i in range(10):
        buy(1, i * 9, "20.10")
    for amount in ("20.10", "20.11"):
        buy(1, 200, amount)
    for i in range(10):
        buy(2, i, "9999999999999999.99" if i % 2 else "-9999999999999999.99")
    buy(2, 20, "9999999999999999.99")
    for i in range(9):
        buy(3, i, "1.00")
    buy(3, 50, "900.00")
    for i in range(300):
        buy(4, rng.randrange(120), f"{rng.choice([1, 5, 5, 6, -3, 9999999999999])}.{rng.randrange(100):02}")
        buy(5, rng.randrange(120), f"{rng.choice([5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 6])}.00")
    buy(None, 3, "5.00"), buy(5, None, "900.00"), buy(5, 3, None)

    want = {}
    for i, customer, at, amount, *_ in rows:
        if None in (customer, at, amount):
            continue
        past = [Fraction(r[3]) for r in rows if r[1] == customer and r[2] and r[3] is not None and r[2] < at]
        if len(past) >= 10:
            mean = sum(past) / len(past)
            above = Fraction(amount) - mean
            if above > 0 and above**2 > 9 * sum((p - mean) ** 2 for p in past) / len(past):
                want[i] = (len(past), round(float(mean), 6))
    found = unusual_purchases(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.trans_id: (r.n_before, round(r.mean_before, 6)) for r in found} == want
    assert len(found) == len(want) > 3 and 11 in want and 10 not in want
    assert unusual_purchases(spark.createDataFrame([], SCHEMA)).count() == 0
