"""Purchases far above what the same customer has spent before.

A purchase is compared with the mean and the standard deviation of the customer's earlier
amounts.  Both follow from running sums of the amounts and their squares, taken over days
first, so a customer with a large share of all purchases is not sorted in one task.  Sums are
whole numbers of hundredths.  Doubles only sort out clear cases; close ones are decided in
whole numbers of any length, so rounding never flags a purchase.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import utc_day
from tessera.operators.ordering import running_totals
from tessera.plans.storage import shared_root

#: Amounts in hundredths are squared in two parts of at most so many digits each.
HALF_DIGITS = 9
#: Relative room for rounding when clear cases are sorted out.
SLACK = 1e-9


def unusual_purchases(purchases: DataFrame, least: int = 10, deviations: int = 3) -> DataFrame:
    """``trans_id, cust_id, purchased_at, transaction_amount, n_before, mean_before`` of unusual purchases.

    A purchase is unusual if its customer has ``least`` or more purchases from earlier instants
    and its amount exceeds their mean by more than ``deviations`` population standard
    deviations.  ``purchases`` has one row for each transaction; rows without customer, time or
    amount take no part, refunds do.
    """
    shared_root(purchases.sparkSession)
    half = 10**HALF_DIGITS
    known = purchases.select("trans_id", "cust_id", "purchased_at", "transaction_amount").dropna(
        subset=["cust_id", "purchased_at", "transaction_amount"]
    )
    cents = (F.col("transaction_amount") * 100).cast("long")
    known = known.withColumn("cents", cents).checkpoint()

    # cents = high * half + low, and the square of that sum in three parts that cannot overflow
    parts = known.withColumns({"high": F.expr(f"cents div {half}"), "low": F.expr(f"cents % {half}")})
    terms = {"amounts": F.col("cents"), "hh": F.expr("high * high"), "hl": F.expr("high * low"), "ll": F.expr("low * low")}
    sums = {name: F.sum(term.cast("decimal(20,0)")).cast("decimal(38,0)").alias(name) for name, term in terms.items()}
    instants = (
        parts.groupBy("cust_id", "purchased_at")
        .agg(F.count(F.lit(1)).alias("rows"), *sums.values())
        .withColumn("day", utc_day(F.col("purchased_at")))
        .checkpoint()
    )
    names = ["rows", *sums]
    totals = running_totals(instants, ["cust_id"], "day", [F.col("purchased_at")], {f"all_{n}": n for n in names})
    before = totals.select("cust_id", "purchased_at", *((F.col(f"all_{n}") - F.col(n)).alias(n) for n in names))
    before = before.filter(F.col("rows") >= least)

    @F.pandas_udf("boolean")
    def exceeds(cents: pd.Series, n: pd.Series, total: pd.Series, hh: pd.Series, hl: pd.Series, ll: pd.Series) -> pd.Series:
        found = []
        for a, count, s, *squares in zip(cents, n, total, hh, hl, ll):
            count, s = int(count), int(s)
            high, both, low = map(int, squares)
            above = count * int(a) - s
            spread = count * (high * half**2 + 2 * both * half + low) - s * s
            found.append(above > 0 and above**2 > deviations**2 * spread)
        return pd.Series(found, dtype=bool)

    amount, mean = F.col("cents").cast("double"), F.col("amounts").cast("double") / F.col("rows")
    square = (F.col("hh").cast("double") * half**2 + F.col("hl").cast("double") * 2 * half + F.col("ll").cast("double")) / F.col("rows")
    room = SLACK * (square + amount * amount)
    maybe = (amount - mean >= -SLACK * F.abs(mean)) & (
        (amount - mean) * (amount - mean) + room >= deviations**2 * (square - mean * mean)
    )
    return (
        known.join(before, ["cust_id", "purchased_at"])
        .filter(maybe)
        .filter(exceeds("cents", "rows", "amounts", "hh", "hl", "ll"))
        .select(
            "trans_id", "cust_id", "purchased_at", "transaction_amount",
            F.col("rows").cast("long").alias("n_before"), (mean / 100).alias("mean_before"),
        )
    )
