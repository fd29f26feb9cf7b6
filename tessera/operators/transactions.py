"""Transaction analytics: amount filters, grouped statistics and per-customer counts.

The job's fixed parameters are two amount thresholds, 200 and 600, and a factor
of 5 for the customers whose large purchases are a small share of their
purchases of 200 or more.  All comparisons are numeric on a decimal amount; a
null amount fails every test.

Per-customer figures are computed in one aggregation with conditional counts,
so the input is scanned once and shuffled once, and a customer holding a large
share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The job's amount thresholds and share factor.
LOW = Decimal("200")
HIGH = Decimal("600")
FACTOR = 5

AMOUNT = "transaction_amount"
ITEMS = "num_of_items"
CUSTOMER = "cust_id"

EXTREMA = ("numeric", "lexical")


def _amount_at_least(threshold: Decimal, amount: str = AMOUNT) -> Column:
    return F.col(amount) >= F.lit(threshold)


def at_least(df: DataFrame, threshold: Decimal = LOW, amount: str = AMOUNT) -> DataFrame:
    """Rows whose amount is at least ``threshold``, all columns unchanged."""
    return df.filter(_amount_at_least(threshold, amount))


def amount_stats(
    df: DataFrame,
    key: str = ITEMS,
    amount: str = AMOUNT,
    extrema: str = "numeric",
    text: str | None = None,
) -> DataFrame:
    """Per ``key``: rows ``n``, exact total, average (total / rows, as double), minimum and maximum amount.

    ``extrema="lexical"`` takes the minimum and maximum of the column ``text``
    (the amount as written) instead, compared as strings, so ``'1000.00'`` sorts
    before ``'200.00'``.  String extrema need sort-based aggregation, so rows are
    first combined per (key, text) with a hash aggregation; the sort then sees
    one row per distinct text instead of one per purchase.
    """
    if extrema not in EXTREMA:
        raise ValueError(f"extrema must be one of {EXTREMA}")
    if extrema == "numeric":
        total = F.sum(amount)
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            total.alias("total_transaction_amount"),
            (total.cast("double") / F.count(F.lit(1))).alias("amount_average"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
        )
    source = F.col(text or amount).cast("string").alias("_text")
    per_text = df.select(key, amount, source).groupBy(key, "_text").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_s")
    )
    # Summing the partial sums would widen the decimal again; keep the type a
    # single sum of the amount has.
    total = F.sum("_s").cast(per_text.schema["_s"].dataType)
    return per_text.groupBy(key).agg(
        F.sum("_n").alias("n"),
        total.alias("total_transaction_amount"),
        (total.cast("double") / F.sum("_n")).alias("amount_average"),
        F.min("_text").alias("min_amount"),
        F.max("_text").alias("max_amount"),
    )


def customer_counts(df: DataFrame, threshold: Decimal, name: str, customer: str = CUSTOMER) -> DataFrame:
    """Per customer (null included), the number of rows with amount at least ``threshold``."""
    return at_least(df, threshold).groupBy(customer).agg(F.count(F.lit(1)).alias(name))


def customer_count_pairs(
    df: DataFrame,
    low: Decimal = LOW,
    high: Decimal = HIGH,
    customer: str = CUSTOMER,
) -> DataFrame:
    """Per non-null customer with a row at or above ``low``: both counts, in one pass.

    ``transactions_count_t3`` counts rows of at least ``low`` and
    ``transactions_count_t5`` rows of at least ``high`` (possibly 0).
    """
    return (
        df.filter(F.col(customer).isNotNull() & _amount_at_least(low))
        .groupBy(customer)
        .agg(
            F.count(F.lit(1)).alias("transactions_count_t3"),
            F.count_if(_amount_at_least(high)).cast("long").alias("transactions_count_t5"),
        )
    )


def joined_count_pairs(df: DataFrame, customer: str = CUSTOMER) -> DataFrame:
    """Customers with counts at both thresholds, as the inner join of the two count tables.

    Customers with no row of at least 600 drop out, as do null customers.
    """
    return customer_count_pairs(df, customer=customer).filter(F.col("transactions_count_t5") > 0)


def low_share_customers(df: DataFrame, factor: int = FACTOR, include_zero: bool = False) -> DataFrame:
    """Customers for whom ``t5 * factor < t3``, with both counts.

    By default customers with no purchase of 600 or more are left out, as the
    inner join of the two count tables does; ``include_zero=True`` keeps them.
    """
    pairs = customer_count_pairs(df)
    t3, t5 = F.col("transactions_count_t3"), F.col("transactions_count_t5")
    keep = t5 * factor < t3
    if not include_zero:
        keep = keep & (t5 >= 1)
    return pairs.filter(keep)


def customer_profile(df: DataFrame, low: Decimal = LOW, high: Decimal = HIGH, factor: int = FACTOR) -> DataFrame:
    """Per non-null customer: purchases, exact total, counts at both thresholds and the low-share flag."""
    n_low = F.count_if(_amount_at_least(low)).cast("long")
    n_high = F.count_if(_amount_at_least(high)).cast("long")
    agg = (
        df.filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.sum(AMOUNT).alias("total_amount"),
            n_low.alias("n_at_least_200"),
            n_high.alias("n_at_least_600"),
        )
    )
    low_share = (F.col("n_at_least_600") >= 1) & (F.col("n_at_least_600") * factor < F.col("n_at_least_200"))
    return agg.withColumn("low_share", low_share)


def amount_band(amount: Column, low: Decimal = LOW, high: Decimal = HIGH) -> Column:
    """``below_200``, ``200_to_600``, ``600_plus``, or ``unknown`` for a null amount."""
    return (
        F.when(amount.isNull(), F.lit("unknown"))
        .when(amount < F.lit(low), F.lit("below_200"))
        .when(amount < F.lit(high), F.lit("200_to_600"))
        .otherwise(F.lit("600_plus"))
    )


def amount_band_counts(df: DataFrame, key: str = ITEMS) -> DataFrame:
    """Rows and exact total per (``key``, amount band)."""
    return (
        df.withColumn("band", amount_band(F.col(AMOUNT)))
        .groupBy(key, "band")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("total"))
    )
