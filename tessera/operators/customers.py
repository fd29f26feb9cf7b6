"""What customers are worth and whether they come back, from the current state of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import utc_day
from tessera.operators.ordering import running_total
from tessera.operators.ranking import global_rank

#: Customers whose amounts are added up in one slice of the ranking.
SLICE_ROWS = 100_000


def revenue_ranking(purchases: DataFrame) -> DataFrame:
    """``cust_id, rank, total_amount, running_total, running_share`` from the greatest total down.

    Totals are exact, with refunds taken off; a customer without amounts has 0.  Equal totals
    go by the smaller ``cust_id``.  The share is null where all totals add up to 0.
    Purchases without a customer are left out.
    """
    known = purchases.filter(F.col("cust_id").isNotNull())
    amount = F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("decimal(28,2)")
    totals = known.groupBy("cust_id").agg(amount.alias("total_amount"))
    ranked = global_rank(totals, [F.col("total_amount").desc(), F.col("cust_id")], "rank", kind="long")
    sliced = ranked.withColumn("slice", F.expr(f"(rank - 1) div {SLICE_ROWS}"))
    whole = ranked.agg(F.sum("total_amount").cast("double")).first()[0]
    summed = running_total(sliced, [], "slice", [F.col("rank")], "total_amount", "running_total")
    running = F.col("running_total").cast("decimal(38,2)")
    share = running.cast("double") / F.lit(whole or None).cast("double")
    return summed.select("cust_id", "rank", "total_amount", running.alias("running_total"), share.alias("running_share"))


def retention(purchases: DataFrame) -> DataFrame:
    """``cohort_week, weeks_after, n_customers, share``: who buys again in later weeks.

    Customers belong to the week, from Monday in UTC, of their first purchase.  The share is of all
    customers of that week.  Purchases without a customer are left out; a
    customer's purchases are reduced to one row a week before anything else.
    """
    day = utc_day(F.col("purchased_at"))
    weeks = (
        purchases.filter(F.col("cust_id").isNotNull() & F.col("purchased_at").isNotNull())
        .select("cust_id", F.date_sub(day, F.weekday(day)).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("cust_id")))
    )
    after = F.expr("int(datediff(week, cohort_week) div 7)").alias("weeks_after")
    counts = weeks.groupBy("cohort_week", after).agg(F.count("*").alias("n_customers"))
    whole = F.max(F.when(F.col("weeks_after") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("n_customers") / whole)
