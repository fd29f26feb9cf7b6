"""Transaction queries over the ``purchases`` table of a folder of input tables.

Every row of ``purchases`` counts as given, repeats and corrections included,
unless a query says it works on the current state (the latest delivery of each
transaction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import customers
from tessera.operators import deliveries as dl
from tessera.operators import history
from tessera.operators import outliers
from tessera.operators import transactions as tx
from tessera.operators.sketches import approx_distinct, approx_quantiles
from tessera.plans import tables
from tessera.plans.storage import standing_dir
from tessera.sources.tables import read_table

PURCHASE_COLUMNS = [
    "trans_id",
    "cust_id",
    "transaction_amount",
    "num_of_items",
    "description",
    "purchased_at",
    "loaded_at",
]


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def purchase_count(spark: SparkSession, base: str) -> DataFrame:
    """The number of purchase rows before any filter."""
    return _purchases(spark, base).agg(F.count(F.lit(1)).alias("row_count"))


def purchases_t1(spark: SparkSession, base: str) -> DataFrame:
    """Purchases of at least 200, all columns."""
    return tx.at_least(_purchases(spark, base), tx.LOW).select(*PURCHASE_COLUMNS)


def purchases_t4(spark: SparkSession, base: str) -> DataFrame:
    """Purchases of at least 600, all columns."""
    return tx.at_least(_purchases(spark, base), tx.HIGH).select(*PURCHASE_COLUMNS)


def amount_stats_t2(spark: SparkSession, base: str) -> DataFrame:
    """Per item count over purchases of at least 200: total, average, minimum and maximum amount."""
    t1 = tx.at_least(_purchases(spark, base).select("num_of_items", "transaction_amount"), tx.LOW)
    return tx.amount_stats(t1).select(
        "num_of_items", "total_transaction_amount", "amount_average", "min_amount", "max_amount"
    )


def customer_counts_t3(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, purchases of at least 200."""
    df = _purchases(spark, base).select("cust_id", "transaction_amount")
    return tx.customer_counts(df, tx.LOW, "transactions_count_t3")


def customer_counts_t5(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, purchases of at least 600."""
    df = _purchases(spark, base).select("cust_id", "transaction_amount")
    return tx.customer_counts(df, tx.HIGH, "transactions_count_t5")


def customer_count_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Customers with purchases of at least 600, with both counts."""
    df = _purchases(spark, base).select("cust_id", "transaction_amount")
    return tx.joined_count_pairs(df).select("cust_id", "transactions_count_t3", "transactions_count_t5")


def low_share_customers_t6(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose purchases of 600 or more, times 5, are fewer than those of 200 or more."""
    df = _purchases(spark, base).select("cust_id", "transaction_amount")
    return tx.low_share_customers(df).select("cust_id")


def low_share_customers_with_zero(spark: SparkSession, base: str) -> DataFrame:
    """As the low-share list, also keeping customers with no purchase of 600 or more."""
    df = _purchases(spark, base).select("cust_id", "transaction_amount")
    return tx.low_share_customers(df, include_zero=True).select(
        "cust_id", "transactions_count_t3", "transactions_count_t5"
    )


def amount_band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and totals per item count and amount band (below 200, 200 to 600, 600 and up, unknown)."""
    df = _purchases(spark, base).select("num_of_items", "transaction_amount")
    return tx.amount_band_counts(df).select("num_of_items", "band", "n", "total")


def purchases_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each distinct purchase row."""
    return dl.distinct_rows(_purchases(spark, base).select(*PURCHASE_COLUMNS))


def purchase_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Transactions delivered in two or more versions, with the first and latest amount."""
    df = _purchases(spark, base).select("trans_id", "loaded_at", "transaction_amount")
    out = dl.versions(df, "trans_id", "loaded_at", "transaction_amount")
    return out.select(
        "trans_id",
        "versions",
        F.col("first_transaction_amount").alias("first_amount"),
        F.col("latest_transaction_amount").alias("latest_amount"),
        "first_loaded_at",
        "latest_loaded_at",
    )


def latest_purchases(df: DataFrame) -> DataFrame:
    """The current state: the latest delivery of each transaction."""
    return dl.latest_per_key(df.select(*PURCHASE_COLUMNS), "trans_id", "loaded_at")


# Snapshot the current purchase table once this many merges have piled up.
COMPACT_AFTER = 20


def merge_purchases(incoming: DataFrame, table_root: str) -> DataFrame:
    """Upsert purchase deliveries into the persistent current table at ``table_root``.

    The deliveries, reduced to the latest per transaction, are appended as one
    batch of a keyed log; the current table is the delivery with the greatest
    load time per transaction over all batches, so merging the same deliveries
    again, or in another order, leaves it unchanged.  Only deliveries newer than the
    table's are written.
    """
    spark = incoming.sparkSession
    rows = incoming.select(*PURCHASE_COLUMNS)
    table = tables.UpsertLog(table_root, ["trans_id"], order="loaded_at")
    newest = latest_purchases(rows)
    if table.log.committed_paths(spark):
        stored = table.current(spark, rows.schema).select(F.col("trans_id").alias("_id"), F.col("loaded_at").alias("_at"))
        known = F.col("trans_id").eqNullSafe(F.col("_id")) & (F.col("loaded_at") <= F.col("_at"))
        newest = newest.join(stored, known, "left_anti")
    table.append(newest)
    if table.batches_since_snapshot(spark) >= COMPACT_AFTER:
        table.compact(spark, rows.schema)
    return table.current(spark, rows.schema)


def purchases_latest(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Upsert all deliveries into the current table at ``table_root``, keyed by ``trans_id``, and return it.

    Without a path it is the application's own table for the folder ``base``.
    """
    return merge_purchases(_purchases(spark, base), table_root or standing_dir(spark, "purchases_latest", base))


def merge_history(incoming: DataFrame, table_root: str) -> DataFrame:
    """Add purchase deliveries to the persistent history table at ``table_root`` and return it.

    A version is a distinct pair of ``trans_id`` and ``loaded_at``.  Versions that the table
    knows are passed over.  For transactions with new ones all spans are drawn again and
    written as one batch, so an older delivery that comes late splits the span it falls in.
    Merging the same deliveries again, in parts or in another order, gives the same table.
    """
    spark = incoming.sparkSession
    key = ["trans_id", "loaded_at"]
    fresh = incoming.select(*PURCHASE_COLUMNS).filter(F.col("trans_id").isNotNull()).dropDuplicates(key)
    table = tables.UpsertLog(table_root, ["trans_id", "valid_from"])
    schema = history.with_spans(fresh, *key).schema
    if table.log.committed_paths(spark):
        stored = table.current(spark, schema).withColumnRenamed("valid_from", "loaded_at").select(*PURCHASE_COLUMNS)
        fresh = fresh.join(stored.select(*key), key, "left_anti")
        fresh = fresh.unionByName(stored.join(fresh.select("trans_id").distinct(), "trans_id", "left_semi"))
    table.append(history.with_spans(fresh, *key))
    if table.batches_since_snapshot(spark) >= COMPACT_AFTER:
        table.compact(spark, schema)
    return table.current(spark, schema)


def purchase_history(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Every version of each purchase with the span of time in which it was the valid one.

    The deliveries are merged into the history table at ``table_root``; without a path
    it is the application's own table for the folder ``base``.
    """
    table = merge_history(_purchases(spark, base), table_root or standing_dir(spark, "purchase_history", base))
    return table.select("trans_id", "version", *PURCHASE_COLUMNS[1:-1], "valid_from", "valid_to", "is_current")


def daily_amount_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Each day's sales total as it was known at the end of every day that brought records of it."""
    return history.daily_revisions(_purchases(spark, base))


def customer_revenue_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All customers by sales in the current state, with the running share of the total."""
    return customers.revenue_ranking(latest_purchases(_purchases(spark, base)))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per week of first purchase, how many customers buy again in each later week."""
    return customers.retention(latest_purchases(_purchases(spark, base)))


def unusual_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases far above what the same customer has spent before, in the current state."""
    return outliers.unusual_purchases(latest_purchases(_purchases(spark, base)))


def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per customer over the current state: purchases, total, counts at 200 and 600, low-share flag."""
    current = latest_purchases(_purchases(spark, base))
    return tx.customer_profile(current).select(
        "cust_id", "n_purchases", "total_amount", "n_at_least_200", "n_at_least_600", "low_share"
    )


def customer_amount_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per customer over purchases of at least 200: count, exact total, average, minimum and maximum."""
    df = _purchases(spark, base).select("cust_id", "transaction_amount").filter(F.col("cust_id").isNotNull())
    stats = tx.amount_stats(tx.at_least(df, tx.LOW), key="cust_id")
    return stats.select("cust_id", "n", "total_transaction_amount", "amount_average", "min_amount", "max_amount")


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """An estimate of the distinct customers (HyperLogLog++, 1% relative SD)."""
    return approx_distinct(_purchases(spark, base).select("cust_id"), "cust_id", 0.01, "distinct_customers")


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per item count."""
    df = _purchases(spark, base).select("num_of_items", "transaction_amount")
    return approx_quantiles(
        df, "transaction_amount", ["num_of_items"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    ).select("num_of_items", "n", "p50", "p90", "p99")
