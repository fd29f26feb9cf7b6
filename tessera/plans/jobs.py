"""End-to-end batch jobs: from landed raw lines to written result tables.

Each job parses its raw lines once and writes the parse, partitioned by line
status, in one pass: ``status=good`` is the typed table and ``status=bad`` the
quarantine of lines that do not parse.  Later steps read the typed table back,
so the raw text is parsed once however many results are derived from it.  All
output goes to a fresh folder under the shared checkpoint folder (see
:mod:`tessera.plans.storage`); a job returns its main result read back from
what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec, rejection_reason
from tessera.operators import density as dens
from tessera.operators import grid as grid_ops
from tessera.operators import transactions as tx
from tessera.plans import tables
from tessera.plans.grid_queries import COARSE, FINE, TOP_K
from tessera.plans.storage import new_work_dir
from tessera.sources.files import read_numbered_lines
from tessera.sources.grid_specs import load_specs
from tessera.sources.raw_lines import BAD, EMPTY, GOOD, HEADER, PURCHASE_FIELDS, parse_point_lines, parse_purchase_lines
from tessera.sources.tables import read_table

LINE_KEYS = ["file_name", "line_no"]


@dataclass(frozen=True)
class Ingested:
    """Where an ingest wrote its outputs, with readers for them."""

    root: str
    typed: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def _write_parsed(parsed: DataFrame, root: str, by: tuple[str, ...] = ("status",)) -> DataFrame:
    """Write the parse once, partitioned by status; the raw text is kept only for bad lines."""
    path = f"{root}/parsed"
    slim = parsed.withColumn("line", F.when(F.col("status") == BAD, F.col("line")))
    slim.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return parsed.sparkSession.read.parquet(path)


def _line_counts(parsed: DataFrame) -> DataFrame:
    status = F.col("status")
    return parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(status == GOOD).cast("long").alias("accepted"),
        F.count_if((status == EMPTY) | (status == HEADER)).cast("long").alias("skipped"),
        F.count_if(status == BAD).cast("long").alias("quarantined"),
        F.count_if(status == OUT_OF_RANGE).cast("long").alias("out_of_range"),
    )


def business_day(file_name: Column) -> Column:
    """The date after ``dt=`` in a landed file's name; null if there is none."""
    return F.regexp_extract(file_name, r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def ingest_purchase_lines_job(lines: DataFrame, root: str, by_day: bool = False) -> Ingested:
    """Type transaction lines by position; quarantine bad ones; report line counts.

    ``by_day`` also partitions what is written by the ``day`` of the files' names.
    """
    parsed = parse_purchase_lines(lines.select("file_name", "line_no", "line"))
    if by_day:
        written = _write_parsed(parsed.withColumn("day", business_day(F.col("file_name"))), root, ("status", "day"))
    else:
        written = _write_parsed(parsed, root)
    typed = written.filter(F.col("status") == GOOD).select(*LINE_KEYS, *PURCHASE_FIELDS, "amount_text")
    quarantine = written.filter(F.col("status") == BAD).select(*LINE_KEYS, "line", "reason")
    counts = tables.write_table(_line_counts(written), f"{root}/counts")
    return Ingested(root, typed, quarantine, counts)


OUT_OF_RANGE = "out_of_range"


def ingest_point_lines_job(lines: DataFrame, root: str, spec: GridSpec | None = None) -> Ingested:
    """Type point lines (header skipped) to 32-bit ``x, y``; quarantine bad ones.

    With a grid ``spec``, good points the grid cannot place get status
    ``out_of_range`` (and their ``reason``) in the same write, so rejecting them
    costs no extra pass over the data; ``typed`` then holds placeable points only.
    """
    parsed = parse_point_lines(lines.select("file_name", "line_no", "line"))
    if spec is not None:
        reason = rejection_reason(F.col("x"), F.col("y"), spec.dims())
        off_grid = (F.col("status") == GOOD) & reason.isNotNull()
        parsed = parsed.withColumn("reason", F.when(off_grid, reason)).withColumn(
            "status", F.when(off_grid, F.lit(OUT_OF_RANGE)).otherwise(F.col("status"))
        )
    written = _write_parsed(parsed, root)
    typed = written.filter(F.col("status") == GOOD).select(*LINE_KEYS, "x", "y")
    quarantine = written.filter(F.col("status") == BAD).select(*LINE_KEYS, "line")
    counts = tables.write_table(_line_counts(written), f"{root}/counts")
    return Ingested(root, typed, quarantine, counts)


def ingest_purchase_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the good transaction lines (quarantine and counts written alongside)."""
    job = ingest_purchase_lines_job(read_table(spark, base, "purchase_lines"), new_work_dir(spark, "ingest_purchases"))
    return job.typed.select(*LINE_KEYS, *PURCHASE_FIELDS)


def ingest_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed points of the good point lines (quarantine and counts written alongside)."""
    job = ingest_point_lines_job(read_table(spark, base, "point_lines"), new_work_dir(spark, "ingest_points"))
    return job.typed.select(*LINE_KEYS, "x", "y")


def ingest_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined transaction lines per reason: how many, and in how many files."""
    parsed = parse_purchase_lines(read_table(spark, base, "purchase_lines").select("file_name", "line_no", "line"))
    bad = parsed.filter(F.col("status") == BAD)
    return bad.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
    )


def transaction_job_run(lines: DataFrame, root: str, by_day: bool = False) -> dict[str, DataFrame]:
    """The transaction job: parse, count, T1 to T5, and the low-share customers (T6).

    Every result is written as a table under ``root``; the returned readers are
    keyed ``count, t1, t2, t3, t4, t5, t6``.
    """
    ingested = ingest_purchase_lines_job(lines, f"{root}/ingest", by_day)
    rows = ingested.typed.select(*PURCHASE_FIELDS)
    out = {"count": tables.write_table(rows.agg(F.count(F.lit(1)).alias("row_count")), f"{root}/count")}
    # T4 is a subset of T1, and T2 an aggregate of it: both read the written T1.
    out["t1"] = tables.write_table(tx.at_least(rows, tx.LOW), f"{root}/t1")
    out["t2"] = tables.write_table(tx.amount_stats(out["t1"]).drop("n"), f"{root}/t2")
    out["t4"] = tables.write_table(tx.at_least(out["t1"], tx.HIGH), f"{root}/t4")
    # T3, T5 and T6 all come from one per-customer aggregate, one row per customer.
    per_customer = tables.write_table(
        out["t1"]
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("transactions_count_t3"),
            F.count_if(F.col("transaction_amount") >= F.lit(tx.HIGH)).cast("long").alias("transactions_count_t5"),
        ),
        f"{root}/per_customer",
    )
    t3, t5 = F.col("transactions_count_t3"), F.col("transactions_count_t5")
    out["t3"] = tables.write_table(per_customer.select("cust_id", "transactions_count_t3"), f"{root}/t3")
    out["t5"] = tables.write_table(per_customer.filter(t5 > 0).select("cust_id", "transactions_count_t5"), f"{root}/t5")
    low_share = per_customer.filter(F.col("cust_id").isNotNull() & (t5 >= 1) & (t5 * tx.FACTOR < t3))
    out["t6"] = tables.write_table(low_share.select("cust_id"), f"{root}/t6")
    return out


def transaction_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the transaction job over the landed transaction lines and return T6."""
    out = transaction_job_run(read_table(spark, base, "purchase_lines"), new_work_dir(spark, "transaction_job"))
    return out["t6"]


def transaction_files_job(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run the transaction job over the text files below ``folder`` and report each business day.

    Typed lines, quarantine and all results of the job are written under ``root``.
    One row per day named by the files: files, lines by status, and over the good
    lines the sales, the purchases at either threshold and the customers.
    """
    transaction_job_run(read_numbered_lines(spark, folder), root, by_day=True)
    status, amount = F.col("status"), F.col("transaction_amount")
    days = (
        spark.read.parquet(f"{root}/ingest/parsed")
        .groupBy(F.col("day").cast("date").alias("day"))
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(status == EMPTY).alias("n_empty"),
            F.count_if(status == GOOD).alias("n_good"),
            F.count_if(status == BAD).alias("n_bad"),
            F.sum(F.when(status == GOOD, amount)).alias("total_amount"),
            F.count_if((status == GOOD) & (amount >= tx.LOW)).alias("n_at_least_200"),
            F.count_if((status == GOOD) & (amount >= tx.HIGH)).alias("n_at_least_600"),
            F.count_distinct(F.when(status == GOOD, F.col("cust_id"))).alias("n_customers"),
        )
    )
    return tables.write_table(days, f"{root}/days")


def grid_job_run(lines: DataFrame, spec: GridSpec, root: str, style: str, k: int = TOP_K) -> dict[str, DataFrame]:
    """The grid job: parse point lines, bin, score, and write the top-``k`` report.

    Points outside the binning domain are rejected with their reason in the same
    write as the parse (status ``out_of_range``), next to the unparsable lines.  ``style`` is ``slash`` (aligned ``/``-joined
    neighbour lists with four-place RDIs) or ``pairs`` (``List({label:rdi})``).
    """
    ingested = ingest_point_lines_job(lines, f"{root}/ingest", spec)
    written = ingested.typed.sparkSession.read.parquet(f"{root}/ingest/parsed")
    rejected = written.filter(F.col("status") == OUT_OF_RANGE).select(*LINE_KEYS, "x", "y", "reason")
    placed = grid_ops.assign_cells(ingested.typed, spec, on_invalid="drop")
    scored = dens.relative_density(grid_ops.cell_counts(placed), spec)
    top = dens.hotspots(scored, k).select("cell_id", "cx", "cy", "rdi", "rank")
    edges = dens.neighbour_edges(top, scored, spec)
    if style == "slash":
        report = dens.render_slash_report(edges)
    else:
        report = dens.render_pairs_report(edges)
    return {
        "quarantine": ingested.quarantine,
        "rejected": rejected,
        "report": tables.write_table(report, f"{root}/report"),
    }


def hotspot_files_job(spark: SparkSession, folder: str, root: str, spec: GridSpec = COARSE, style: str = "slash") -> DataFrame:
    """Run the grid job over the text files of points below ``folder`` and return its report.

    Each file begins with a header line.  Typed points, rejected lines and the report
    are written under ``root``.
    """
    return grid_job_run(read_numbered_lines(spark, folder), spec, root, style)["report"]


def _spec(spark: SparkSession, base: str, spec_id: int, fallback: GridSpec) -> GridSpec:
    for s in load_specs(read_table(spark, base, "grid_specs")):
        if s.spec_id == spec_id:
            return s.grid
    return fallback


def grid_hotspot_job(spark: SparkSession, base: str) -> DataFrame:
    """The coarse grid job from landed point files: the top 50 with aligned neighbour RDIs."""
    spec = _spec(spark, base, 1, COARSE)
    out = grid_job_run(read_table(spark, base, "point_lines"), spec, new_work_dir(spark, "grid_job"), "slash")
    return out["report"].select("label", "rdi", "neighbours", "neighbours_rdi")


def grid_hotspot_job_fine(spark: SparkSession, base: str) -> DataFrame:
    """The fine grid job from landed point files: the top 50 with labelled neighbour RDIs."""
    spec = _spec(spark, base, 2, FINE)
    out = grid_job_run(read_table(spark, base, "point_lines"), spec, new_work_dir(spark, "grid_job_fine"), "pairs")
    return out["report"].select("label", "rdi", "text")


def amount_stats_t2_lexical(spark: SparkSession, base: str) -> DataFrame:
    """T2 over the landed lines with minimum and maximum taken on the amount text as written."""
    parsed = parse_purchase_lines(read_table(spark, base, "purchase_lines").select("file_name", "line_no", "line"))
    t1 = tx.at_least(parsed.filter(F.col("status") == GOOD), tx.LOW)
    stats = tx.amount_stats(t1, extrema="lexical", text="amount_text")
    return stats.select(
        "num_of_items",
        "n",
        "total_transaction_amount",
        F.col("min_amount").alias("min_text"),
        F.col("max_amount").alias("max_text"),
    )
