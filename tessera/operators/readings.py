"""Per-device checks over point readings: cell spread and delivery delay.

A single device can send a large share of all rows, so every statistic here is
computed by aggregations that combine map-side before the shuffle: the hot
device's rows collapse to one partial row per task (and per cell) long before
they reach a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec, accepted, cell_id, cell_index

MICROS_PER_SECOND = 1_000_000


def delay_micros(received: str = "received_at", recorded: str = "recorded_at"):
    return F.unix_micros(F.col(received)) - F.unix_micros(F.col(recorded))


def source_cell_spread(points: DataFrame, spec: GridSpec, source: str = "source_id") -> DataFrame:
    """Per device: ``n_rows, n_accepted, n_cells, top_cell``.

    ``top_cell`` is the cell holding most of the device's accepted rows, ties to the
    smaller cell id, null when none is accepted.  Rows are first counted per
    (device, cell) -- unplaceable rows under a null cell -- and the per-device
    figures are taken from those counts, so no device's rows are ever gathered in
    one place.
    """
    dims = spec.dims()
    ok = accepted(F.col("x"), F.col("y"), dims)
    cid = F.when(
        ok,
        cell_id(cell_index(F.col("x"), dims.nx, dims.cell_size), cell_index(F.col("y"), dims.ny, dims.cell_size), dims),
    )
    per_cell = points.select(F.col(source), cid.alias("cell_id")).groupBy(source, "cell_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return spread_of_counts(per_cell, source)


def spread_of_counts(per_cell: DataFrame, source: str = "source_id") -> DataFrame:
    """The per-device figures of :func:`source_cell_spread` from ``source, cell_id, n`` rows."""
    placed = F.col("cell_id").isNotNull()
    busiest = F.when(placed, F.struct("n", -F.col("cell_id")))
    return per_cell.groupBy(source).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(placed, F.col("n"))), F.lit(0)).cast("long").alias("n_accepted"),
        F.count_if(placed).cast("long").alias("n_cells"),
        F.max_by("cell_id", busiest).alias("top_cell"),
    )


def late_readings(points: DataFrame, late_after_seconds: int = 3600, source: str = "source_id") -> DataFrame:
    """Per device with at least one late reading: ``n_rows, n_late, max_delay_seconds``.

    A reading is late when it arrived more than ``late_after_seconds`` after it
    was taken.  The delay is measured in microseconds and truncated to whole
    seconds.
    """
    delay = delay_micros()
    limit = F.lit(late_after_seconds * MICROS_PER_SECOND)
    return (
        points.groupBy(source)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > limit).cast("long").alias("n_late"),
            F.call_function("div", F.max(delay), F.lit(MICROS_PER_SECOND)).alias("max_delay_seconds"),
        )
        .filter(F.col("n_late") > 0)
    )


def longest_gaps(
    points: DataFrame, source: str = "source_id", ts: str = "recorded_at", bucket_seconds: int = 3600
) -> DataFrame:
    """Per device: ``n_rows`` and ``max_gap_seconds``, the longest wait between consecutive readings.

    A window over each device's whole timeline would sort a dominant device in
    a single task.  Instead the timeline is cut into buckets of
    ``bucket_seconds``: gaps inside a bucket come from a window over
    (device, bucket), and gaps across buckets from each bucket's first and last
    reading, ordered over the buckets of a device (at most one row per bucket).
    The gap is measured in microseconds and truncated to whole seconds; a device
    with a single reading has a null gap.
    """
    micros = F.unix_micros(F.col(ts))
    span = F.lit(bucket_seconds * MICROS_PER_SECOND)
    rows = points.select(F.col(source), micros.alias("_t")).filter(F.col("_t").isNotNull())
    rows = rows.withColumn("_b", F.floor(F.col("_t") / span).cast("long"))
    inner_w = Window.partitionBy(source, "_b").orderBy("_t")
    inner = rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(inner_w))
    per_bucket = inner.groupBy(source, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max("_gap").alias("_inner_gap"),
    )
    across_w = Window.partitionBy(source).orderBy("_b")
    bridged = per_bucket.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(across_w))
    return bridged.groupBy(source).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.call_function("div", F.greatest(F.max("_inner_gap"), F.max("_cross_gap")), F.lit(MICROS_PER_SECOND)).alias(
            "max_gap_seconds"
        ),
    )
