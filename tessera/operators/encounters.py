"""Devices that were near each other at the same time.

Space is cut into boxes twice as wide as the reach of an encounter, time into spans four times as
long as it, which makes fewer copies.  A reading of the lesser device stands in its own box alone,
one of the greater device in every box that its reach touches: two in each direction of space, one or
two in time.  So each pair of near readings meets in exactly one box, whatever borders lie between
them.  Boxes with many readings are split into parts, and no task has to compare more than one part
of a box.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import new_work_dir
from tessera.plans.tables import write_table

#: Readings of a box that are compared as one part.
PART_ROWS = 4096
_FAR = 1e12


def _within(a: Column, b: Column, reach: float) -> Column:
    """Whether two 32-bit coordinates differ by at most ``reach``, exactly.

    Of a difference and the two sums it can be written as, at least one is free of rounding
    when it matters, and rounding never turns a true comparison false.
    """

    def at_most(less: Column, more: Column) -> Column:
        return (more - less <= reach) & (more - reach <= less) & (less + reach >= more)

    return at_most(a, b) & at_most(b, a)


def _box(v: Column, side: float) -> Column:
    """The box of a value along one axis; values beyond all reason share the outermost ones."""
    return F.floor(F.greatest(F.least(v / side, F.lit(_FAR)), F.lit(-_FAR)))


def encounters(points: DataFrame, reach: float = 50.0, seconds: int = 300, part_rows: int = PART_ROWS) -> DataFrame:
    """``source_a, source_b, n_encounters, first_at`` for each two devices with near readings.

    Two readings are near if neither their ``x`` nor their ``y`` differ by more than ``reach`` and
    their ``recorded_at`` not by more than ``seconds``.  Readings without finite coordinates
    take no part, and rows of equal ``point_id`` are one reading.
    """
    spark = points.sparkSession
    folder = new_work_dir(spark, "encounters")
    finite = F.abs("x") < float("inf")  # false for NaN, which is the greatest number
    seen = points.filter(finite & (F.abs("y") < float("inf"))).dropDuplicates(["point_id"])
    x, y, t = F.col("x").cast("double"), F.col("y").cast("double"), F.unix_micros("recorded_at")
    micros = seconds * 1_000_000
    # value, reach and side of a box along each axis
    axes = {"bx": (x, reach, 2 * reach), "by": (y, reach, 2 * reach), "bt": (t.cast("double"), float(micros), 4.0 * micros)}
    seen = write_table(seen.select("point_id", "source_id", "x", "y", "recorded_at"), f"{folder}/readings")
    place = x.alias("x"), y.alias("y"), t.alias("t")
    around = (F.sequence(_box(v - r, side), _box(v + r, side)).alias(name) for name, (v, r, side) in axes.items())
    other = seen.select("source_id", *place, *around)
    seen = seen.select("point_id", "source_id", *place, *(_box(v, side).alias(name) for name, (v, _, side) in axes.items()))

    # written as a table, since Spark knows the size of a table and broadcasts only a small one
    boxes = seen.groupBy(*axes).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")).filter("parts > 1")
    crowded = write_table(boxes, f"{folder}/crowded")
    parts = F.coalesce("parts", F.lit(1))
    one = seen.join(crowded, list(axes), "left").withColumn("part", F.pmod(F.xxhash64("point_id"), parts).cast("int"))
    for name in axes:
        other = other.withColumn(name, F.explode(name))
    other = other.join(crowded, list(axes), "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    a, b = one.alias("a"), other.alias("b")
    together = reduce(Column.__and__, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*axes, "part"]))
    near = (
        (F.col("a.source_id") < F.col("b.source_id"))
        & _within(F.col("a.x"), F.col("b.x"), reach)
        & _within(F.col("a.y"), F.col("b.y"), reach)
        & (F.abs(F.col("a.t") - F.col("b.t")) <= micros)
    )
    pairs = a.join(b, together & near)
    return pairs.groupBy(F.col("a.source_id").alias("source_a"), F.col("b.source_id").alias("source_b")).agg(
        F.count("*").alias("n_encounters"), F.timestamp_micros(F.min(F.least("a.t", "b.t"))).alias("first_at")
    )
