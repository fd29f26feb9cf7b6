"""Movements of devices between cells, along their readings in order of time.

A window over a device's whole track would sort a dominant device in one task.  Tracks are
cut into hours instead.  Moves inside an hour come from a window over device and hour.
The last cell of each hour is then carried on to the first reading of the device's next one,
over one row for each hour in which it sent anything.  The number of tasks grows with the
readings, so the memory of each does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec
from tessera.operators.grid import assign_cells
from tessera.operators.ordering import task_count

#: Readings that one task sorts on average.
TASK_ROWS = 500_000


def cell_flows(points: DataFrame, spec: GridSpec) -> DataFrame:
    """``from_cell, to_cell, n_moves, n_devices`` for every two cells that a device moved between.

    A move is two consecutive placed readings of one device in different cells.  Readings are
    ordered by ``recorded_at``, then ``point_id``; rows of equal ``point_id`` are one reading.
    """
    tasks = task_count(points, TASK_ROWS)
    placed = assign_cells(points.select("point_id", "source_id", "recorded_at", "x", "y"), spec, on_invalid="drop")
    placed = placed.select("point_id", "source_id", "recorded_at", "cell_id")
    readings = placed.repartition(tasks, "point_id").dropDuplicates(["point_id"])
    hour = F.floor(F.unix_micros("recorded_at") / 3_600_000_000).alias("hour")
    track = readings.select("source_id", hour, F.struct("recorded_at", "point_id").alias("at"), F.col("cell_id").alias("to_cell"))
    track = track.repartition(tasks, "source_id", "hour")
    within = Window.partitionBy("source_id", "hour").orderBy("at")
    steps = track.withColumn("from_cell", F.lag("to_cell").over(within))
    hours = track.groupBy("source_id", "hour").agg(
        F.min_by("to_cell", "at").alias("to_cell"), F.max_by("to_cell", "at").alias("last_cell")
    )
    carried = hours.withColumn("from_cell", F.lag("last_cell").over(Window.partitionBy("source_id").orderBy("hour")))
    moves = [df.select("source_id", "from_cell", "to_cell").filter("from_cell != to_cell") for df in (steps, carried)]
    made = moves[0].unionByName(moves[1]).repartition(tasks, "from_cell", "to_cell", "source_id")
    by_device = made.groupBy("from_cell", "to_cell", "source_id").agg(F.count("*").alias("n"))
    return by_device.groupBy("from_cell", "to_cell").agg(F.sum("n").alias("n_moves"), F.count("*").alias("n_devices"))
