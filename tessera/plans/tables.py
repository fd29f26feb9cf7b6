"""Tables written by jobs: plain Parquet outputs and keyed logs.

:func:`write_table` writes a job's result once, to a fresh path.

:class:`BatchLog` is an append-only table of numbered batches.  Each batch is
written under ``batch_id=<n>/attempt=<uuid>``; an attempt counts once Spark's
commit protocol has written its ``_SUCCESS`` marker, and a batch that already
has a committed attempt is not written again.  A replayed micro-batch is
therefore harmless, nothing is ever deleted or overwritten, and a reader never
sees a half-written batch.

:class:`UpsertLog` is a keyed current table on top of it: every batch appends
the new versions of the keys it touched, and the current table is the latest
version of each key.  A merge writes only what arrived, however large the table
grows, and :meth:`UpsertLog.compact` snapshots the current table so that reads
stay proportional to the table rather than to its history.  Streams and batch
upserts share it.

:class:`TallyLog` does the same for figures that every batch adds to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a fresh ``path`` and return a reader of it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


BATCH = "batch_id"


class BatchLog:
    """An append-only table of micro-batch outputs with at most one committed copy per batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed_paths(self, spark: SparkSession) -> dict[int, str]:
        """The committed attempt of every batch written so far."""
        fs, jvm = self._fs(spark)
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        out: dict[int, str] = {}
        if not fs.exists(root):
            return out
        for batch in fs.listStatus(root):
            name = batch.getPath().getName()
            if not (batch.isDirectory() and name.startswith(f"{BATCH}=")):
                continue
            for attempt in fs.listStatus(batch.getPath()):
                marker = jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
                if attempt.isDirectory() and fs.exists(marker):
                    out[int(name.split("=", 1)[1])] = attempt.getPath().toString()
                    break
        return out

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        fs, jvm = self._fs(spark)
        batch_dir = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{BATCH}={batch_id}")
        if not fs.exists(batch_dir):
            return False
        for attempt in fs.listStatus(batch_dir):
            if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                return True
        return False

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows unless that batch is already committed."""
        if self.is_committed(df.sparkSession, batch_id):
            return
        path = f"{self.root}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}"
        df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)

    def newest(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The rows of the last batch alone, for outputs that each batch writes anew."""
        batches = self.committed_paths(spark)
        return spark.read.schema(schema).parquet(batches[max(batches)]) if batches else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Every committed row, with its ``batch_id``."""
        full = schema if BATCH in schema.fieldNames() else StructType([*schema.fields, StructField(BATCH, LongType())])
        paths = sorted(self.committed_paths(spark).values())
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(*paths)


class UpsertLog:
    """A keyed current table kept as a log of per-batch new versions.

    ``order`` decides which version of a key is current: by default the later
    batch, or the greatest value of a column such as a load time, so an old
    version arriving late never replaces a newer one.

    :meth:`compact` writes the current table as a snapshot covering every batch
    so far; readers then start from the newest snapshot and add only the later
    batches, so reading stays proportional to the table rather than to the
    stream's history.  Older snapshots and batches are left in place.
    """

    def __init__(self, root: str, key: list[str], order: str | None = None):
        self.root = root.rstrip("/")
        self.log = BatchLog(root)
        self.snapshots = BatchLog(f"{self.root}/_snapshots")
        self.key = key
        self.order = order

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.log.write(df, batch_id)

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next batch and return its number (one writer at a time)."""
        batches = self.log.committed_paths(df.sparkSession)
        batch_id = max(batches) + 1 if batches else 0
        self.log.write(df, batch_id)
        return batch_id

    def _latest(self, rows: DataFrame, schema: StructType) -> DataFrame:
        lead = [F.col(self.order).desc()] if self.order else []
        w = Window.partitionBy(*self.key).orderBy(*lead, F.col(BATCH).desc())
        latest = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        return latest.select(*schema.fieldNames(), BATCH)

    def _rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        snaps = self.snapshots.committed_paths(spark)
        batches = self.log.committed_paths(spark)
        full = StructType([*schema.fields, StructField(BATCH, LongType())])
        if not snaps:
            return self.log.read(spark, schema)
        upto = max(snaps)
        later = sorted(p for b, p in batches.items() if b > upto)
        base = spark.read.schema(full).parquet(snaps[upto])
        if not later:
            return base
        return base.unionByName(spark.read.schema(full).parquet(*later))

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest version of every key."""
        return self._latest(self._rows(spark, schema), schema).select(*schema.fieldNames())

    def batches_since_snapshot(self, spark: SparkSession) -> int:
        snaps = self.snapshots.committed_paths(spark)
        upto = max(snaps) if snaps else -1
        return sum(1 for b in self.log.committed_paths(spark) if b > upto)

    def compact(self, spark: SparkSession, schema: StructType) -> None:
        """Snapshot the current table as of the newest committed batch."""
        batches = self.log.committed_paths(spark)
        if not batches:
            return
        upto = max(batches)
        current = self._latest(self._rows(spark, schema), schema).drop(BATCH)
        self.snapshots.write(current, upto)


class TallyLog(UpsertLog):
    """A keyed table of figures that each batch adds to, kept as the figures of every batch by itself.

    The current table adds them up, so a batch is counted without reading what is there, and
    one that is replayed counts once.  Columns named in ``least`` or ``most`` keep
    their smallest or greatest value instead of a sum.
    """

    def __init__(self, root: str, key: list[str], least: tuple[str, ...] = (), most: tuple[str, ...] = ()):
        super().__init__(root, key)
        self.ways = {**dict.fromkeys(least, F.min), **dict.fromkeys(most, F.max)}

    def _latest(self, rows: DataFrame, schema: StructType) -> DataFrame:
        figures = [f for f in schema.fields if f.name not in self.key]
        return rows.groupBy(*self.key).agg(*(self.ways.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in figures))
