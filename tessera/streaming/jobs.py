"""Streaming jobs over files landing in a folder.

Each job reads its landing folder with Spark's file stream source (oldest file
first, a bounded number of files per micro-batch), applies the same operators
as the batch queries, and writes through an exactly-once sink (see
:mod:`tessera.plans.tables`).  Progress -- source offsets and aggregation
state -- lives in a checkpoint folder, so a job stopped at any point resumes
where it left off: no file is skipped and none is applied twice.

Aggregations keep their running values in Spark's state store and emit, per
micro-batch, the keys whose values changed (update mode); the sink keeps the
latest value of each key.  Windows of time, and rankings over text files, are counted batch by
batch instead, and the counts are added up on reading.  Where lateness matters, the rule is
applied to each row by its own two times, and rejected rows go to a side table.  No
watermark on the time of an event decides anything, so one device with a wrong clock
costs no other reading.

``run`` processes everything that has landed so far and returns; call it again
as more files land.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from tessera.functions.grid import GridSpec, rejection_reason
from tessera.functions.timefmt import utc_day
from tessera.operators import density as dens
from tessera.operators import grid as grid_ops
from tessera.operators import transactions as tx
from tessera.operators.deliveries import latest_per_key
from tessera.operators.readings import delay_micros
from tessera.plans.tables import BATCH, BatchLog, TallyLog, UpsertLog
from tessera.sources.files import number_lines, with_origin
from tessera.sources.raw_lines import BAD, GOOD, PURCHASE_FIELDS, parse_point_lines, parse_purchase_lines, without_skipped

LINE_KEYS = ["file_name", "line_no"]
LINE_SCHEMA = StructType().add("file_name", "string").add("line_no", "long").add("line", "string")
PURCHASE_SCHEMA = (
    StructType()
    .add("trans_id", "long")
    .add("cust_id", "long")
    .add("transaction_amount", DecimalType(18, 2))
    .add("num_of_items", "integer")
    .add("description", "string")
)
HOUR = 3_600_000_000


def file_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int = 100) -> DataFrame:
    """Parquet files landing in ``landing`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _start(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _run_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


class _StreamJob:
    """Common plumbing: an output root, a checkpoint root and a landing folder."""

    def __init__(self, landing: str, root: str, schema: StructType, max_files_per_trigger: int = 100):
        self.landing = landing
        self.root = root.rstrip("/")
        self.schema = schema
        self.max_files = max_files_per_trigger

    def stream(self, spark: SparkSession) -> DataFrame:
        return file_stream(spark, self.landing, self.schema, self.max_files)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def queries(self, spark: SparkSession) -> list[StreamingQuery]:
        raise NotImplementedError

    def run(self, spark: SparkSession) -> None:
        """Process every file landed so far, then stop."""
        _run_all(self.queries(spark))


# ---- ingest ---------------------------------------------------------------------


class _LineIngest(_StreamJob):
    """Landing lines, parsed once and appended to one table that is partitioned by how they parsed."""

    fields: StructType

    def parse(self, lines: DataFrame) -> DataFrame:
        """The typed fields and the ``status`` of all lines but those to skip."""
        raise NotImplementedError

    def queries(self, spark):
        parsed = self.parse(self.stream(spark).select("file_name", "line_no", "line"))
        kept = parsed.select(*LINE_KEYS, "line", *self.fields.names, "status")
        sink = kept.writeStream.format("parquet").partitionBy("status").option("checkpointLocation", self.checkpoint("ingest"))
        return [sink.trigger(availableNow=True).start(f"{self.root}/lines")]

    def _lines(self, spark: SparkSession, status: str) -> DataFrame:
        schema = StructType([*LINE_SCHEMA, *self.fields]).add("status", "string")
        return spark.read.schema(schema).parquet(f"{self.root}/lines").filter(F.col("status") == status)

    def result(self, spark: SparkSession) -> DataFrame:
        """The typed rows of all good lines so far."""
        return self._lines(spark, GOOD).select(*LINE_KEYS, *self.fields.names)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The lines that do not parse, with their file and number."""
        return self._lines(spark, BAD).select(*LINE_KEYS, "line")


class PurchaseLineIngest(_LineIngest):
    """Typed transaction rows and quarantined lines from landing line files."""

    fields = PURCHASE_SCHEMA

    def parse(self, lines):
        return parse_purchase_lines(without_skipped(lines))


class PointLineIngest(_LineIngest):
    """Typed 32-bit points and quarantined lines from landing point files (headers skipped)."""

    fields = StructType().add("x", "float").add("y", "float")

    def parse(self, lines):
        return parse_point_lines(without_skipped(lines, header=True))


# ---- stateful aggregations ---------------------------------------------------------


class _UpsertAggregate(_StreamJob):
    """A streaming aggregation whose changed rows are upserted into a keyed table.

    After each run the table is compacted once ``compact_after`` batches have
    accumulated since its last snapshot.
    """

    key: list[str] = []
    out_schema: StructType
    compact_after = 20

    def __init__(self, landing, root, schema, max_files_per_trigger=100):
        super().__init__(landing, root, schema, max_files_per_trigger)
        self.table = UpsertLog(f"{self.root}/current", self.key)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch.select(*self.out_schema.fieldNames()), batch_id)

    def queries(self, spark):
        agg = self.aggregate(self.stream(spark))
        return [_start(agg, self._handle, self.checkpoint("aggregate"), "update")]

    def run(self, spark: SparkSession) -> None:
        super().run(spark)
        if self.table.batches_since_snapshot(spark) >= self.compact_after:
            self.table.compact(spark, self.out_schema)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark, self.out_schema)


class CellCounts(_UpsertAggregate):
    """Per-cell point counts, kept current as readings land."""

    key = ["cell_id"]
    out_schema = StructType().add("cell_id", "long").add("cx", "long").add("cy", "long").add("point_count", "long")

    def __init__(self, landing, root, schema, spec: GridSpec, max_files_per_trigger=100):
        super().__init__(landing, root, schema, max_files_per_trigger)
        self.spec = spec

    def aggregate(self, stream):
        placed = grid_ops.assign_cells(stream.select("x", "y"), self.spec, on_invalid="drop")
        return grid_ops.cell_counts(placed)


class CustomerCounts(_UpsertAggregate):
    """Per customer: purchases of at least 200 and of at least 600, kept current."""

    key = ["cust_id"]
    out_schema = StructType().add("cust_id", "long").add("transactions_count_t3", "long").add("transactions_count_t5", "long")

    def aggregate(self, stream):
        return tx.customer_count_pairs(stream.select("cust_id", "transaction_amount"))


class LowShareCustomers(_UpsertAggregate):
    """The low-share customer list, kept current; customers enter and leave it as rows land."""

    key = ["cust_id"]
    out_schema = StructType([*CustomerCounts.out_schema]).add("member", "boolean")

    def aggregate(self, stream):
        pairs = tx.customer_count_pairs(stream.select("cust_id", "transaction_amount"))
        t3, t5 = F.col("transactions_count_t3"), F.col("transactions_count_t5")
        return pairs.withColumn("member", (t5 >= 1) & (t5 * tx.FACTOR < t3))

    def members(self, spark: SparkSession) -> DataFrame:
        return self.current(spark).filter(F.col("member")).select("cust_id")


# ---- windows of time ----------------------------------------------------------------


class _Windows(_StreamJob):
    """Figures per window of event time, from rows that arrive in order of their arrival time.

    A row counts if it arrived at most ``max_delay`` hours after its event, however wrong the
    event times of other rows are; late rows go to a side table.  A window is final once a row
    that counts has arrived later than its end plus that delay: nothing on time can fall in
    it any more.  It is then written to the table of final windows, once.
    """

    key: list[str] = []
    out_schema: StructType
    event = arrival = ""
    #: Length of a window in hours.
    length = 1
    compact_after = 20

    def __init__(self, landing, root, schema, max_delay_hours: int, max_files_per_trigger=100):
        super().__init__(landing, root, schema, max_files_per_trigger)
        self.max_delay = max_delay_hours
        self.table = TallyLog(f"{self.root}/windows", self.key)
        self.dropped = BatchLog(f"{self.root}/dropped_late")
        self.final = BatchLog(f"{self.root}/final")
        self.clock = BatchLog(f"{self.root}/clock")

    def figures(self, rows: DataFrame) -> DataFrame:
        """The figures of rows that have a ``window_start`` in microseconds, by :attr:`key`."""
        raise NotImplementedError

    def start_of(self) -> Column:
        """The start of a window in microseconds, from the columns of :attr:`out_schema`."""
        raise NotImplementedError

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark, late = batch.sparkSession, delay_micros(self.arrival, self.event) > self.max_delay * HOUR
        rows = batch.persist()
        self.dropped.write(rows.filter(late), batch_id)
        span = self.length * HOUR
        start = F.floor(F.unix_micros(self.event) / span) * span
        self.table.write(self.figures(rows.filter(~late).withColumn("window_start", start)), batch_id)
        self.clock.write(rows.filter(~late).agg(F.max(F.unix_micros(self.arrival)).alias("newest")), batch_id)
        rows.unpersist()
        clock = self.clock.read(spark, StructType().add("newest", "long")).filter(F.col(BATCH) <= batch_id)
        now, before = clock.agg(F.max("newest"), F.max(F.when(F.col(BATCH) < batch_id, F.col("newest")))).first()
        if now is not None:
            closed = self.start_of() + (self.length + self.max_delay) * HOUR
            fresh = (closed <= now) & (F.lit(before is None) | (closed > F.lit(before)))
            self.final.write(self.current(spark).filter(fresh), batch_id)

    def queries(self, spark):
        return [_start(self.stream(spark), self._handle, self.checkpoint("windows"))]

    def run(self, spark: SparkSession) -> None:
        super().run(spark)
        if self.table.batches_since_snapshot(spark) >= self.compact_after:
            self.table.compact(spark, self.out_schema)

    def current(self, spark: SparkSession) -> DataFrame:
        """The figures of every window so far, open ones included."""
        return self.table.current(spark, self.out_schema)

    def closed(self, spark: SparkSession) -> DataFrame:
        """The windows that are final, each once."""
        return self.final.read(spark, self.out_schema).drop(BATCH)

    def dropped_rows(self, spark: SparkSession) -> DataFrame:
        """The rows that arrived too late to count."""
        return self.dropped.read(spark, self.schema).drop(BATCH)


class HourlyCellCounts(_Windows):
    """Readings per cell and hour of recording; those that arrive more than the allowed delay late do not count."""

    key = ["window_start", "cell_id"]
    out_schema = StructType().add("window_start", "timestamp").add("cell_id", "long").add("point_count", "long")
    event, arrival = "recorded_at", "received_at"

    def __init__(self, landing, root, schema, spec: GridSpec, max_delay_hours: int = 2, max_files_per_trigger=100):
        super().__init__(landing, root, schema, max_delay_hours, max_files_per_trigger)
        self.spec = spec

    def figures(self, rows):
        placed = grid_ops.assign_cells(rows, self.spec, on_invalid="drop")
        start = F.timestamp_micros("window_start").alias("window_start")
        return placed.groupBy(start, "cell_id").agg(F.count("*").alias("point_count"))

    def start_of(self):
        return F.unix_micros("window_start")


class DailyAmounts(_Windows):
    """Purchases and their total per UTC day of purchase; records loaded after the allowed delay do not count."""

    key = ["day"]
    out_schema = StructType().add("day", "date").add("n", "long").add("total", DecimalType(28, 2))
    event, arrival = "purchased_at", "loaded_at"
    length = 24

    def __init__(self, landing, root, schema, max_delay_hours: int = 48, max_files_per_trigger=100):
        super().__init__(landing, root, schema, max_delay_hours, max_files_per_trigger)

    def figures(self, rows):
        return rows.groupBy(utc_day(F.col("purchased_at")).alias("day")).agg(
            F.count("*").alias("n"), F.sum("transaction_amount").alias("total")
        )

    def start_of(self):
        return F.unix_date("day").cast("long") * (24 * HOUR)

    def closed_days(self, spark: SparkSession) -> DataFrame:
        """The days that are final, each once."""
        return self.closed(spark)


# ---- text files ----------------------------------------------------------------------


class _TextFiles(_StreamJob):
    """Text files landing in a folder, numbered line by line as the batch reader does it."""

    def __init__(self, landing, root, max_files_per_trigger=100):
        super().__init__(landing, root, LINE_SCHEMA, max_files_per_trigger)

    def stream(self, spark):
        source = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
        return with_origin(source.option("maxFilesPerTrigger", self.max_files).text(self.landing))

    def take(self, lines: DataFrame, batch_id: int) -> None:
        """Handle the numbered lines of one batch."""
        raise NotImplementedError

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        self.take(number_lines(rows, self.landing), batch_id)
        rows.unpersist()

    def queries(self, spark):
        return [_start(self.stream(spark), self._handle, self.checkpoint("files"))]


class PointFileHotspots(_TextFiles):
    """The cells densest relative to their neighbours, kept current while point text files land.

    Every batch adds its own counts per cell and then ranks the cells anew from all counts, so
    no point is read twice.  Lines that do not parse and points that the grid cannot
    place go to a quarantine table with the reason.
    """

    counts_schema = CellCounts.out_schema
    ranking_schema = (
        StructType().add("rank", "integer").add("cell_id", "long").add("point_count", "long").add("neighbour_mean", "long").add("rdi", "double")
    )

    def __init__(self, landing, root, spec: GridSpec, k: int = 50, max_files_per_trigger=100):
        super().__init__(landing, root, max_files_per_trigger)
        self.spec, self.k = spec, k
        self.counts = TallyLog(f"{self.root}/counts", ["cell_id", "cx", "cy"])
        self.quarantine = BatchLog(f"{self.root}/quarantine")
        self.rankings = BatchLog(f"{self.root}/ranking")

    def take(self, lines, batch_id):
        spark = lines.sparkSession
        parsed = parse_point_lines(without_skipped(lines, header=True))
        reason = F.when(F.col("status") == BAD, "unparsable").otherwise(rejection_reason(F.col("x"), F.col("y"), self.spec.dims()))
        checked = parsed.withColumn("reason", reason).persist()
        self.quarantine.write(checked.filter("reason is not null").select(*LINE_SCHEMA.names, "reason"), batch_id)
        placed = grid_ops.assign_cells(checked.filter("reason is null"), self.spec, on_invalid="drop")
        self.counts.write(grid_ops.cell_counts(placed).select(*self.counts_schema.names), batch_id)
        checked.unpersist()
        scored = dens.relative_density(self.counts.current(spark, self.counts_schema), self.spec)
        self.rankings.write(dens.hotspots(scored, self.k).select(*self.ranking_schema.names), batch_id)

    def run(self, spark):
        super().run(spark)
        if self.counts.batches_since_snapshot(spark) >= _Windows.compact_after:
            self.counts.compact(spark, self.counts_schema)

    def ranking(self, spark: SparkSession) -> DataFrame:
        """The ranking after the last batch."""
        return self.rankings.newest(spark, self.ranking_schema)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Lines that were not counted, with their file, number and the reason."""
        return self.quarantine.read(spark, StructType([*LINE_SCHEMA]).add("reason", "string")).drop(BATCH)


class TransactionFiles(_TextFiles):
    """The results of the transaction job, kept current while transaction text files land.

    Typed purchases are appended; the purchases of at least 200 and of at least 600 are parts of
    them.  Statistics per item count and counts per customer are kept as what
    each batch adds.  Lines that do not parse go to a quarantine table.
    """

    stats_schema = (
        StructType()
        .add("num_of_items", "integer")
        .add("n", "long")
        .add("total_transaction_amount", DecimalType(28, 2))
        .add("min_amount", DecimalType(18, 2))
        .add("max_amount", DecimalType(18, 2))
    )

    def __init__(self, landing, root, max_files_per_trigger=100):
        super().__init__(landing, root, max_files_per_trigger)
        self.typed = BatchLog(f"{self.root}/purchases")
        self.quarantine = BatchLog(f"{self.root}/quarantine")
        self.stats = TallyLog(f"{self.root}/stats", ["num_of_items"], least=("min_amount",), most=("max_amount",))
        self.customers = TallyLog(f"{self.root}/customers", ["cust_id"])

    def take(self, lines, batch_id):
        parsed = parse_purchase_lines(lines).persist()
        good, amount = parsed.filter(F.col("status") == GOOD), F.col("transaction_amount")
        self.typed.write(good.select(*LINE_KEYS, *PURCHASE_FIELDS), batch_id)
        self.quarantine.write(parsed.filter(F.col("status") == BAD).select(*LINE_SCHEMA.names), batch_id)
        stats = tx.at_least(good, tx.LOW).groupBy("num_of_items").agg(
            F.count("*").alias("n"), F.sum(amount).alias("total_transaction_amount"),
            F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount"),
        )
        self.stats.write(stats, batch_id)
        pairs = tx.customer_count_pairs(good.select("cust_id", "transaction_amount"))
        self.customers.write(pairs.select(*CustomerCounts.out_schema.names), batch_id)
        parsed.unpersist()

    def run(self, spark):
        super().run(spark)
        for table, schema in ((self.stats, self.stats_schema), (self.customers, CustomerCounts.out_schema)):
            if table.batches_since_snapshot(spark) >= _Windows.compact_after:
                table.compact(spark, schema)

    def purchases(self, spark: SparkSession, least: Decimal | None = None) -> DataFrame:
        """All typed purchases so far, or those of at least ``least``."""
        rows = self.typed.read(spark, StructType([*LINE_SCHEMA[:2], *PURCHASE_SCHEMA])).drop(BATCH)
        return rows if least is None else tx.at_least(rows, least)

    def amount_stats(self, spark: SparkSession) -> DataFrame:
        """Per item count over purchases of at least 200: exact total, average, minimum and maximum."""
        average = F.col("total_transaction_amount").cast("double") / F.col("n")
        return self.stats.current(spark, self.stats_schema).select(
            "num_of_items", "total_transaction_amount", average.alias("amount_average"), "min_amount", "max_amount"
        )

    def customer_counts(self, spark: SparkSession) -> DataFrame:
        """Per customer, purchases of at least 200 and of at least 600."""
        return self.customers.current(spark, CustomerCounts.out_schema)

    def low_share_customers(self, spark: SparkSession) -> DataFrame:
        """Customers whose purchases of 600 or more, times 5, are fewer than those of 200 or more."""
        t3, t5 = F.col("transactions_count_t3"), F.col("transactions_count_t5")
        low = (t5 >= 1) & (t5 * tx.FACTOR < t3) & F.col("cust_id").isNotNull()
        return self.customer_counts(spark).filter(low).select("cust_id")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The lines that do not parse, with their file and number."""
        return self.quarantine.read(spark, LINE_SCHEMA).drop(BATCH)


# ---- deliveries ----------------------------------------------------------------------


class LatestPurchases(_StreamJob):
    """The current purchase table: per transaction, the delivery with the greatest load time."""

    def __init__(self, landing, root, schema, max_files_per_trigger=100):
        super().__init__(landing, root, schema, max_files_per_trigger)
        self.table = UpsertLog(f"{self.root}/current", ["trans_id"], order="loaded_at")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(latest_per_key(batch, "trans_id", "loaded_at"), batch_id)

    def queries(self, spark):
        return [_start(self.stream(spark), self._handle, self.checkpoint("upsert"))]

    def run(self, spark: SparkSession) -> None:
        super().run(spark)
        if self.table.batches_since_snapshot(spark) >= _UpsertAggregate.compact_after:
            self.table.compact(spark, self.schema)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark, self.schema)


__all__ = [
    "CellCounts",
    "CustomerCounts",
    "DailyAmounts",
    "HourlyCellCounts",
    "LatestPurchases",
    "LowShareCustomers",
    "PointFileHotspots",
    "PointLineIngest",
    "PurchaseLineIngest",
    "TransactionFiles",
    "file_stream",
]
