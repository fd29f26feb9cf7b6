"""File readers: comma-separated transactions and points, plain text lines, local values.

All readers take explicit schemas, so nothing is inferred from a sample and
the scan can prune columns and push filters.  Fields that do not parse become
null and the row is kept (Spark's permissive mode); use the raw-line parsers in
:mod:`tessera.sources.raw_lines` when bad lines must be quarantined instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.raw_lines import drop_carriage_return, split_quoted, typed_field, unquote

_SIMPLE_AMOUNT = {"double": T.DoubleType(), "float": T.FloatType(), "bigint": T.LongType(), "int": T.IntegerType()}

TRANSACTION_COLUMNS = ["trans_id", "cust_id", "transaction_amount", "num_of_items", "description"]


def transaction_schema(amount_type: str = "decimal(18,2)", typed: bool = True) -> T.StructType:
    """Schema of a headerless transaction file, bound by position.

    ``typed=False`` reads every field as text, as needed to compare amounts as
    written.  The amount type is a parameter: ``199.999`` has too many places for
    ``decimal(18,2)`` and is null there, while a wider scale holds it.
    """
    if not typed:
        return T.StructType([T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS])
    amount = _decimal(amount_type) if amount_type.startswith("decimal") else _SIMPLE_AMOUNT[amount_type]
    return T.StructType(
        [
            T.StructField("trans_id", T.LongType()),
            T.StructField("cust_id", T.LongType()),
            T.StructField("transaction_amount", amount),
            T.StructField("num_of_items", T.IntegerType()),
            T.StructField("description", T.StringType()),
        ]
    )


def _decimal(text: str) -> T.DecimalType:
    precision, scale = text[text.index("(") + 1 : text.index(")")].split(",")
    return T.DecimalType(int(precision), int(scale))


def read_transactions(
    spark: SparkSession, path: str, amount_type: str = "decimal(18,2)", typed: bool = True
) -> DataFrame:
    """Headerless comma-separated transactions, five columns named by position.

    Fields are split, unquoted and typed as :func:`~tessera.sources.raw_lines.parse_purchase_lines`
    does it, so both give the same values for the same line.  Here a field that does not
    parse is null and its row stays.  Missing fields are null, further ones are
    ignored, and empty lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = lines.select(drop_carriage_return(F.col("value")).alias("line")).filter("line != ''").select(
        split_quoted(F.col("line")).alias("fields")
    )
    schema = transaction_schema(amount_type, typed)
    return fields.select(*(typed_field(unquote(F.get("fields", i)), f).alias(f.name) for i, f in enumerate(schema)))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated points with a header line: ``x, y`` as 32-bit floats, bound by position.

    The header names are ignored, so files headed ``y,x`` or ``lon,lat`` still
    give x then y.
    """
    schema = T.StructType([T.StructField("x", T.FloatType()), T.StructField("y", T.FloatType())])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_name, line``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder``: ``file_name, line_no, line``.

    ``file_name`` is the path below the folder and ``line_no`` counts from 1.  Only
    a newline ends a line.  Files are read in blocks by many tasks: a line's number
    is its place in its block plus the lines of the file's blocks before, so no task
    sorts or sees a whole file.  Files whose names begin with ``_`` or ``.`` are not
    read.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return number_lines(with_origin(files), folder)


def with_origin(lines: DataFrame) -> DataFrame:
    """Lines just read from text files as ``path, block, line``: with their file and the block of it they were in."""
    meta = F.col("_metadata")
    return lines.select(
        meta["file_path"].alias("path"), meta["file_block_start"].alias("block"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of lines :func:`with_origin`, in the order in which they were read.

    ``lines`` is read twice and must come out in the same order both times.
    """
    # ids grow by one from line to line inside a task, and so inside a block
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    root = urlsplit(folder).path.rstrip("/") + "/"
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return placed.join(before, ["path", "block"]).select(
        F.substring(path, F.instr(path, root) + len(root), F.length(path)).alias("file_name"),
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"),
        "line",
    )


def from_values(spark: SparkSession, values: Iterable, schema: str | T.StructType) -> DataFrame:
    """A table from local values, for small fixed inputs such as configurations."""
    return spark.createDataFrame(list(values), schema)
