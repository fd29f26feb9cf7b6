"""Text-line queries over ``purchase_lines`` and the integer collection ``int_values``.

Each ``purchase_lines`` row is one line of a landed file, identified by
``(file_name, line_no)``; file order is by file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_fields
from tessera.operators import lines as ln
from tessera.operators.sketches import approx_distinct
from tessera.sources.tables import read_table

LINE_KEYS = ["file_name", "line_no"]

# Length filter: keep lines longer than this many characters.
MIN_LENGTH = 20

# The end-of-file marker line dropped by the exclusion filter.
EOF_MARKER = "#eof"

HEAD_ROWS = 10


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchase_lines").select("file_name", "line_no", "line")


def file_order():
    return [F.col("file_name").asc(), F.col("line_no").asc()]


def lines_longer_than(spark: SparkSession, base: str) -> DataFrame:
    """Lines longer than 20 characters."""
    return ln.longer_than(_lines(spark, base), MIN_LENGTH)


def lines_excluding(spark: SparkSession, base: str) -> DataFrame:
    """Lines other than the end-of-file marker."""
    return ln.excluding(_lines(spark, base), EOF_MARKER)


def line_fields(spark: SparkSession, base: str) -> DataFrame:
    """The comma-separated fields of every line."""
    return ln.with_fields(_lines(spark, base)).select(*LINE_KEYS, "fields")


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per field of every line, with its position."""
    return ln.tokens(_lines(spark, base), LINE_KEYS).select(*LINE_KEYS, "pos", "token")


def line_leading_fields(spark: SparkSession, base: str) -> DataFrame:
    """The first three fields of every line, apart and joined."""
    df = _lines(spark, base)
    return df.select(*LINE_KEYS, *ln.leading_fields(split_fields(F.col("line"))))


def distinct_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The distinct field values over all lines."""
    return ln.distinct_values(ln.tokens(_lines(spark, base), []), "token")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each field value occurs over all lines."""
    return ln.value_counts(ln.tokens(_lines(spark, base), []), "token")


def approx_distinct_tokens(spark: SparkSession, base: str) -> DataFrame:
    """An estimate of the number of distinct field values (HyperLogLog++, 1% relative SD)."""
    return approx_distinct(ln.tokens(_lines(spark, base), []), "token", 0.01, "distinct_tokens")


def lines_head(spark: SparkSession, base: str) -> DataFrame:
    """The first ten lines in file order."""
    return ln.head(_lines(spark, base), file_order(), HEAD_ROWS, "pos").select("pos", "file_name", "line_no", "line")


def line_basics_job(spark: SparkSession, base: str) -> DataFrame:
    """The first ten lines in file order, each with its leading three fields."""
    first = ln.head(_lines(spark, base), file_order(), HEAD_ROWS, "pos")
    return first.select("pos", *ln.leading_fields(split_fields(F.col("line")))[:3])


def _values(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "int_values").select("pos", "value")


def int_values_distinct(spark: SparkSession, base: str) -> DataFrame:
    """The distinct values of the integer collection."""
    return ln.distinct_values(_values(spark, base), "value")


def int_values_take(spark: SparkSession, base: str) -> DataFrame:
    """The first ten elements of the collection by position; ``n = 1`` is its first element."""
    first = ln.head(_values(spark, base), [F.col("pos").asc()], HEAD_ROWS, "n")
    return first.select("n", "pos", "value")
