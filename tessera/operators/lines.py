"""Text-line operators: length and equality filters, comma splitting, tokens and heads.

Splitting follows the classic split-on-every-comma rule (no quoting, trailing
empty fields dropped; see :func:`tessera.functions.text.split_fields`).  Text is
compared exactly: case, spaces, carriage returns and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_fields
from tessera.operators.ranking import top_k


def longer_than(df: DataFrame, n: int, line: str = "line") -> DataFrame:
    """Lines of more than ``n`` characters (Unicode code points)."""
    return df.filter(F.length(F.col(line)) > n)


def excluding(df: DataFrame, value: str, line: str = "line") -> DataFrame:
    """Lines not exactly equal to ``value``; null lines are kept."""
    return df.filter(~F.col(line).eqNullSafe(F.lit(value)))


def with_fields(df: DataFrame, line: str = "line", name: str = "fields") -> DataFrame:
    """Adds the comma-separated fields of each line as an array."""
    return df.withColumn(name, split_fields(F.col(line)))


def tokens(df: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """One row per field of every line: ``keys + pos, token``, ``pos`` from 1."""
    fields = split_fields(F.col(line))
    return df.select(*keys, F.posexplode(fields).alias("pos", "token")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def leading_fields(fields: Column, n: int = 3) -> list[Column]:
    """The first ``n`` fields (null where missing) and ``leading``, those that exist joined by commas."""
    cols = [F.get(fields, i).alias(f"f{i}") for i in range(n)]
    cols.append(F.array_join(F.slice(fields, 1, n), ",").alias("leading"))
    return cols


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column; a null is one value."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Occurrences of each value of one column."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def head(df: DataFrame, order: list[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered 1..n in ``name``."""
    return top_k(df, order, n, name)
