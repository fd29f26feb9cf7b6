"""Parsing raw lines of landed comma-separated files into typed rows.

Input is a table of lines, ``file_name, line_no, line``: one row per line of a
landed file.  Each parser returns every input row with a ``status`` -- ``good``,
``empty`` or ``header`` (skipped) or ``bad`` (to quarantine) -- and the typed fields, which
are null unless the line is good.  Keeping all three outcomes in one table lets
a job write typed rows and quarantine in a single pass over the input.

Parsing is regular expressions and casts on Spark columns; nothing runs per row
in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField

GOOD, EMPTY, BAD, HEADER = "good", "empty", "bad", "header"

# Field shapes.  They end with \z, since $ also matches before a final line terminator.
_INTEGER = r"^-?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

PURCHASE_FIELDS = ["trans_id", "cust_id", "transaction_amount", "num_of_items", "description"]


def drop_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def without_skipped(lines: DataFrame, header: bool = False) -> DataFrame:
    """The lines that a parser calls good or bad: neither empty nor, with ``header``, the first of a file.

    Filtering on the parsed ``status`` gives the same lines, but Spark then moves the filter
    below the parser's projections and splits each line again for every use of a field.
    """
    kept = lines.filter(F.coalesce(drop_carriage_return(F.col("line")) != "", F.lit(True)))
    return kept.filter(F.coalesce(F.col("line_no") != 1, F.lit(True))) if header else kept


def split_quoted(line: Column) -> Column:
    """Split on commas outside double quotes, keeping any quotes (see :func:`unquote`).

    Quotes are paired from the left; a last one without a partner opens a quoted
    part that runs to the end.  Between quotes every second part lies outside them:
    only there do commas become line breaks, at which the line, which has none of
    its own, is then split.  The work is linear in the line's length.
    """
    parts = F.transform(
        F.split(line, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part)
    )
    return F.when(line.contains('"'), F.split(F.array_join(parts, '"'), "\n", -1)).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes without them; any other field as it is."""
    wrapped = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(wrapped, F.substring(field, 2, F.length(field) - 2)).otherwise(field)


def _matches(value: Column, pattern: str) -> Column:
    return F.coalesce(value.rlike(pattern), F.lit(False))


def typed_field(text: Column, field: StructField) -> Column:
    """The value of one field of a transaction line, null if it does not parse.

    Ids are plain integers.  Amounts and item counts may have blanks around them, and an amount
    has no more decimal places than its type.  Text stays as it is.
    """
    kind = field.dataType
    if isinstance(kind, StringType):
        return text
    value = text if field.name in ("trans_id", "cust_id") else F.trim(text)
    if isinstance(kind, DecimalType):
        return F.when(_matches(value, rf"^-?[0-9]+(\.[0-9]{{0,{kind.scale}}})?\z"), value.try_cast(kind))
    if isinstance(kind, (IntegerType, LongType)):
        return F.when(_matches(value, _INTEGER), value.try_cast(kind))
    return value.try_cast(kind)


def parse_purchase_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Type headerless transaction lines by position.

    A good line has exactly five fields: an integer ``trans_id``; an integer or
    empty (null) ``cust_id``; an amount that, trimmed of spaces, is a plain
    decimal with at most two places (``decimal(18,2)``); an integer item count
    after trimming (``int``); and any description, kept as is.  Empty lines are
    skipped; every other line is bad.  Adds ``status``, the five typed fields,
    the amount as written, and for bad lines ``reason``: the first check that
    failed, one of ``field_count``, ``trans_id``, ``cust_id``, ``amount`` or
    ``num_of_items``.

    The work is staged in three projections -- fields, typed values, status --
    so each field is unquoted and cast once per line rather than once per use.
    """
    text = drop_carriage_return(F.col(line))
    fields = lines.withColumn("_text", text).withColumn("_fields", split_quoted(F.col("_text")))
    f = F.col("_fields")
    fields = fields.select(
        *lines.columns,
        "_text",
        F.size(f).alias("_n"),
        unquote(F.get(f, 0)).alias("_tid"),
        unquote(F.get(f, 1)).alias("_cid"),
        unquote(F.get(f, 2)).alias("amount_text"),
        unquote(F.get(f, 3)).alias("_items"),
        unquote(F.get(f, 4)).alias("_desc"),
    )
    amount = StructField("transaction_amount", DecimalType(18, 2))
    typed = fields.select(
        *lines.columns,
        "_text",
        "_n",
        "_cid",
        "_desc",
        "amount_text",
        typed_field(F.col("_tid"), StructField("trans_id", LongType())).alias("_trans_id"),
        typed_field(F.col("_cid"), StructField("cust_id", LongType())).alias("_cust_id"),
        typed_field(F.col("amount_text"), amount).alias("_amount"),
        typed_field(F.col("_items"), StructField("num_of_items", IntegerType())).alias("_items_n"),
    )
    cust_ok = (F.col("_cid") == F.lit("")) | F.col("_cust_id").isNotNull()
    reason = (
        F.when(F.col("_n") != 5, F.lit("field_count"))
        .when(F.col("_trans_id").isNull(), F.lit("trans_id"))
        .when(~cust_ok, F.lit("cust_id"))
        .when(F.col("_amount").isNull(), F.lit("amount"))
        .when(F.col("_items_n").isNull(), F.lit("num_of_items"))
    )
    checked = typed.select("*", F.when(F.col("_text") != F.lit(""), reason).alias("reason"))
    status = (
        F.when(F.col("_text") == F.lit(""), F.lit(EMPTY))
        .when(F.col("reason").isNull(), F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )
    staged = checked.withColumn("status", status)
    is_good = F.col("status") == F.lit(GOOD)
    return staged.select(
        *lines.columns,
        "status",
        "reason",
        F.when(is_good, F.col("_trans_id")).alias("trans_id"),
        F.when(is_good, F.col("_cust_id")).alias("cust_id"),
        F.when(is_good, F.col("_amount")).alias("transaction_amount"),
        F.when(is_good, F.col("_items_n")).alias("num_of_items"),
        F.when(is_good, F.col("_desc")).alias("description"),
        F.when(is_good, F.col("amount_text")).alias("amount_text"),
    )


def parse_point_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Type point lines with a header, binding x and y by position.

    Line 1 of every file is a header and is skipped whatever its names.  A good
    line has exactly two comma-separated fields, each, trimmed of spaces, a
    finite number in plain or exponent form; values are stored as the nearest
    32-bit float, and a value beyond the float range is bad.  Adds ``status`` and
    ``x, y``; header lines get status ``header``.
    """
    text = drop_carriage_return(F.col(line))
    f = F.col("_fields")
    xs, ys = F.trim(F.get(f, 0)), F.trim(F.get(f, 1))

    def number(s: Column) -> Column:
        v = F.when(_matches(s, _NUMBER), s.try_cast("float"))
        return F.when(~F.isnan(v) & (F.abs(v) <= F.lit(3.4028234663852886e38)), v)

    x, y = number(xs), number(ys)
    good = (F.size(f) == 2) & x.isNotNull() & y.isNotNull()
    parsed = lines.withColumn("_text", text).withColumn("_fields", F.split(F.col("_text"), ",", -1))
    status = (
        F.when(F.col(line_no) == 1, F.lit(HEADER))
        .when(F.col("_text") == F.lit(""), F.lit(EMPTY))
        .when(good, F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )
    parsed = parsed.withColumn("status", status)
    is_good = F.col("status") == F.lit(GOOD)
    return parsed.select(
        *lines.columns,
        "status",
        F.when(is_good, x).alias("x"),
        F.when(is_good, y).alias("y"),
    )
