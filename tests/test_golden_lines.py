"""Hand-computed text-line cases and the raw-line parsers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import split_fields
from tessera.operators import lines as ln
from tessera.sources.raw_lines import parse_point_lines, parse_purchase_lines


@pytest.mark.parametrize(
    "line,fields",
    [("a,b,c,d", ["a", "b", "c", "d"]), ("a,,c", ["a", "", "c"]), ("a,b,,", ["a", "b"]), (",a", ["", "a"]), ("", [""]), (",,", [])],
)
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields(F.col("line"))).first()[0] == fields


def test_length_filter_boundary(spark):
    df = spark.createDataFrame([("x" * 20,), ("x" * 21,), ("ü" * 21,), ("x" * 19 + "\r",)], "line string")
    assert sorted(len(r.line) for r in ln.longer_than(df, 20).collect()) == [21, 21]


def test_excluding_is_exact(spark):
    df = spark.createDataFrame([("#eof",), ("#eof\r",), (" #eof",), ("#EOF",)], "line string")
    assert sorted(r.line for r in ln.excluding(df, "#eof").collect()) == sorted(["#eof\r", " #eof", "#EOF"])


def test_tokens_and_leading_fields(spark):
    df = spark.createDataFrame([(1, "a,b,,"), (2, ""), (3, ",,"), (4, "p,q,r,s")], "id int, line string")
    toks = sorted((r.id, r.pos, r.token) for r in ln.tokens(df, ["id"]).collect())
    assert toks == [(1, 1, "a"), (1, 2, "b"), (2, 1, ""), (4, 1, "p"), (4, 2, "q"), (4, 3, "r"), (4, 4, "s")]
    lead = {r.id: tuple(r)[1:] for r in df.select("id", *ln.leading_fields(split_fields(F.col("line")))).collect()}
    assert lead[1] == ("a", "b", None, "a,b")
    assert lead[2] == ("", None, None, "")
    assert lead[3] == (None, None, None, "")
    assert lead[4] == ("p", "q", "r", "p,q,r")


def test_head_is_ordered(spark):
    df = spark.createDataFrame([(i, 100 - i) for i in range(100)], "pos long, value int").repartition(7)
    first = ln.head(df, [F.col("pos").asc()], 10, "n").orderBy("n").collect()
    assert [(r.n, r.pos) for r in first] == [(i + 1, i) for i in range(10)]


# Made-up raw transaction lines, covering the dirty forms the parser must handle.
PURCHASE_LINES = [
    ("1,2,10.50,3,desc", "good"),
    ("1,,  10.5 ,3,desc\r", "good"),
    ('1,2,007.00, 4 ,"quoted, desc"', "good"),
    ("", "empty"),
    ("#eof", "bad"),
    ("id,customer,amount,items,note", "bad"),
    ("1,2,abc,3,x", "bad"),
    ("1,2,N/A,3,x", "bad"),
    ("1,2,$12.00,3,x", "bad"),
    ("1,2,1e3,3,x", "bad"),
    ("1,2,12,50,3,x", "bad"),
    ("1,2,10.00", "bad"),
    ("1,2,10.00,3,x,", "bad"),
    ("1,2,10.00,two,x", "bad"),
    ("1,2,10.001,3,x", "bad"),
]


def test_purchase_line_parser(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(PURCHASE_LINES)], "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in parse_purchase_lines(df).collect()}
    assert [parsed[i + 1].status for i in range(len(PURCHASE_LINES))] == [s for _, s in PURCHASE_LINES]
    assert parsed[2].cust_id is None and parsed[2].transaction_amount == Decimal("10.50")
    assert parsed[3].description == "quoted, desc" and parsed[3].num_of_items == 4
    assert parsed[3].amount_text == "007.00"


# Made-up raw point lines after a header.
POINT_LINES = [
    ("lon,lat", "header"),
    ("1.5,2.5", "good"),
    (" 3 , 4 \r", "good"),
    ("1e4,2.5E-1", "good"),
    ("NaN,1", "bad"),
    ("Infinity,1", "bad"),
    ("abc,1", "bad"),
    ("1", "bad"),
    ("1,2,3", "bad"),
    ("", "empty"),
    ("1e39,1", "bad"),
    ("-600,25000", "good"),
]


def test_point_line_parser(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(POINT_LINES)], "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in parse_point_lines(df).collect()}
    assert [parsed[i + 1].status for i in range(len(POINT_LINES))] == [s for _, s in POINT_LINES]
    assert (parsed[3].x, parsed[3].y) == (3.0, 4.0)
    assert parsed[4].x == 10000.0
