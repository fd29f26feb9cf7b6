"""Lines and numbers that break careless parsing; all of them are made up for these tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import float32_text, split_fields
from tessera.operators.ranking import global_rank
from tessera.operators.readings import spread_of_counts
from tessera.sources.raw_lines import parse_point_lines, parse_purchase_lines, without_skipped


def parsed(spark, line: str):
    row = parse_purchase_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string"))
    return row.first()


def test_a_stray_quote_keeps_the_fields_before_it(spark):
    row = parsed(spark, '1,2,3.00,4,5" pipe, long')
    assert (row.status, row.trans_id, row.description) == ("good", 1, '5" pipe, long')


@pytest.mark.parametrize("description", ['""' * 200_000, "y" * 3_000_000, '"' + "a,b " * 100_000 + '"'])
def test_long_lines_parse(spark, description):
    row = parsed(spark, f"1,2,3.00,4,{description}")
    assert row.status == "good"
    assert row.description == (description[1:-1] if description.startswith('"') else description)


@pytest.mark.parametrize(
    "line,status",
    [("1,2,3.00,4,d\r", "good"), ("\r", "empty"), ("\r\r", "bad"), ("1,2,3.00,4\r,d", "bad"), ("1\r,2,3.00,4,d", "bad")],
)
def test_only_one_trailing_carriage_return_is_dropped(spark, line, status):
    assert parsed(spark, line).status == status


def test_skipped_lines_are_left_out_before_any_line_is_split(spark):
    rows = [("f", 1, "x,y"), ("f", 2, ""), ("f", 3, "\r"), ("f", 4, "1,2"), ("f", 5, "\r\r"), ("f", None, "1,2,3.00,4,d"), ("f", 6, None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for parse, header in ((parse_purchase_lines, False), (parse_point_lines, True)):
        kept = parse(without_skipped(lines, header))
        want = [r for r in parse(lines).collect() if r.status in ("good", "bad")]
        assert kept.collect() == want and want
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert not any("split(" in line for line in plan.splitlines() if "Filter" in line)


def test_carriage_returns_are_kept_in_text(spark):
    assert parsed(spark, "1,2,3.00,4,x\r\r").description == "x\r"
    lines = spark.createDataFrame([("f", 2, "1.0\r,2.0")], "file_name string, line_no long, line string")
    assert parse_point_lines(lines).first().status == "bad"


def test_separators_before_a_carriage_return_are_not_trailing(spark):
    df = spark.createDataFrame([("a,b,,\r",), ("a,b,,",), (",,",)], "line string")
    assert [r[0] for r in df.select(split_fields(F.col("line"))).collect()] == [["a", "b", "", "\r"], ["a", "b"], []]


def test_long_runs_of_separators_are_split_at_once(spark):
    df = spark.createDataFrame([("," * 1_000_000 + "a",), ("a" + "," * 1_000_000,)], "line string")
    start = time.monotonic()
    assert [r[0] for r in df.select(F.size(split_fields(F.col("line")))).collect()] == [1_000_001, 1]
    assert time.monotonic() - start < 20


def test_float_text_is_the_shortest_form(spark):
    values = np.random.default_rng(2).uniform(0, 9, 2000).astype(np.float32).tolist() + [2.45703125, 0.5, 1.0]
    got = spark.createDataFrame([(v,) for v in values], "v float").select(float32_text(F.col("v"))).collect()
    assert [r[0] for r in got] == [np.format_float_positional(np.float32(v), trim="0") for v in values]


def test_the_busiest_cell_of_a_device_with_many_readings(spark):
    counts = [(1, 3, 1 << 40), (1, 2, 1 << 40), (1, 1, 5), (1, None, 1 << 41), (2, None, 1)]
    found = spread_of_counts(spark.createDataFrame(counts, "source_id long, cell_id long, n long")).collect()
    assert {r.source_id: (r.n_rows, r.n_cells, r.top_cell) for r in found} == {1: ((1 << 42) + 5, 3, 2), 2: (1, 0, None)}


def test_ranks_have_no_gaps_in_a_large_table_with_other_columns(spark):
    df = spark.range(1_000_000).select("id", F.rand(3).alias("v"), F.repeat(F.lit("x"), 20).alias("other"))
    ranked = global_rank(df, [F.col("v"), F.col("id")], partitions=16).checkpoint()
    assert ranked.filter("other is null or rank is null").count() == 0
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 1_000_000, 1_000_000)
    tenth = ranked.groupBy(F.floor((F.col("rank") - 1) / 100_000).alias("t")).agg(F.min("v").alias("a"), F.max("v").alias("b"))
    bounds = tenth.orderBy("t").collect()
    assert all(x.b <= y.a for x, y in zip(bounds, bounds[1:]))
