"""File readers round-trip through a fresh folder."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators import transactions as tx
from tessera.plans.jobs import hotspot_files_job
from tessera.sources.files import from_values, read_lines, read_numbered_lines, read_points, read_transactions
from tessera.sources.raw_lines import PURCHASE_FIELDS, parse_purchase_lines


def _write_text(spark, lines, folder):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)


def test_transactions_by_position(spark, scratch):
    # Made-up transaction lines, one with an amount that does not parse.
    lines = ["1,10,250.50,2,lamp", "2,10,abc,1,bad amount", "3,,600,3,no customer"]
    _write_text(spark, lines, f"{scratch}/tx")
    rows = {r.trans_id: r for r in read_transactions(spark, f"{scratch}/tx").collect()}
    assert rows[1].transaction_amount == Decimal("250.50") and rows[1].description == "lamp"
    assert rows[2].transaction_amount is None
    assert rows[3].cust_id is None and rows[3].num_of_items == 3
    raw = read_transactions(spark, f"{scratch}/tx", typed=False)
    assert dict(raw.dtypes)["transaction_amount"] == "string"


def test_reader_and_parser_agree(spark, scratch):
    """Made-up lines: padded and over-long amounts, doubled quotes, too few and too many fields, returns."""
    lines = [
        "1,10, 250.50 ,2,lamp", '2,10,150,1,"a "" b, c"', "3,,600, 3 ,x\r", "4,9,1.999,1,d", "5,9,1e3,1,d", " 6,9,1,1,d",
        "7,9,2", "8,9,3,1,d,e,f", "9,9,007.5,1, kept ", "", "10,9,-3,1,", '11,9,4,1,5" pipe, long', "12,9,99999999999999999,1,d",
    ]
    _write_text(spark, lines, f"{scratch}/tx")
    read = {tuple(r) for r in read_transactions(spark, f"{scratch}/tx").collect()}
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = {tuple(r) for r in parse_purchase_lines(table).filter("status = 'good'").select(*PURCHASE_FIELDS).collect()}
    assert len(parsed) == 6 and parsed <= read
    assert len(read) == len(lines) - 1
    assert {r[0]: r[2] for r in read if r not in parsed} == {
        4: None, 5: None, None: Decimal(1), 7: Decimal(2), 8: Decimal(3), 12: None
    }
    assert tx.at_least(read_transactions(spark, f"{scratch}/tx"), tx.LOW).count() == 2


def test_points_bind_by_position(spark, scratch):
    _write_text(spark, ["y,x", "1.5,2.5", "abc,3"], f"{scratch}/pts")
    rows = read_points(spark, f"{scratch}/pts").collect()
    assert [(r.x, r.y) for r in rows] == [(1.5, 2.5), (None, 3.0)]


def test_text_lines_and_values(spark, scratch):
    _write_text(spark, ["a,b", "", "c"], f"{scratch}/lines")
    lines = read_lines(spark, f"{scratch}/lines")
    assert sorted(r.line for r in lines.collect()) == ["", "a,b", "c"]
    assert lines.filter(F.col("file_name").contains("part-")).count() == 3
    assert [r.value for r in from_values(spark, [(1,), (2,)], "value int").collect()] == [1, 2]


def test_lines_are_numbered_across_blocks(spark, scratch):
    # Made-up lines: blank, with carriage returns, beyond ASCII, and a last one without a newline.
    long = [f"line {i} é" * (i % 7) + "\r" * (i % 3) for i in range(5000)]
    files = {"dt=2026-01-02/a b+c%20.txt": long, "one.csv": ["", "x\ry", "", "last"], "empty.txt": []}
    for name, lines in files.items():
        path = Path(scratch, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_numbered_lines(spark, f"{scratch}/in")
        rows = sorted(map(tuple, found.collect()))
        one = found.filter("file_name = 'one.csv' and line_no = 2").select("line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = files["dt=2026-01-02/a b+c%20.txt"]
    if not last[-1]:
        last.pop()
    assert rows == sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert [r.line for r in one] == ["x\ry"]


def test_grid_job_runs_from_text_files(spark, scratch):
    # Made-up points: two files with differing headers, a bad line and a point outside the grid.
    files = {"a.csv": "x,y\n" + "10,10\n" * 30 + "bad\n", "day/b.csv": "lon,lat\n510,20\n20,510\n510,510\n99999,1\n"}
    for name, text in files.items():
        path = Path(scratch, "grid", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    for style in ("slash", "pairs"):
        report = hotspot_files_job(spark, f"{scratch}/grid", f"{scratch}/out-{style}", style=style)
        best = report.orderBy("rank").first() if "rank" in report.columns else report.orderBy(F.desc("rdi")).first()
        assert report.count() == 4 and float(best["rdi"]) == 30.0
