"""Archives written and read back, as a whole, record by record and with a plain Zstandard reader."""

from __future__ import annotations

import hashlib
import io
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from tessera.llm import warc

SCHEMA = "page_id long, url string, html string, id string, size int, sha1 string, last int"
BIG = 2**60


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Pages of invented text, with copies, odd addresses, missing parts and a repeated row."""
    long, small = "<p>ü long\r\n\r\n</p>" * 100, "short"
    rows = [(BIG + i, f"http://x.example/{i}", f"<html>{i}</html>" * (i + 1)) for i in range(200)]
    rows += [(3, "a b\nc", long), (9, None, long), (7, "", long), (None, "u", long), (11, "u", small), (12, "u", small)]
    rows += [(20, "u", None), (21, "u", ""), (22, "u", "x" * 3_000_000), (None, "u", "y" * 1000), (None, "u", "y" * 1000)]
    return [*rows, rows[0], rows[201]]


def test_round_trip(spark, pages, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    index = warc.write_archives(spark.createDataFrame([(*p, "x", 1, "y", 2) for p in pages], SCHEMA), f"{scratch}/out")
    found = warc.read_records(index, f"{scratch}/out").collect()
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        copies = [p for p, _, h in pages if (h or "").encode() == data and p is not None]
        last = max(copies, default=None) if len(data) >= 1000 else None
        refers = last if last != page else None
        want.append((page, "revisit" if refers else "response", refers, len(data), hashlib.sha1(data).hexdigest(), None if refers else data))
    got = [(r.id, r.type, r.refers_to, r["size"], r.sha1, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    one = warc.read_records(index.filter(F.col("id") == BIG + 5), f"{scratch}/out").collect()
    assert [(r.id, bytes(r.payload)) for r in one] == [(BIG + 5, b"<html>5</html>" * 6)]

    files = sorted(Path(f"{scratch}/out/bundles").glob("*.warc.zst"))
    frames = {(r.file, r.frame, r.frame_bytes) for r in index.collect()}
    assert {(f.name, *frame) for f in files for frame in warc.seek_table(f.open("rb"))} == frames
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(f.open("rb"), read_across_frames=True).read() for f in files)
    assert plain.count(b"WARC/1.1\r\n") == len(pages)


def test_empty_table_and_files_without_a_seek_table(spark, scratch):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert warc.read_records(index, f"{scratch}/none").count() == 0
    with pytest.raises(ValueError, match="seek table"):
        warc.seek_table(io.BytesIO(b"too plain a file"))
