"""Web archives in seekable Zstandard bundles.

Pages become WARC records.  Records are grouped into frames that are compressed each by
itself, and a bundle of frames ends with a seek table, so any Zstandard tool reads the whole
and a reader that knows a record's place reads its frame alone.  The index that
``write_archives`` returns has that place for every record: file, frame and the offset inside it.

Tasks write bundles under names of their own into a folder that all executors reach.
Bundles of tasks that were lost or ran twice stay unlisted: the index, which Spark commits
as a whole, says which ones count.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import slice_count

#: Payloads of fewer bytes are stored each time; a reference to another would hardly be shorter.
LEAST_SHARED = 1000
#: Bytes of records before compression after which a frame ends, and of a bundle after compression.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Compressed bytes that one task reads back.
READ_BYTES = 1 << 25
_INDEX = "id long, file string, frame long, frame_bytes long, offset long, length long"
_NAME = "urn:page:"
# seekable format: a skippable frame with two sizes for each frame, then their number, flags and a mark
_TABLE, _MARK = 0x184D2A5E, 0x8F92EAB1


class Bundle:
    """Writes frames to a stream and the seek table after them."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self.stream, self.frames, self.size = stream, [], 0
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def add(self, data: bytes) -> tuple[int, int]:
        """Write one frame and return where it starts and how long it is."""
        packed, start = self.compressor.compress(data), self.size
        self.stream.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)
        return start, len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _MARK)
        self.stream.write(struct.pack("<II", _TABLE, len(table) + len(footer)) + table + footer)
        self.stream.close()


def seek_table(stream: BinaryIO) -> list[tuple[int, int]]:
    """Start and length of every frame of a bundle, read from its end alone."""
    end = stream.seek(0, 2)
    stream.seek(end - 9)
    count, flags, mark = struct.unpack("<IBI", stream.read(9))
    if mark != _MARK:
        raise ValueError("no seek table at the end of the file")
    width = 12 if flags & 128 else 8
    stream.seek(end - 9 - width * count)
    table, found, start = stream.read(width * count), [], 0
    for at in range(count):
        size = struct.unpack_from("<I", table, at * width)[0]
        found.append((start, size))
        start += size
    return found


def record(page: int | None, url: str | None, payload: bytes, sha1: str, size: int, original: int | None, date: str) -> bytes:
    """One WARC record; with ``original``, a revisit that refers to that page instead of the payload."""
    name = _NAME + ("" if page is None else str(page))
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = head if original is not None else head + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if original is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{_NAME}{original}>"
    lines = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields of a record and of its HTTP message, and the payload stored in it."""
    lines, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    head, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), payload


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix(f"<{_NAME}").removesuffix(">")
    return int(digits) if digits else None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """Write every page as a record below ``folder`` and return the index of the records.

    ``folder`` is a new folder as a URI or path that all executors reach: a shared mount or a
    store that Arrow opens.  The payload is the text in UTF-8; a null text is empty.  Of
    pages with equal payloads of ``LEAST_SHARED`` bytes or more the one with the largest
    id is a response and the others are revisits that refer to it; all else are
    responses.  Repeated rows of that id are each a response.  A page without an id
    gets a record that no revisit refers to, unless no copy has one.
    """
    spark = pages.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("text"),
        F.sha1(text.cast("binary")).alias("sha1"), F.octet_length(text).alias("size"),
    )
    # written as a table, since Spark knows the size of a table and broadcasts only a small one
    copies = named.filter(F.col("size") >= LEAST_SHARED).groupBy("sha1").agg(F.max("id").alias("last"), F.count("*").alias("rows"))
    copies.filter("rows > 1").select("sha1", "last").write.parquet(f"{folder}/copies")
    original = F.when(F.col("last") != F.coalesce("id", F.col("last") - 1), F.col("last"))
    decided = named.join(spark.read.parquet(f"{folder}/copies"), "sha1", "left").withColumn("original", original)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles = f"{folder}/bundles"

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(bundles) if ":" in bundles else (fs.LocalFileSystem(), bundles)
        store.create_dir(path)
        bundle, name, waiting, held = None, "", [], 0
        out = []

        def end_frame() -> None:
            nonlocal bundle, name, waiting, held
            if bundle is None:
                name = f"{uuid.uuid4().hex}.warc.zst"
                bundle = Bundle(store.open_output_stream(f"{path}/{name}", compression=None))
            start, size = bundle.add(b"".join(data for _, data in waiting))
            offset = 0
            for page, data in waiting:
                out.append((page, name, start, size, offset, len(data)))
                offset += len(data)
            waiting, held = [], 0
            if bundle.size >= BUNDLE_BYTES:
                bundle.close()
                bundle = None

        for batch in batches:
            for row in batch.itertuples(index=False):
                page = None if row.id == "" else int(row.id)
                first = None if row.original == "" else int(row.original)
                data = record(page, row.url, row.text.encode(), row.sha1, row.size, first, date)
                waiting.append((page, data))
                held += len(data)
                if held >= FRAME_BYTES:
                    end_frame()
        if waiting:
            end_frame()
        if bundle:
            bundle.close()
        columns = [c.split()[0] for c in _INDEX.split(", ")]
        yield pd.DataFrame(out, columns=columns).astype({"id": "Int64"})

    # ids travel as text: pandas would turn a column of longs with nulls into floating point
    ids = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("id", "original")}
    decided.select("url", "text", "sha1", "size", *(v.alias(c) for c, v in ids.items())).mapInPandas(write, _INDEX).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the records that ``write_archives`` wrote below ``folder``."""
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index``, or any part of it, lists, read from the bundles below ``folder``.

    Returns ``id, type, refers_to, url, size, sha1, payload``.  ``size`` and ``sha1`` are those of the
    full payload, which a revisit does not hold itself (``payload`` is null).  Only
    frames with a listed record are read.  A payload that differs from its digest is an error.
    """
    bundles = f"{folder}/bundles"
    frames = index.select("file", "frame", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    tasks = max(slice_count(index.sparkSession), -(-frames // READ_BYTES))
    ordered = index.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame", "offset")

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(bundles) if ":" in bundles else (fs.LocalFileSystem(), bundles)
        for batch in batches:
            for (name, start, size), rows in batch.groupby(["file", "frame", "frame_bytes"], sort=False):
                with store.open_input_file(f"{path}/{name}") as stream:
                    stream.seek(start)
                    data = zstandard.ZstdDecompressor().decompress(stream.read(size))
                yield _records(data[o : o + n] for o, n in zip(rows["offset"], rows["length"]))

    return ordered.select("file", "frame", "frame_bytes", "offset", "length").mapInPandas(
        read, "id long, type string, refers_to long, url string, size long, sha1 string, payload binary"
    )


def _records(found: Iterable[bytes]) -> pd.DataFrame:
    rows = []
    for data in found:
        fields, head, payload = parse(data)
        sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        whole = fields["WARC-Type"] == "response"
        if whole and hashlib.sha1(payload).hexdigest() != sha1:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        rows.append((
            _page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
            fields["WARC-Target-URI"], int(head["Content-Length"]), sha1, payload if whole else None,
        ))
    frame = pd.DataFrame(rows, columns=["id", "type", "refers_to", "url", "size", "sha1", "payload"], dtype=object)
    return frame.astype({"id": "Int64", "refers_to": "Int64", "size": "int64"})
