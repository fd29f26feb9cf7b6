"""Byte-level BPE encoding and decoding as reductions over a tree of text halves.

A text is halved until its pieces are short, the pieces are encoded, and
neighbours are joined.  Encoding is not a plain concatenation, since the text
around a cut may split or merge differently as a whole.  So a join encodes a
window around the cut anew.  The window ends where a character other than white
space is followed by a blank or newline: no match of the split pattern crosses such
a place, and neither side's split depends on the other, so tokens outside the
window are final.  The window doubles until it finds such places or the ends of
the text.  Decoding joins the bytes of token halves up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the rank files' vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are encoded at once.
LEAF = 1 << 16
#: Characters on either side of a cut that are encoded anew at first.
WINDOW = 64
_SLICE = 256
_SAFE = re.compile(r"(?<=\S)[ \n]")


class Codec:
    """Encodes and decodes with one table of merge ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        """The token ids of a text; special tokens are ordinary text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.encoding.encode_ordinary(text[start:end])
        cut = (start + end) // 2
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        low, high = self._window(text, start, cut, end)
        self._drop(left, text[low:cut], last=True)
        self._drop(right, text[cut:high], last=False)
        return left + self.encoding.encode_ordinary(text[low:high]) + right

    def _window(self, text: str, start: int, cut: int, end: int) -> tuple[int, int]:
        """The nearest safe places around ``cut``, or the ends where there are none."""
        low, high, size = start, end, WINDOW
        while cut - size > start:
            if places := [m.start() for m in _SAFE.finditer(text, cut - size, cut)]:
                low = places[-1]
                break
            size *= 2
        size = WINDOW
        while cut + size // 2 < end:
            if place := _SAFE.search(text, cut + 1, min(end, cut + size)):
                high = place.start()
                break
            size *= 2
        return low, high

    def _drop(self, ids: list[int], text: str, last: bool) -> None:
        """Remove the tokens of ``text`` from one end of ``ids``."""
        left, count = len(text.encode()), 0
        while left > 0:
            count += 1
            left -= len(self.encoding.decode_single_token_bytes(ids[-count if last else count - 1]))
        if count:
            del ids[-count if last else 0 : None if last else count]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(folder: str | None = None, name: str = RANKS) -> dict[bytes, int]:
    """Token bytes to id from a rank file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def round_trip(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """``n_tokens, ids_sha256, decoded_sha256`` of a text column encoded and decoded again.

    The digests are of the decimal ids joined by commas and of the decoded
    bytes.  A null is an empty text: no tokens, digests of nothing.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec = Codec(shared.value)
        rows = []
        for text in texts:
            ids = codec.encode(text or "")
            listed = ",".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``ids, n_tokens, decodes`` in place of their text.

    ``decodes`` says whether the ids give the text's bytes again.  A null is an
    empty text.  Columns of ``docs`` that bear one of the new names are replaced.
    Texts are taken up a few at a time, so the ids of one slice are held at once.
    """
    new = {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64(), "decodes": pa.bool_()}
    kept = [c for c in docs.columns if c != text_col and c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                ids, sizes, same = [], [], []
                for text in part.column(text_col).to_pylist():
                    found = codec.encode(text or "")
                    same.append(codec.decode(found) == (text or "").encode())
                    sizes.append(len(found))
                    ids.append(np.array(found, np.int32))
                columns = [part.column(c) for c in kept]
                columns += [pa.array(v, t) for v, t in zip((ids, sizes, same), new.values())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new])

    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("n_tokens", "long").add("decodes", "boolean")
    return docs.select(*kept, text_col).mapInArrow(encode, schema)
