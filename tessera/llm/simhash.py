"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by the generalised pigeonhole
principle.  The 64 bits are dealt into parts, bits that tend to agree going into
the same part, and each part gets a number of bits in which it may differ.  If
those allowances plus the number of parts come to the distance sought plus one,
two fingerprints within that distance agree on at least one part up to its
allowance.  A dynamic programme picks the allowances that cost least in
rows to move and candidates to compare.  Every fingerprint is filed under its part's value with
each choice of allowed bits blanked out; members of a bucket are compared in
full.  Equal fingerprints are one class from the start, so groups of copies cost
no more than one document.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.buckets import Forest, in_bins, unit_pairs
from tessera.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Comparisons of two fingerprints that take as long as filing one under one more mask.
FILING = 50
#: Shingles of a text whose bits are summed at a time.
_CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer than ``width`` words is one shingle; no words, or a
    null, give 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(first), _CHUNK):
        spans = zip(first[at : at + _CHUNK].tolist(), last[at : at + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        ones += _bits(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.int64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint_of(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return fingerprints(text)


def _bits_in_common(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for every two bits how many have both set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy(np.int64))
            bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float64)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": range(both.size), "rows": both.ravel()})

    cells = prints.mapInPandas(count, "cell int, rows double").groupBy("cell").agg(F.sum("rows").alias("rows"))
    both = np.zeros((BITS + 1) ** 2)
    for cell, rows in cells.collect():
        both[cell] = rows
    both = both.reshape(BITS + 1, BITS + 1)
    return int(both[BITS, BITS]), both[:BITS, :BITS]


def _parts(rows: int, both: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` parts of near-equal width, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, parts = set(range(BITS)), []
    for k in range(count):
        width = (BITS - sum(map(len, parts))) // (count - k)
        part = [min(left, key=lambda b: (-sum(alike[b, c] for c in left if c != b), b))]
        left.discard(part[0])
        while len(part) < width:
            part.append(min(left, key=lambda b: (-sum(alike[b, c] for c in part), b)))
            left.discard(part[-1])
        parts.append(sorted(part))
    return parts


def _cost(rows: int, differ: np.ndarray, allowed: int) -> float:
    """Filing plus expected comparisons for a part whose bits differ with these chances."""
    chance = np.zeros(allowed + 2)
    chance[0] = 1
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return FILING * rows * comb(len(differ), allowed) + rows * rows / 2 * chance[: allowed + 1].sum()


def plan_masks(rows: int, both: np.ndarray, max_bits: int) -> list[int]:
    """The bit masks under which to file fingerprints, as signed longs.

    Any two fingerprints within ``max_bits`` are equal under at least one mask.
    """
    share = np.diag(both) / max(rows, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[int], list[list[int]]] = (float("inf"), [], [])
    for count in range(1, max_bits + 2):
        parts = _parts(rows, both, count)
        # spent -> (cost, allowances of the parts so far); a part that may differ in t bits spends t + 1
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in reach.items():
                for allowed in range(min(max_bits - spent, len(part) - 1) + 1):
                    offer = (cost + _cost(rows, differ[part], allowed), [*chosen, allowed])
                    step[spent + allowed + 1] = min(step.get(spent + allowed + 1, offer), offer)
            reach = step
        if max_bits + 1 in reach:
            best = min(best, (*reach[max_bits + 1], parts))
    masks = []
    for part, allowed in zip(best[2], best[1]):
        whole = sum(1 << b for b in part)
        masks += [whole - sum(1 << b for b in blank) for blank in itertools.combinations(part, allowed)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values in ``fingerprint``.  Two of them within the
    distance always end in one component, if not by a link of their own.
    """
    rows, both = _bits_in_common(prints)
    masks = plan_masks(rows, both, max_bits)
    filed = prints.select(
        F.col("fingerprint").alias("id"), F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks]))
    ).select("id", F.xxhash64("pos", F.col("id").bitwiseAND(F.col("col"))).alias("key"))

    def compare(bin: pd.DataFrame) -> pd.DataFrame:
        bin = bin.sort_values("unit", kind="stable")
        ids = bin["id"].to_numpy(np.int64)
        near = Forest(len(ids))
        for i, j in unit_pairs(bin["unit"].to_numpy(), bin["block"].to_numpy(), bin["own"].to_numpy()):
            close = np.bitwise_count((ids[i] ^ ids[j]).view(np.uint64)) <= max_bits
            near.add(i[close], j[close])
        a, b = near.links(ids)
        return pd.DataFrame({"a": a, "b": b})

    return in_bins(filed).groupBy("bin").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id, fingerprint, component`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component`` is the smallest document id reachable by links.  Null
    and blank texts have the fingerprint 0 and are linked like any other.
    Repeated rows stay, in the same component.  An empty table gives an empty
    result; other columns are ignored.
    """
    marked = docs.select(
        F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), width).alias("fingerprint")
    ).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    tied = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits))
    rooted = classes.join(tied, classes["fingerprint"] == tied["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    ).checkpoint()
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component")).checkpoint()
    labels = rooted.join(firsts, "root").select("fingerprint", "component").checkpoint()
    return marked.join(labels, "fingerprint").select("id", "fingerprint", "component")
