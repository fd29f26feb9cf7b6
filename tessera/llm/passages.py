"""Passages that repeat across documents, wherever they stand in a text.

A passage copied into another text need not begin or end with a line, so texts are
cut into paragraphs by their content.  Among any ``REACH`` neighbouring word
shingles the one with the smallest hash starts a paragraph of ``WORDS`` words.  Two
texts that share ``WORDS + REACH - 1`` words in a row therefore share a whole
paragraph, and near copies share the start of one: of 40 words with one changed
in the middle, 20 in a row are left on one side.  Paragraphs whose start stands in no
other document are left aside.  Short texts are paragraphs as a whole too.

Equal paragraphs are one class before any comparison.  Classes that agree in one of
``BANDS`` MinHash bands are compared by the exact Jaccard similarity of their
shingles, and similar ones are clustered by connected components.  Each cluster is
kept in the document with the smallest id and marked for removal in the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.buckets import in_bins, spanning_links, unit_pairs
from tessera.operators.components import connected_components
from tessera.plans.storage import new_work_dir
from tessera.plans.tables import write_table

WORDS = 20
REACH = 11
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of fewer words are paragraphs as a whole; a near copy of 60 words can have 75.
SHORT = 76
#: Bands of MinHashes for each paragraph.
BANDS = 8
#: MinHashes in a band of short texts; at a similarity of 0.8 all bands differ for 3 pairs in 10,000.
SHORT_BAND = 2
#: MinHashes in a band of other paragraphs, of which near copies share several; all bands differ for 15 pairs in 1,000.
LONG_BAND = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ more) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_codes(text: str | None) -> np.ndarray:
    """A number for each word of a text.

    Words are runs of characters other than ASCII white space, A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def shingles(codes: np.ndarray) -> np.ndarray:
    """The hashes of the word shingles of a text with these ``word_codes``.

    A text of fewer than ``SHINGLE_WORDS`` words is one shingle, a blank one none.
    """
    width = min(SHINGLE_WORDS, len(codes))
    hashes = np.zeros(len(codes) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        hashes = _mixed(hashes, codes[i : i + len(hashes)])
    return hashes


def paragraphs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, first shingles and contents of the paragraphs of a text with these ``word_codes``."""
    if len(codes) < WORDS + REACH - 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = shingles(codes)
    windows = np.lib.stride_tricks.sliding_window_view(hashes[: len(codes) - WORDS + 1], REACH)
    starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    content = np.zeros(len(starts), np.uint64)
    last = WORDS - 1 - SHINGLE_WORDS  # those that differ in no more than their last word are similar
    for i in [*range(0, last, SHINGLE_WORDS), last]:
        content = _mixed(content, hashes[starts + i])
    return starts, hashes[starts].view(np.int64), content.view(np.int64)


def word_pairs(paragraphs: pd.Series) -> np.ndarray:
    """Sorted hashes of each two neighbouring words, one row for each paragraph of ``WORDS`` 16-bit word codes.

    Short shingles suit short paragraphs: one changed word of ``WORDS`` leaves a similarity above 0.8.
    """
    words = np.frombuffer(b"".join(paragraphs), np.uint16).reshape(-1, WORDS).astype(np.uint32)
    return np.sort((words[:, :-1] << np.uint32(16)) | words[:, 1:], axis=1)


def whole(hashes: np.ndarray) -> np.uint64:
    """The content of a short text as one paragraph."""
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    return np.bitwise_xor.reduce(_mixed(_mixed(hashes, places), places))


def rows_of(hashes: pd.Series) -> np.ndarray:
    """Sorted shingle hashes as rows of one width, filled up by repeats of the last."""
    sizes = hashes.map(len).to_numpy(np.int64) // 4
    ends = np.cumsum(sizes)
    places = np.minimum(np.arange(sizes.max(initial=0)), sizes[:, None] - 1)
    return np.frombuffer(b"".join(hashes), np.uint32)[(ends - sizes)[:, None] + places]


def minhash_bands(rows: np.ndarray, size: int) -> np.ndarray:
    """``BANDS`` keys for each row of shingle hashes, each of ``size`` independent MinHashes."""
    rows, out = rows.astype(np.uint64), np.empty((len(rows), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(rows), band, np.uint64)
        for turn in range(size * band + 1, size * band + size + 1):
            seed = np.uint64(turn * 0xD1342543DE82EF95 % 2**64)
            key = _mixed(key, _mixed(_mixed(rows, seed), seed).min(axis=1))
        out[:, band] = key
    return out.view(np.int64)


def jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the sets in each two rows of sorted, equally wide arrays."""
    both = np.sort(np.concatenate([_distinct(a, 0), _distinct(b, 1)], axis=1), axis=1)
    real = both > 1
    shared = ((both[:, 1:] == both[:, :-1]) & real[:, 1:]).sum(axis=1)
    return shared / np.maximum(real.sum(axis=1) - shared, 1)


def _distinct(rows: np.ndarray, filler: int) -> np.ndarray:
    """Sorted rows with repeats overwritten by a number that is no hash."""
    rows = rows.copy()
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = filler
    return rows


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, repeats, removals, passages`` for each document that shares a passage with another.

    ``passages`` lists its shared paragraphs as ``first_word, last_word, cluster,
    keep``; ``removals`` counts those that another document keeps.  Any passage of
    30 or more words that two documents share word for word is found, and so are
    near copies of 40 or more words and short texts with a similarity of
    ``SIMILARITY`` or more.  Repeats inside one document do not count, nor do
    repeated rows of one id.  Null and blank texts share nothing; without repeats
    the result is empty.
    """
    folder = new_work_dir(docs.sparkSession, "passages")
    # the mark tells apart texts that have the same id
    mark = F.pmod(F.crc32(F.col(text_col).cast("binary")), F.lit(32749)).cast("int").alias("mark")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), mark).filter("text is not null")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [paragraphs(word_codes(text)) for text in batch["text"]]
            sizes = [len(starts) for starts, _, _ in found]
            columns = {name: np.repeat(batch[name].to_numpy(), sizes) for name in ("id", "mark")}
            yield pd.DataFrame(columns | {name: np.concatenate(c) for name, c in zip(("at", "first", "content"), zip(*found))})

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            few = ((i, text) for i, text in zip(batch["id"], batch["text"]) if 0 < len(text.encode().split(None, SHORT)) < SHORT)
            found = [(i, len(codes), shingles(codes)) for i, codes in ((i, word_codes(text)) for i, text in few)]
            rows = [
                (i, count, int(whole(hashes).view(np.int64)), np.sort((hashes >> np.uint64(32)).astype(np.uint32)).tobytes())
                for i, count, hashes in found
            ]
            yield pd.DataFrame(rows, columns=["id", "words", "content", "hashes"])

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [word_codes(text).astype(np.uint16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "mark": batch["mark"], "codes": codes})

    def picked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["codes"].map(len).to_numpy(np.int64) // 2
            starts = np.concatenate(batch["at"].to_list()) + np.repeat(np.cumsum(sizes) - sizes, batch["at"].map(len))
            words = np.frombuffer(b"".join(batch["codes"]), np.uint16)[starts[:, None] + np.arange(WORDS)]
            yield pd.DataFrame({"content": np.concatenate(batch["content"].to_list()), "words": [row.tobytes() for row in words]})

    # paragraphs whose first shingle another document has too, each with the ends of its class
    start, same = Window.partitionBy("first"), Window.partitionBy("first", "content")
    low, high, place = F.min("id"), F.max("id"), F.struct("id", "mark", "at")
    seen = (
        texts.mapInPandas(cut, "id long, mark int, at int, first long, content long")
        .withColumn("several", F.min("content").over(start) < F.max("content").over(start))
        .withColumn("shared", low.over(start) < high.over(start))
        .filter("shared")
        .withColumns({"low": low.over(same), "high": high.over(same), "lead": F.min(place).over(same) == place})
        .drop("first", "shared")
    )
    seen = write_table(seen, f"{folder}/seen")
    varied = seen.filter("several")  # the others have no near copies, only equal ones
    wholes = write_table(texts.mapInPandas(short, "id long, words int, content long, hashes binary"), f"{folder}/wholes")
    equal = wholes.groupBy("content").agg(F.first("hashes").alias("hashes"), low.alias("low"), high.alias("high")).checkpoint()

    # the words of one paragraph of each class
    leads = F.collect_set(F.struct("at", "content")).alias("leads")
    places = varied.filter("lead").groupBy("id", "mark").agg(leads).select("id", "mark", "leads.at", "leads.content")
    codes = texts.select("id", "mark", "text").mapInPandas(coded, "id long, mark int, codes binary").dropDuplicates(["id", "mark"])
    sets = codes.join(places, ["id", "mark"]).select("codes", "at", "content").mapInPandas(picked, "content long, words binary")
    sets = write_table(sets, f"{folder}/sets")

    def similar(sets: DataFrame, rows: Callable[[pd.Series], np.ndarray], size: int) -> DataFrame:
        def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = minhash_bands(rows(batch["words"]), size)
                yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(batch["content"].to_numpy(), BANDS)})

        def compare(bin: pd.DataFrame) -> pd.DataFrame:
            bin = bin.sort_values("unit", kind="stable")
            names, place = np.unique(bin["id"].to_numpy(np.int64), return_inverse=True)
            hashes, every = rows(bin["words"]), np.arange(len(names))
            a = b = np.empty(0, np.int64)
            root = every
            for i, j in unit_pairs(bin["unit"].to_numpy(), bin["block"].to_numpy(), bin["own"].to_numpy()):
                apart = root[place[i]] != root[place[j]]  # what is linked already needs no comparison
                i, j = i[apart], j[apart]
                close = jaccard(hashes[i], hashes[j]) >= SIMILARITY
                if close.any():
                    a, b = spanning_links(every, np.append(a, place[i[close]]), np.append(b, place[j[close]]))
                    root = every.copy()
                    root[a] = b
            return pd.DataFrame({"a": names[a], "b": names[b]})

        members = in_bins(sets.mapInPandas(bands, "key long, id long"))
        links = members.join(sets.select(F.col("content").alias("id"), "words"), "id")
        return links.groupBy("bin").applyInPandas(compare, "a long, b long")

    short_links = similar(equal.select("content", F.col("hashes").alias("words")), rows_of, SHORT_BAND)
    tied = connected_components(short_links.unionByName(similar(sets, word_pairs, LONG_BAND)))
    classes = equal.select("content", "low", "high").unionByName(varied.filter("lead").select("content", "low", "high").distinct())
    rooted = (
        classes.join(tied, classes["content"] == tied["id"], "left")
        .select("content", "low", "high", F.coalesce("component", "content").alias("cluster"))
        .checkpoint()
    )
    clusters = rooted.groupBy("cluster").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    alike = rooted.select("content", "cluster").join(clusters.select("cluster", "low"), "cluster")

    size = F.lit(WORDS).alias("words")
    every = varied.select("id", "at", size, "content").unionByName(wholes.select("id", F.lit(0).alias("at"), "words", "content"))
    found = every.join(alike, "content").drop("content")
    found = found.unionByName(seen.filter("not several").select("id", "at", size, F.col("content").alias("cluster"), "low"))
    passage = F.struct(
        F.col("at").alias("first_word"),
        (F.col("at") + F.col("words") - 1).alias("last_word"),
        "cluster",
        (F.col("id") == F.col("low")).alias("keep"),
    )
    return found.groupBy("id").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.count_if(F.col("id") != F.col("low")).alias("removals"),
        F.sort_array(F.collect_list(passage)).alias("passages"),
    )
