"""Runs of words that stand word for word at an earlier place, with their places in the text.

A window is ``words`` words in a row.  It is a copy if the same words also start
earlier: in a document with a smaller id or nearer the start of its own.  Hashing
and moving every window of every text would take several times the size of the
input, so windows go in stretches.  Each window has an anchor, the half as long word
sequence in it with the smallest hash.  Neighbouring windows mostly share theirs,
and they make a stretch.  Equal windows have equal anchors, so only texts with
anchors that occur more than once are read again.  Of equal stretches all but the
earliest are copies as a whole.  Single windows are compared only where different
stretches have one anchor, at the ends of what texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.storage import shared_root

#: A word is a run of letters, marks and numbers.
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
#: Texts whose windows are put out together.
_TEXTS = 200
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _followed(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Hashes of sequences from those of their first and last parts."""
    hashes = (first * _ODD + then) * _ODD
    return hashes ^ (hashes >> np.uint64(32))


def sequence_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` codes in a row, from those of 1, 2, 4, ... in a row."""
    count = max(len(codes) - length + 1, 0)
    found, done, part, width = np.full(count, length, np.uint64), 0, codes, 1
    while count and done < length:
        if length & width:
            found = _followed(found, part[done : done + count])
            done += width
        part, width = _followed(part[:-width], part[width:]), 2 * width
    return found


def windows(text: str, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window of a text: place of its anchor, hash of its anchor, its own hash; and all words' spans."""
    found = [(m.start(), m.end(), xxhash.xxh3_64_intdigest(m.group().lower().encode())) for m in WORD.finditer(text)]
    spans = np.array([f[:2] for f in found], np.int64).reshape(-1, 2)
    codes = np.array([f[2] for f in found], np.uint64)
    own = sequence_hashes(codes, words)
    if not len(own):
        none = np.empty(0, np.int64)
        return none, none, none, spans
    half = (words + 1) // 2
    parts = sequence_hashes(codes, half)
    places = np.lib.stride_tricks.sliding_window_view(parts, words - half + 1).argmin(axis=1) + np.arange(len(own))
    return places, parts[places].view(np.int64), own.view(np.int64), spans


def _rows(of_text: Callable[..., dict[str, np.ndarray]], columns: list[str]) -> Callable:
    """A function for ``mapInPandas`` that puts out ``id`` and the rows of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.iloc[at : at + _TEXTS]
                found = [of_text(*row) for row in part[columns].itertuples(index=False, name=None)]
                ids = np.repeat(part["id"].to_numpy(), [len(next(iter(f.values()))) for f in found])
                yield pd.DataFrame({"id": ids} | {name: np.concatenate([f[name] for f in found]) for name in found[0]})

    return run


def _with(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``found``, which has one row for each key it holds.

    ``found`` was grouped by the keys already.  Both sides are dealt anew by a struct of
    them, which lets Spark split a key that holds many of the rows.
    """
    found = found.checkpoint().withColumn("key", F.struct(*keys)).drop(*keys)
    return rows.withColumn("key", F.struct(*keys)).join(found, "key").drop("key")


def copied_runs(docs: DataFrame, words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, start_char, end_char, n_words, first_id, first_char`` for each run of copied words.

    Every word of a copied window belongs to a run, and a run is as long as possible,
    so it has at least ``words`` words.  ``start_char`` is where its first word
    starts and ``end_char`` just after its last one, in code points from 0.
    ``first_id`` and ``first_char`` tell where the run's first ``words`` words start
    earliest.  Words are compared in lower case; what stands between them does not
    matter.  Null texts and those of fewer words have no runs, repeated rows of one
    id count once, and an empty table gives an empty result.
    """
    if words < 2:
        raise ValueError("a run needs two words or more")
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())

    def anchors_of(text: str) -> dict[str, np.ndarray]:
        places, anchors, _, _ = windows(text, words)
        return {"anchor": anchors[np.unique(places, return_index=True)[1]]}

    def stretches_of(text: str, wanted: np.ndarray) -> dict[str, np.ndarray]:
        places, anchors, own, spans = windows(text, words)
        low = np.unique(places, return_index=True)[1]
        high = np.append(low[1:], len(own)) - 1
        chosen = np.isin(anchors[low], wanted)
        low, high = low[chosen], high[chosen]
        start, end = spans[:, 0], spans[words - 1 :, 1]
        found = {"anchor": anchors[low], "at": low, "last": high, "start": start[low], "end": end[high]}
        for name, values in {"windows": own, "starts": start, "ends": end}.items():
            found[name] = np.empty(len(low), object)
            found[name][:] = [values[i : j + 1] for i, j in zip(low, high)]
        return found

    anchors = texts.mapInPandas(_rows(anchors_of, ["text"]), "id long, anchor long").checkpoint()
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor")
    wanted = _with(anchors, repeated, ["anchor"]).groupBy("id").agg(F.collect_set("anchor").alias("wanted"))
    lists = "windows array<long>, starts array<int>, ends array<int>"
    found = (
        texts.join(wanted, "id")
        .mapInPandas(
            _rows(stretches_of, ["text", "wanted"]),
            f"id long, anchor long, at int, last int, start int, end int, {lists}",
        )
        .withColumn("content", F.xxhash64("windows"))
        .checkpoint()
    )
    place = F.struct("id", "at", "start")
    classes = found.groupBy("anchor", "content").agg(F.min(place).alias("first")).checkpoint()
    kinds = classes.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    earliest = (F.col("id") == F.col("first.id")) & (F.col("at") == F.col("first.at"))
    open_ends = F.col("mixed") & earliest
    parts = (
        _with(found, _with(classes, kinds, ["anchor"]), ["anchor", "content"])
        .filter(F.col("mixed") | ~earliest)
        .withColumn("windows", F.when(open_ends, F.col("windows")).otherwise(F.slice("windows", 1, 1)))
        .withColumn("single", F.when(open_ends, F.arrays_zip("windows", "starts", "ends")))
        .select("id", "anchor", "at", "last", "start", "end", "first", "mixed", F.col("windows")[0].alias("window"), "single")
        .checkpoint()
    )
    single = parts.filter("single is not null").select("id", "anchor", "at", F.posexplode("single").alias("place", "one")).select(
        "id", "anchor", F.col("one.windows").alias("window"), (F.col("at") + F.col("place")).alias("at"),
        (F.col("at") + F.col("place")).alias("last"), F.col("one.starts").alias("start"), F.col("one.ends").alias("end"),
    )
    keys = ["anchor", "window"]
    known = single.groupBy(*keys).agg(F.min(place).alias("first"))
    columns = ["id", "at", "last", "start", "end", "first"]
    unsure = single.unionByName(parts.filter("mixed and single is null").select(*single.columns))
    copies = (
        _with(unsure, known, keys)
        .filter(~earliest)
        .select(*columns)
        .unionByName(parts.filter("not mixed").select(*columns))
    )
    in_text = Window.partitionBy("id").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("last").over(in_text) > words, F.lit(True))
    return (
        copies.withColumn("apart", apart.cast("int"))
        .withColumn("run", F.sum("apart").over(in_text))
        .groupBy("id", "run")
        .agg(
            F.min("start").cast("long").alias("start_char"),
            F.max("end").cast("long").alias("end_char"),
            (F.max("last") - F.min("at") + words).cast("long").alias("n_words"),
            F.min_by("first", "at").alias("first"),
        )
        .select("id", "start_char", "end_char", "n_words", F.col("first.id").alias("first_id"), F.col("first.start").cast("long").alias("first_char"))
    )
