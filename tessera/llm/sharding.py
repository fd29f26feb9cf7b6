"""Balanced shards by vector bin packing.

Documents of equal text are packed as one group.  A group is a vector of bytes,
words and rows, each as a share of what a shard may hold, and goes to the shard
where its dot product with the capacity left is highest; large groups go first.

Groups are dealt at random into bins that are packed at the same time, each filling
all shards evenly, so the shards are even as a whole.  Groups that would leave their
bin uneven are packed before, all together, and the bins fill the capacity they leave.
One that is large beside a whole shard, such as one text that a third of all documents
repeat, is packed in parts.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.mixing import WORD
from tessera.operators.ordering import running_total
from tessera.plans.storage import shared_root

SHARDS = 16
#: Groups that are packed together in up to 64 bins; beyond, bins grow in number and size alike.
BIN_GROUPS = 8192
#: Parts that a group can be packed in.
PARTS = 256
#: Groups below this share of a whole shard stay together.
SMALL = 0.005
#: Groups above this share of what a shard takes from a bin are packed before the bins.
UNEVEN = 0.25


def pack(items: np.ndarray, left: np.ndarray) -> np.ndarray:
    """A shard for each row of ``items`` (items by dimensions).

    ``left`` (shards by dimensions) is the capacity left, which the items use up.
    """
    out = np.empty(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1, initial=0), kind="stable"):
        out[i] = np.argmax(left @ items[i])
        left[out[i]] -= items[i]
    return out


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, crc32, shard, slot`` for every document.

    ``size`` is the number of UTF-8 bytes of the text and one for the row.  Shards
    get near-equal sums of sizes, words and rows.  ``slot`` numbers a shard's
    documents from 0 without gaps.  A null text is an empty one; equal texts
    share a shard unless their group is packed in parts.  Repeated rows are placed
    one by one.  An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.crc32(text.cast("binary")).alias("crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.pmod(F.xxhash64(id_col), F.lit(PARTS)).cast("int").alias("part"),
    ).checkpoint()
    same = ["text_hash", "crc32", "size"]
    parts = sized.groupBy(*same, "words", "part").agg(F.count(F.lit(1)).alias("rows"))
    groups = (
        parts.groupBy(*same, "words")
        .agg(F.collect_list("part").alias("parts"), F.collect_list("rows").alias("rows"))
        .checkpoint()
    )
    rows = F.aggregate("rows", F.lit(0).cast("long"), lambda total, n: total + n)
    amounts = [F.col("size") * rows, F.col("words") * rows, rows]
    count, *totals = groups.agg(F.count(F.lit(1)), *map(F.sum, amounts)).first()
    # in the end with the root of the table, so the groups packed before all bins stay few
    full = count // BIN_GROUPS
    bins = max(1, min(full, isqrt(64 * full)))
    totals = np.array([max(total or 0, 1) for total in totals], float)
    share = F.greatest(*(amount * shards / F.lit(float(total)) for amount, total in zip(amounts, totals)))
    groups = groups.withColumn("share", share)

    # few: all shares together are at most one for each shard and dimension
    large = groups.filter(F.col("share") > UNEVEN / bins).collect()
    counts = [g.rows if g.share > max(SMALL, UNEVEN / bins) else [sum(g.rows)] for g in large]
    items = [(g.size * n, g.words * n, n) for g, c in zip(large, counts) for n in c]
    left = np.ones((shards, len(totals)))
    shard_of = iter(pack(np.array(items, float).reshape(-1, len(totals)) * shards / totals, left).tolist())
    first = []
    for g, c in zip(large, counts):
        chosen = {part: next(shard_of) for part in (g.parts if c is g.rows else [0])}
        first.append((g.text_hash, g.crc32, g.size, [chosen.get(part, -1) for part in range(PARTS if c is g.rows else 1)]))
    free = left.sum(axis=0)
    left = left * shards / np.where(free > 0, free, 1)

    def place(bin: pd.DataFrame) -> pd.DataFrame:
        rows = bin["rows"].map(sum).to_numpy()
        whole = np.stack([bin["size"] * rows, bin["words"] * rows, rows], 1).astype(float)
        turned = np.roll(np.arange(shards), bin["bin"].iat[0])  # equal shards take turns in getting the largest group
        shard_of = turned[pack(whole * shards / np.maximum(whole.sum(axis=0), 1), left[turned])]
        return bin[same].assign(shards=[[s] for s in shard_of.tolist()])

    schema = "text_hash long, crc32 long, size long, shards array<int>"
    placed = (
        groups.filter(F.col("share") <= UNEVEN / bins)
        .withColumn("bin", F.pmod(F.hash("text_hash"), F.lit(bins)))
        .groupBy("bin")
        .applyInPandas(place, schema)
        .unionByName(docs.sparkSession.createDataFrame(first, schema))
        .checkpoint()
    )
    own_part = F.when(F.size("shards") > 1, F.col("part")).otherwise(0)
    numbered = (
        sized.join(placed, same)
        .select("id", "size", "crc32", F.get("shards", own_part).alias("shard"), "part", F.lit(1).alias("one"))
        .checkpoint()
    )
    slots = running_total(numbered, ["shard"], "part", [F.col("id"), F.col("crc32")], "one", "slot")
    return slots.select("id", "size", "crc32", "shard", (F.col("slot") - 1).alias("slot"))
