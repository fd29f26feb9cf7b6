"""Comparing the members of hash buckets, whatever the size of a bucket.

A bucket can hold a third of all rows.  ``in_bins`` cuts buckets above
``BLOCK_ROWS`` into blocks and lets every two blocks of a bucket meet in a unit
of its own, so no task holds more than two blocks of one bucket; then it packs
units into bins that one call of a pandas function handles.  Inside a bin,
``unit_pairs`` walks over the index pairs of each unit and ``spanning_links``
reduces the links found to one per row, so dense groups never write out their
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import slice_count

#: Rows of one bucket that are compared in one block.
BLOCK_ROWS = 2048
#: Rows that are packed into one bin on average.
BIN_ROWS = 100_000


def in_bins(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``members`` (``key``, ``id``) as ``bin, unit, key, block, own, id``.

    Buckets of one member are left out.  Rows of equal ``unit`` are to be
    compared: all of them if ``own``, else those whose ``block`` differs.
    ``members`` is read twice.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").checkpoint()
    blocks = F.ceil(F.col("rows") / F.lit(block_rows)).cast("int")
    copies = sizes.agg(F.sum(F.col("rows") * blocks)).first()[0] or 0
    bins = max(slice_count(members.sparkSession), -(-copies // BIN_ROWS))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes, "key")
        .select("key", "id", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
        .select("key", "id", "block", other.alias("other"))
        .select(
            F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
            "key",
            "block",
            (F.col("block") == F.col("other")).alias("own"),
            "id",
        )
        .withColumn("bin", F.pmod("unit", F.lit(bins)).cast("int"))
    )


def unit_pairs(unit: np.ndarray, block: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs to compare among rows sorted by ``unit``, one distance between rows at a time."""
    rows = np.arange(len(unit))
    step = 1
    while len(rows):
        rows = rows[rows + step < len(unit)]
        rows = rows[unit[rows] == unit[rows + step]]
        wanted = rows[own[rows] | (block[rows] != block[rows + step])]
        yield wanted, wanted + step
        step += 1


def spanning_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the index pairs ``left``, ``right`` do, at most one per id."""
    names, place = np.unique(ids, return_inverse=True)
    left, right = place[left], place[right]
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (left, right):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


class Forest:
    """Links between the rows of a bin that are found a few at a time.

    Only what is needed to join the same rows is kept, so links never outnumber the
    rows by much, however many near copies a bin holds.
    """

    def __init__(self, rows: int):
        self.every = np.arange(rows)
        self.left = self.right = np.empty(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left, self.right = np.append(self.left, left), np.append(self.right, right)
        if len(self.left) > 2 * len(self.every):
            self.left, self.right = spanning_links(self.every, self.left, self.right)

    def links(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links as pairs of ``ids``, at most one for each."""
        return spanning_links(ids, self.left, self.right)
