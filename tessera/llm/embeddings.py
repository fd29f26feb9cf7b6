"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by a fast random rotation, random signs and Hadamard transforms
in three rounds, and hashed to the axis it then lies closest to.  A table files
vectors under the axes of several rotations together.  Vectors near a border are
found by probing: each is also filed under its second-closest axes.  Members of a
bucket are compared by their exact cosine.  Equal vectors are one class from the
start, and dense groups give each vector one link and a count, not their pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buckets import Forest, in_bins, unit_pairs
from tessera.llm.vectors import is_sound
from tessera.operators.components import connected_components
from tessera.plans.storage import shared_root

COSINE = 0.95
TABLES = 6
#: Rotations per table.  One more divides the chance candidates by about 30 and
#: doubles the rows filed; raise it by one for every 30 times more vectors than 10^8.
ROTATIONS = 3
SEED = 5
_PAIRS_AT_ONCE = 1 << 16


def axes(vectors: np.ndarray, tables: int = TABLES, rotations: int = ROTATIONS, seed: int = SEED) -> np.ndarray:
    """The two closest signed axes of each vector under each rotation: (vectors, tables, rotations, 2)."""
    rows, width = vectors.shape
    size = 1 << max(width - 1, 1).bit_length()
    padded = np.zeros((rows, size))
    padded[:, :width] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, rotations, 3, size))
    found = np.empty((rows, tables, rotations, 2), np.int64)
    for table, turn in product(range(tables), range(rotations)):
        turned = padded
        for sign in signs[table, turn]:
            turned = turned * sign
            step = 1
            while step < size:
                halves = turned.reshape(rows, -1, 2, step)
                turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2)
                turned, step = turned.reshape(rows, size), step * 2
            turned = turned / np.sqrt(size)
        closest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
        found[:, table, turn] = 2 * closest + (np.take_along_axis(turned, closest, 1) < 0)
    return found


def _keys(codes: np.ndarray) -> np.ndarray:
    """Bucket keys of codes (vectors, tables, rotations, 2): every choice of axes, in every table."""
    tables, rotations = codes.shape[1:3]
    keys = [
        _key(np.full(len(codes), table), np.stack([codes[:, table, r, c] for r, c in enumerate(choice)], 1))
        for table in range(tables)
        for choice in product((0, 1), repeat=rotations)
    ]
    return np.stack(keys, 1)


def _key(table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    key = table.astype(np.int64) + 1
    for column in chosen.T:
        key = key * 1_000_003 + column
    return key


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The key of the first bucket that two codes share, so that a pair is counted in one bucket only."""
    none = np.int64(1 << 40)
    same = a[..., :, None] == b[..., None, :]
    low = np.where(same, a[..., :, None], none).min(axis=(-1, -2))
    table = (low < none).all(axis=-1).argmax(axis=1)
    return _key(table, low[np.arange(len(low)), table])


def near_duplicates(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked if their cosine, in double precision, is at least
    ``least``.  ``n_links`` counts the other rows linked with one; ``component`` is
    the smallest id reachable by links.  Vectors that are null, zero or hold null
    or non-finite components, and vectors of different lengths, are never linked.
    No pair below the limit is linked; of those just above it, more than 99 in 100
    are found.
    """
    shared_root(vectors.sparkSession)
    sound = is_sound(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, F.col("embedding").cast("array<double>")).alias("vector"))

    @F.pandas_udf("array<long>")
    def codes(lists: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(lists), dtype=object)
        widths = lists.map(len)
        for width in widths.unique():
            at = np.flatnonzero(widths == width)
            for place, found in zip(at, axes(np.stack(lists.iloc[at].to_numpy())).reshape(len(at), -1)):
                out.iat[place] = found
        return out

    @F.pandas_udf("array<long>")
    def keys(lists: pd.Series) -> pd.Series:
        found = np.stack(lists.to_numpy()).reshape(len(lists), TABLES, ROTATIONS, 2)
        return pd.Series(list(_keys(found)), dtype=object)

    classes = (
        rows.filter("vector is not null")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("codes", codes("vector"))
        .checkpoint()
    )
    filed = classes.select("id", F.explode(keys("codes")).alias("key")).checkpoint()

    def compare(bin: pd.DataFrame) -> pd.DataFrame:
        bin = bin.sort_values("unit", kind="stable")
        ids, key, copies = (bin[c].to_numpy(np.int64) for c in ("id", "key", "copies"))
        widths = bin["vector"].map(len).to_numpy()
        unit = np.zeros((len(bin), widths.max()))
        for row, vector in zip(unit, bin["vector"]):
            row[: len(vector)] = vector
        with np.errstate(over="ignore"):
            unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        axes_of = np.stack(bin["codes"].to_numpy()).reshape(len(bin), TABLES, ROTATIONS, 2)
        links, near = np.zeros(len(bin), np.int64), Forest(len(bin))
        for i, j in unit_pairs(bin["unit"].to_numpy(), bin["block"].to_numpy(), bin["own"].to_numpy()):
            for at in range(0, len(i), _PAIRS_AT_ONCE):
                a, b = i[at : at + _PAIRS_AT_ONCE], j[at : at + _PAIRS_AT_ONCE]
                close = (np.einsum("ij,ij->i", unit[a], unit[b]) >= least) & (widths[a] == widths[b])
                a, b = a[close], b[close]
                first = _first_shared(axes_of[a], axes_of[b]) == key[a]
                a, b = a[first], b[first]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                near.add(a, b)
        a, b = near.links(ids)
        linked = links > 0
        return pd.concat([
            pd.DataFrame({"a": ids[linked], "b": ids[linked], "links": links[linked]}),
            pd.DataFrame({"a": a, "b": b, "links": 0}),
        ])

    found = (
        in_bins(filed)
        .join(classes, "id")
        .groupBy("bin")
        .applyInPandas(compare, "a long, b long, links long")
        .checkpoint()
    )
    tied = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    labels = (
        classes.join(counts, "id", "left")
        .join(tied, "id", "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        .checkpoint()
    )
    return rows.join(labels, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    )
