"""Exact search for the highest inner products with a pivot table.

Every vector's distances to many pivots are computed once.  They fix the part of the vector
that lies in the span of the pivots and the length of what is left.  Of two
vectors whose rests have known lengths, the distance is smallest and the inner product
greatest if the rests point the same way: the best bound that the table allows.
For each query, candidates are evaluated in the order of these bounds until the next
bound is below the worst score kept, so the result is exact.

Queries are taken in blocks that go to every task.  A task bounds a batch of
candidates for the whole block by one matrix product, and the scores that a query keeps are
carried from batch to batch, starting with those of a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import is_sound
from tessera.operators.ranking import top_k_per_group
from tessera.plans.storage import new_work_dir

PIVOTS = 48
#: Vectors that the pivots are chosen from.
PIVOT_SAMPLE = 1000
#: Numbers in the query vectors of one pass over the candidates.
QUERY_NUMBERS = 1 << 20
#: Candidates evaluated before the bounds are looked at again; the steps double.
_STEP = 64


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample, each the farthest from the span of those before it."""
    left, chosen = sample.copy(), []
    least = 1e-3 * np.linalg.norm(sample, axis=1).max(initial=0)
    while len(chosen) < min(count, *sample.shape):
        far = np.linalg.norm(left, axis=1)
        if far.max() <= least:
            break
        chosen.append(int(far.argmax()))
        way = left[chosen[-1]] / far.max()
        left -= np.outer(left @ way, way)
    return sample[chosen]


class PivotTable:
    """The pivots for vectors of one length, and the bounds that distances to them give."""

    def __init__(self, sample: np.ndarray, count: int):
        self.pivots = choose_pivots(sample, count)
        self.frame = np.linalg.inv(np.linalg.qr(self.pivots.T)[1])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * vectors @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def places(self, vectors: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Coordinates in the span of the pivots and, last, the length of the rest."""
        squares = (vectors**2).sum(axis=1)
        inside = ((squares[:, None] + (self.pivots**2).sum(axis=1) - far**2) / 2) @ self.frame
        rest = np.sqrt(np.maximum(squares - (inside**2).sum(axis=1), 0))
        return np.column_stack([inside, rest])


class Queries:
    """A block of query vectors of one length and the best that each has found."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, table: PivotTable, k: int):
        self.ids, self.vectors, self.table, self.k = ids, vectors, table, k
        self.places = table.places(vectors, table.distances(vectors))
        self.least = np.full(len(ids), -np.inf)
        self.kept = [(np.empty(0), np.empty(0, np.int64))] * len(ids)

    def start(self, sample_ids: np.ndarray, sample: np.ndarray) -> None:
        """Ask for no less than the k-th best score of a sample of the candidates."""
        scores = self.vectors @ sample.T
        scores[self.ids[:, None] == sample_ids] = -np.inf
        if len(sample) >= self.k:
            self.least = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def meet(self, ids: np.ndarray, vectors: np.ndarray, far: np.ndarray) -> None:
        """Take the best of a batch of candidates."""
        places = self.table.places(vectors, far)
        slack = 1e-6 * np.linalg.norm(vectors, axis=1).max(initial=1) + 1e-6
        # rounding never puts a bound below the score
        bounds = self.places @ places.T + slack * (1 + np.linalg.norm(self.vectors, axis=1))[:, None]
        for query in np.flatnonzero(bounds.max(axis=1, initial=-np.inf) >= self.least):
            row = bounds[query]
            at = np.flatnonzero((row >= self.least[query]) & (ids != self.ids[query]))
            at, start, step = at[np.argsort(-row[at])], 0, _STEP
            while start < len(at) and row[at[start]] >= self.least[query]:
                some = at[start : start + step]
                self._keep(query, vectors[some] @ self.vectors[query], ids[some])
                start, step = start + step, 2 * step

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        scores = np.append(self.kept[query][0], scores[good])
        ids = np.append(self.kept[query][1], ids[good])
        top = np.lexsort((ids, -scores))[: self.k]
        self.kept[query] = scores[top], ids[top]
        if len(top) == self.k:
            self.least[query] = max(self.least[query], scores[top[-1]])


def _search(blocks: Callable[[], dict[int, Queries]]) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = blocks()
        for batch in batches:
            for width, rows in batch.groupby("width"):
                if width in asked:
                    held, far = (np.stack(rows[c].to_numpy()) for c in ("vector", "far"))
                    asked[width].meet(rows["vec_id"].to_numpy(), held, far)
        for queries in asked.values():
            yield pd.DataFrame({
                "query_id": np.repeat(queries.ids, [len(ids) for _, ids in queries.kept]),
                "vec_id": np.concatenate([ids for _, ids in queries.kept]),
                "score": np.concatenate([scores for scores, _ in queries.kept]).astype(np.int64),
            })

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best partners by inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; sums of
    products must stay below 2^53.  A query's candidates are all rows of its
    vector's length but those of its own id.  Null ids, null vectors and vectors with null
    or non-finite components take no part; with fewer than ``k`` candidates, all
    are returned.  Of a query id with several vectors the least one asks.  Every block
    of queries is one pass over the candidates.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "nearest")
    sound = vectors.filter(is_sound(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.size("vector").alias("width"), F.col("vector").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow().to_pandas()
    samples = {w: (rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())) for w, rows in sample.groupby("width")}
    tables = {width: PivotTable(held, pivots) for width, (_, held) in samples.items()}

    def table(width: int) -> PivotTable:
        return tables.get(width) or PivotTable(np.zeros((1, width)), 0)  # a length that the sample has not seen

    @F.pandas_udf("array<double>")
    def distances(rows: pd.Series) -> pd.Series:
        out = pd.Series(index=rows.index, dtype=object)
        for width, same in rows.groupby(rows.map(len)):
            out[same.index] = list(table(width).distances(np.stack(same.to_numpy())))
        return out

    sound = sound.withColumn("far", distances("vector")).checkpoint()
    numbers = sound.filter("is_query").agg(F.sum("width")).first()[0] or 0
    passes = max(1, -(-numbers // QUERY_NUMBERS))
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    for i in range(passes):
        rows = sound.filter(F.col("is_query") & (turn == i)).groupBy("vec_id").agg(F.min(F.struct("width", "vector")).alias("own"))
        asked = rows.select("vec_id", "own.*").toArrow().to_pandas()

        def blocks(asked: pd.DataFrame = asked) -> dict[int, Queries]:
            found = {}
            for width, rows in asked.groupby("width"):
                found[width] = Queries(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()), table(width), k)
                if width in samples:
                    found[width].start(*samples[width])
            return found

        near = sound.select("vec_id", "width", "vector", "far").mapInPandas(
            _search(blocks), "query_id long, vec_id long, score long"
        )
        best = top_k_per_group(near, ["query_id"], [F.col("score").desc(), F.col("vec_id")], k)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
