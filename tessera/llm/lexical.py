"""Exact ranked search by words, with posting lists cut into blocks of similar documents.

A document is a vector of its terms' impacts.  In every slice of documents, those near the
same pivot document are put side by side, so neighbours in a term's posting list resemble
each other.  The list is cut into blocks, and each keeps the greatest impact, among its
documents, of every term that a query asks for along with it.  The inner product of a query with such a summary is an
upper bound for the whole block, which is skipped if it is below the worst score kept.  Lists
are visited until the terms left over cannot lift any other document to that score.

Documents are scored where they lie.  Only the best of each task are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.plans.storage import shared_root

#: Documents that are ranked together.
SLICE_ROWS = 2048
#: Documents of a posting list that share a summary.
BLOCK_ROWS = 32
#: Queries that are answered in one pass over the documents.
QUERY_ROWS = 1024
#: A term's impact is at most this; it grows with the share of the term in the document.
SCALE = 1_000_000
_NO_ID = 2**63 - 1
#: Bytes of a text with A-Z in lower case and every other ASCII sign but a-z and 0-9 as a blank.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and all other characters."""
    return (text or "").encode().translate(_FOLDED).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, size: np.ndarray, documents: int, words: int) -> np.ndarray:
    """Impacts of terms that occur ``times`` in documents of ``size`` terms, in whole numbers."""
    length = 100 - 75 + (75 * size * documents) // words
    return (1000 * SCALE * times) // (1000 * times + 8 * length)


class Slice:
    """Documents as a matrix of impacts, with blocked posting lists made when a query first needs them.

    ``partners`` are, for each term, the terms of all queries that have it.
    """

    def __init__(
        self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, weights: np.ndarray,
        partners: list[np.ndarray],
    ):
        matrix = np.zeros((len(ids), len(weights)), np.float32)  # impacts are exact in 32 bits
        matrix[row, term] = impact
        scaled = matrix * weights.astype(np.float32)
        scaled /= np.linalg.norm(scaled, axis=1, keepdims=True) + 1
        pivots = scaled[:: max(1, math.isqrt(len(ids)))]
        order = np.argsort((scaled @ pivots.T).argmax(axis=1), kind="stable")
        self.ids, self.matrix = ids[order], matrix[order]
        self.most = self.matrix.max(axis=0, initial=0).astype(np.float64)
        self.partners = partners
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the documents that hold a term, and the summary of each block of them."""
        if term not in self.lists:
            rows = np.flatnonzero(self.matrix[:, term])
            filled = np.append(rows, np.repeat(rows[-1], -len(rows) % BLOCK_ROWS))
            blocks = self.matrix[np.ix_(filled, self.partners[term])].reshape(-1, BLOCK_ROWS, len(self.partners[term]))
            self.lists[term] = rows, blocks.max(axis=1)
        return self.lists[term]

    def best(self, query: np.ndarray, weight: np.ndarray, k: int, kept: np.ndarray, ids: np.ndarray):
        """Scores and ids of the ``k`` best of the ``kept`` ones and this slice, equal scores by id."""
        most = self.most[query] * weight
        order = np.argsort(-most, kind="stable")
        order = order[most[order] > 0]
        rest = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for at, left in zip(order, rest):
            least = kept[-1] if len(kept) == k else 1
            if left < least:
                break
            rows, summaries = self.postings(query[at])
            open_blocks = summaries[:, np.searchsorted(self.partners[query[at]], query)] @ weight >= least
            rows = rows[np.repeat(open_blocks, BLOCK_ROWS)[: len(rows)] & ~seen[rows]]
            seen[rows] = True
            scores = self.matrix[np.ix_(rows, query)] @ weight  # whole numbers far below 2^53
            good = scores >= least
            kept, ids = np.append(kept, scores[good]), np.append(ids, self.ids[rows[good]])
            top = np.lexsort((ids, -kept))[:k]
            kept, ids = kept[top], ids[top]
        return kept, ids


def _search(
    queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, words: int, k: int
) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    together = [set() for _ in weights]
    for query, _ in queries:
        for term in query:
            together[term].update(query)
    partners = [np.array(sorted(others), np.int64) for others in together]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                docs = batch.iloc[start : start + SLICE_ROWS]
                row = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
                times = np.concatenate(docs["times"].to_numpy()).astype(np.int64)
                impact = impacts(times, docs["size"].to_numpy()[row], documents, words)
                part = Slice(docs["id"].to_numpy(), row, np.concatenate(docs["terms"].to_numpy()), impact, weights, partners)
                found = [part.best(*query, k, *kept) for query, kept in zip(queries, found)]
        if not found:
            return
        yield pd.DataFrame({
            "item": np.repeat(np.arange(len(found)), [len(ids) for _, ids in found]),
            "id": np.concatenate([ids for _, ids in found]),
            "score": np.concatenate([kept for kept, _ in found]).astype(np.int64),
        })

    return search


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` for each row of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Texts without
    terms, null ones included, find nothing and are never found.  Rare terms count more
    than frequent ones, repeats count less and less, and long documents are held against
    their length.  Equal scores go by the smaller ``doc_id``, null last; repeated
    documents rank one by one, repeated items once.  With fewer than ``k`` documents
    that share a term, all are returned.

    Items are collected and answered ``QUERY_ROWS`` or so at a time; each pass reads all documents.
    """
    spark = docs.sparkSession
    shared_root(spark)
    asked = items.select("item_id", "text").distinct()
    passes = max(1, -(-asked.count() // QUERY_ROWS))
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_rank_some(docs, asked.filter(turn == i).orderBy("item_id", "text").collect(), k) for i in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _rank_some(docs: DataFrame, items: list, k: int) -> DataFrame:
    counts = [Counter(terms(item["text"])) for item in items]
    known = {term: i for i, term in enumerate(sorted(set().union(*counts)))}

    @F.pandas_udf("size long, terms array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms(text)
            held = Counter(map(known.get, words))
            held.pop(None, None)
            rows.append((len(words), list(held), list(held.values())))
        return pd.DataFrame(rows, columns=["size", "terms", "times"])

    doc_id = F.coalesce("doc_id", F.lit(_NO_ID)).alias("id")
    counted = docs.select(doc_id, count("text").alias("held")).select("id", "held.*").filter("size > 0").checkpoint()
    documents, words = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(known))], np.int64)
    queries = []
    for held in counts:
        query = np.array([known[t] for t in held], np.int64)
        queries.append((query, (weights[query] * np.array(list(held.values()), np.int64)).astype(np.float64)))
    search = _search(queries, weights, documents, words or 1, k)
    near = counted.filter(F.size("terms") > 0).mapInPandas(search, "item int, id long, score long")
    best = top_k_per_group(near, ["item"], [F.col("score").desc(), F.col("id")], k)
    named = docs.sparkSession.createDataFrame(
        [(i, item["item_id"]) for i, item in enumerate(items)], "item int, item_id long"
    )
    return best.join(F.broadcast(named), "item").select(
        "item_id", "rank", F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
