"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical

SCHEMA = "doc_id long, text string, id string, size int, terms string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c.group().lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(i, split(t)) for i, t in docs if split(t)]
    count, total = len(held), sum(len(t) for _, t in held)
    holds = Counter(term for _, words in held for term in set(words))
    found = set()
    for item, text in items:
        scores = []
        for doc, words in held:
            length = 100 - 75 + 75 * len(words) * count // total
            score = 0
            for term in split(text):
                times = words.count(term)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holds[term] + 1)))
                score += weight * (10**9 * times // (1000 * times + 8 * length))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("passes", [False, True])
def test_ranking_equals_brute_force(spark, monkeypatch, passes):
    if passes:
        monkeypatch.setattr(lexical, "QUERY_ROWS", 4)
        monkeypatch.setattr(lexical, "SLICE_ROWS", 50)
    rng = random.Random(1)
    vocabulary = ["the", "The", "año", "ÀB", "x1", *(f"w{i}" for i in range(60))]

    def text(count: int) -> str:
        return rng.choice([" ", "-", ". "]).join(rng.choices(vocabulary, [40, 20, *[3] * 63], k=count))

    docs = [(rng.randrange(10**12), text(rng.randrange(1, 60))) for _ in range(300)]
    docs += [(10**13 + i, docs[0][1]) for i in range(80)] + [(1, None), (2, ""), (3, " .\n"), (4, "word " * 5000)]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "nowhere"), (52, docs[0][1]), (53, "word")]
    table = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in docs], SCHEMA)
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    found = [tuple(r) for r in lexical.rank(table, asked, 10).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical.rank(docs, items).count() == 0
    assert lexical.rank(docs, items.limit(0)).count() == 0
