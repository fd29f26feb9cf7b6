"""The tree of shared beginnings against one built prefix by prefix."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tessera.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        found.add((min(inside), len(path), parent, len(inside), len(children), leaves, saved, sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block", [3, 10_000])
def test_nodes_equal_brute_force(spark, block):
    """Invented turns: few different ones, a conversation that 60 repeat, a long one and its near copy."""
    rng = random.Random(block)
    roles, texts = ["user", "assistant"], ["a", "a b", "", "c d e"]

    def turn() -> tuple[str, str]:
        return rng.choice(roles), rng.choice(texts)

    convs = {rng.randrange(10**12): [turn() for _ in range(rng.randrange(6))] for _ in range(150)}
    convs |= {500 + i: [("user", "hello there"), ("assistant", "x")] for i in range(60)}
    long = [("user", f"turn {i}") for i in range(70)]
    convs |= {7: long, 8: [*long[:-1], ("user", "other end")], 9: []}
    rows = [(c, None if i == 0 else i, r, t or None, 5, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", 5, "x"))
    empty = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), empty).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(convs)


def test_without_conversations_there_are_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
