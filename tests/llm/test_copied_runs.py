"""Copied runs of words against a search of every window."""

from __future__ import annotations

import random

import pytest
import regex

from tessera.llm.copied_runs import copied_runs, sequence_hashes

SCHEMA = "doc_id long, text string, id string, anchor int, first string"


def brute_force(texts: dict[int, str | None], words: int) -> set[tuple]:
    """The runs, from a table of the earliest place of every window."""
    first, runs = {}, set()
    for doc, text in sorted(texts.items()):
        found = list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text or ""))
        copied, earliest = set(), {}
        for i in range(len(found) - words + 1):
            window = tuple(m.group().lower() for m in found[i : i + words])
            if window in first:
                copied |= {*range(i, i + words)}
                earliest[i] = first[window]
            else:
                first[window] = (doc, found[i].start())
        for start in (i for i in copied if i - 1 not in copied):
            end = start
            while end + 1 in copied:
                end += 1
            runs.add((doc, found[start].start(), found[end].end(), end - start + 1, *earliest[start]))
    return runs


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts that share passages of many lengths, whole texts and repeats within one text."""
    rng = random.Random(5)

    def made(count: int) -> list[str]:
        return ["".join(rng.choices("abcdéß漢", k=rng.randint(2, 5))) for _ in range(count)]

    shared = [made(n) for n in (7, 8, 9, 12, 16, 30, 200)]
    found: dict[int, str | None] = {}
    for i in range(150):
        parts = [made(rng.randint(0, 30)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randint(1, 6))]
        text = "".join(w + rng.choice([" ", " ", ", ", "\n", " — "]) for p in parts for w in p)
        found[i * 3 - 20] = text.upper() if i % 10 == 0 else text
    found |= {1000 + i: found[-20] for i in range(40)}
    return found | {2000: None, 2001: "", 2002: " ,; ", 2003: "word", 2004: "la " * 100, 2005: "one two three " * 9}


def test_runs_equal_a_search_of_every_window(spark, texts):
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], rows[5]], SCHEMA)
    for words in (8, 15):
        found = [tuple(r) for r in copied_runs(docs, words).collect()]
        assert len(found) == len(set(found)) > 50
        assert set(found) == brute_force(texts, words)


def test_empty_table_has_no_runs(spark):
    assert copied_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sequence_hashes_tell_orders_apart():
    import numpy as np

    codes = np.array([1, 2, 3, 4, 3, 4, 1, 2, 1, 2, 3, 4], np.uint64)
    hashes = sequence_hashes(codes, 4)
    assert len(hashes) == 9 and hashes[0] == hashes[8] != hashes[4]
    assert len(sequence_hashes(codes, 13)) == 0
