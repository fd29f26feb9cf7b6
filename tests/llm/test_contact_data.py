"""Pseudonyms of addresses and numbers; all values here are made up for the tests."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from tessera.llm.contact_data import contacts_replaced, mail_addresses, replace
from tessera.llm.pseudonyms import Pseudonymiser, _luhn

NAMES = Pseudonymiser("made up")


@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("write to jo.doe+7@mail.example.com.", ["jo.doe+7@mail.example.com"]),
        ("éjo.doe@example.com9 x@y a@b.c1 @example.com", []),
        ("é.doe@example.com-", ["doe@example.com"]),
        ("a@b.de@c.fr", ["a@b.de"]),
        ("host 10.1.22.255, not 10.1.2.256 or 01.2.3.4", ["10.1.22.255"]),
        ("card 4111 1111 1111 1111, 4111-1111-1111-1111 or 4111111111111111", ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]),
        ("1234 4111 1111 1111 1111 and 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
        ("call +1 (017) 555-7713 or +49 30 123456, not +1234567 or a+12345678", ["+1 (017) 555-7713", "+49 30 123456"]),
        ("+4111111111111111", ["4111111111111111"]),
        ("+12345678 901234567890", ["+12345678"]),
        ("in 1999, version 1.2.3", []),
    ],
)
def test_values_are_replaced_in_their_layout(text, values):
    new, count = replace(NAMES, text)
    assert count == len(values) and len(new) == len(text)
    shape = [re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t))) for t in (text, new)]
    assert shape[0] == shape[1]
    at = 0
    for value in values:
        place = text.index(value, at)
        assert new[at:place] == text[at:place] and new[place : place + len(value)] != value
        at = place + len(value)
    assert new[at:] == text[at:]
    assert replace(NAMES, new)[1] == count  # pseudonyms are valid values themselves


def test_equal_values_stay_linked_and_different_ones_apart():
    card = replace(NAMES, "4111 1111 1111 1111")[0]
    assert _luhn(card.replace(" ", "")) == 0
    assert replace(NAMES, "x 4111111111111111")[0] == "x " + card.replace(" ", "")
    assert replace(Pseudonymiser("other"), "4111 1111 1111 1111")[0] != card
    near = {replace(NAMES, f"10.0.{a}.{b}")[0] for a in range(10) for b in range(256)}
    assert len(near) == 2560
    assert len({replace(NAMES, f"+491234{i:04}")[0] for i in range(2000)}) == 2000


def test_long_runs_take_linear_time():
    start = time.monotonic()
    for text in ("." * 300_000 + "@" + "." * 300_000, "a.@" * 100_000, "+ (" * 100_000, "1 " * 300_000, "1." * 300_000):
        replace(NAMES, text)
    assert mail_addresses("@" * 100_000) == []
    assert time.monotonic() - start < 20


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a@b.de")], "id long, text string")
    found = {r.id: r.new for r in docs.select("id", contacts_replaced(F.col("text"), "made up").alias("new")).collect()}
    assert tuple(found[1]) == (None, 0) and tuple(found[2]) == ("", 0) and found[3].replaced == 1
