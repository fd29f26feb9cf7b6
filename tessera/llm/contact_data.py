"""Pseudonyms for the identifiers that everybody writes alike, character for character.

Mail addresses, network addresses, card numbers and international phone numbers are
told by their form alone, without a country's rules, and a pseudonym has the layout
of its value: digits for digits, letters for letters, everything else in place.  That
suits texts whose offsets are kept elsewhere.  ``pseudonyms`` knows more kinds of
personal data and holds the keyed permutations that are used here.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.pseudonyms import Pseudonymiser, _in_place, _luhn

#: No letter or digit may stand directly before or after a value.
_BEFORE, _AFTER = r"(?<![^\W_])", r"(?![^\W_])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NETWORK = re.compile(rf"{_BEFORE}{_OCTET}(?:\.{_OCTET}){{3}}{_AFTER}")
#: Inside a lookahead, so that a number that fails its check digit hides none that starts within it.
_CARD = re.compile(rf"{_BEFORE}(?=([0-9]{{4}}(?:[0-9]{{12}}|(?:[ -][0-9]{{4}}){{3}})){_AFTER})")
_PHONE = re.compile(rf"{_BEFORE}\+(?:[ ()-]*[0-9]){{8,15}}{_AFTER}")
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9.-]+")
_OTHER = re.compile(r"[._%+-]")
#: First and number of the octets with one, two and three digits.
_OCTETS = {1: (0, 10), 2: (10, 90), 3: (100, 156)}


def mail_addresses(text: str) -> list[tuple[int, int]]:
    """Spans of the mail addresses, found from their @ signs in time linear in the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_NAME))
        if start and text[start - 1].isalnum():
            other = _OTHER.search(text, start, at)
            start = other.end() if other else at
        host = _HOST.match(text, at + 1)
        end = host.end() if host else at
        dot = text.find(".", at + 1, end)
        while end > dot >= 0 and not (text[end - 1].isalpha() and not text[end : end + 1].isalnum()):
            end -= 1
        if start < at and at < dot < end - 1:
            found.append((start, end))
            done = end
        else:
            done = at + 1
        at = text.find("@", done)
    return found


def replace(names: Pseudonymiser, text: str) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced.

    Where values overlap, mail addresses go before network addresses, card numbers and phone numbers.
    """
    spans = [(start, end, names.characters("address", text[start:end])) for start, end in mail_addresses(text)]

    def add(found: list[tuple[int, int]], new) -> None:
        taken = sorted(spans)
        place = 0
        for start, end in found:
            while place < len(taken) and taken[place][1] <= start:
                place += 1
            if place == len(taken) or taken[place][0] >= end:
                spans.append((start, end, new(text[start:end])))

    add([m.span() for m in _NETWORK.finditer(text)], lambda value: _network(names, value))
    cards: list[tuple[int, int]] = []
    for m in _CARD.finditer(text):
        if not _luhn(re.sub("[ -]", "", m.group(1))) and (not cards or cards[-1][1] <= m.start()):
            cards.append(m.span(1))
    add(cards, lambda value: _card(names, value))
    add([m.span() for m in _PHONE.finditer(text)], lambda value: _digits(names, value))
    out, done = [], 0
    for start, end, new in sorted(spans):
        out += [text[done:start], new]
        done = end
    return "".join([*out, text[done:]]), len(spans)


def _network(names: Pseudonymiser, text: str) -> str:
    parts = text.split(".")
    layout, value, size = "".join(str(len(p)) for p in parts), 0, 1
    for part in parts:
        first, count = _OCTETS[len(part)]
        value, size = value * count + int(part) - first, size * count
    value, out = names.permute(f"network:{layout}", value, size), []
    for part in reversed(parts):
        first, count = _OCTETS[len(part)]
        value, place = divmod(value, count)
        out.append(str(first + place))
    return ".".join(reversed(out))


def _card(names: Pseudonymiser, text: str) -> str:
    body = names.characters("card number", re.sub("[ -]", "", text)[:-1])
    return _in_place(text, body + str(-_luhn(body + "0") % 10))


def _digits(names: Pseudonymiser, text: str) -> str:
    return _in_place(text, names.characters("number", re.sub("[^0-9]", "", text)))


def contacts_replaced(text: Column, key: str) -> Column:
    """``text, replaced`` of a text column: the text with pseudonyms and the number of values replaced.

    A null text stays null with 0 replaced; all that is no such value is left as it
    is.  Under one ``key``, which must be secret, equal values get equal pseudonyms in
    all texts and different values different ones.
    """

    @F.pandas_udf("text string, replaced long")
    def run(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonymiser(key)
        return pd.DataFrame([(None, 0) if t is None else replace(names, t) for t in texts], columns=["text", "replaced"])

    return run(text)
