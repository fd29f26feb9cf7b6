"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, bank accounts, network and
mail addresses and dates are found by pattern and validated (check digits, number
ranges, the calendar).  A keyed Feistel network permutes each value among the
valid values of its format: a card number becomes another card number of the same
issuer digit with a right check digit, a date another date.  The permutation
depends on the key and the kind of value alone, so equal values get equal
pseudonyms in every document, however they are punctuated, and different values
stay different.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from math import isqrt

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: The session setting that holds the secret key.
KEY_SETTING = "spark.tessera.pseudonyms.key"
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY

_NUMBERS = re.compile(
    r"(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\d.]*\d)"
    r"|(?P<iso>\d{4}-\d{2}-\d{2})(?:(?=T\d\d:\d\d)|(?![\w-]))"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?P<dmy>\d{1,2}([/.])\d{1,2}\5\d{4})(?!\w)"
    r"|(?P<phone>\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}|[2-9]\d\d[ .-][2-9]\d\d)[ .-]\d{4})(?!\w)"
    r"|(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
    r"|(?P<abroad>\+[2-9]\d?(?:[ .-]?\(?\d{1,4}\)?){2,5})(?!\w)"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
)
#: Where a match of the pattern above can begin; texts hold few such places, and finding them is quick.
_DIGITS = re.compile(r"[0-9(+]")
_ACCOUNT = re.compile(r"[A-Z][A-Z][0-9][0-9]")
_LOCAL = re.compile(r"[\w.%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")


class Pseudonymiser:
    """Replaces personal data by pseudonyms under one secret key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def permute(self, kind: str, value: int, size: int) -> int:
        """A keyed permutation of the numbers below ``size``."""
        side = isqrt(max(size - 1, 0)) + 1
        while True:  # values of the square outside the range are permuted on until they fall inside
            left, right = divmod(value, side)
            for turn in range(ROUNDS):
                mixed = hashlib.blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=self.key, digest_size=32)
                left, right = right, (left + int.from_bytes(mixed.digest(), "big")) % side
            value = left * side + right
            if value < size:
                return value

    def characters(self, kind: str, text: str) -> str:
        """Permute the ASCII digits and letters of a text, each staying a digit or a letter of its case."""
        value, size, sets = 0, 1, []
        for c in text:
            first, count = next(((f, n) for f, n in (("0", 10), ("a", 26), ("A", 26)) if 0 <= ord(c) - ord(f) < n), (c, 1))
            sets.append((first, count))
            value, size = value * count + ord(c) - ord(first), size * count
        value, out = self.permute(f"{kind}:{''.join(f for f, n in sets)}", value, size), []
        for first, count in reversed(sets):
            value, at = divmod(value, count)
            out.append(chr(ord(first) + at))
        return "".join(reversed(out))

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if _luhn(digits) or digits == digits[0] * len(digits):
            return None
        body = digits[0] + self.characters("card", digits[1:-1])
        return _in_place(text, body + str(-_luhn(body + "0") % 10))

    def phone(self, text: str) -> str | None:
        """Numbers that can be dialled stay so; others, such as those with area code 017, stay among themselves."""
        digits = re.sub(r"\D", "", text)
        new = digits[-10:]
        while True:
            new = f"{self.permute('phone', int(new), 10**10):010}"
            if _dialled(new) == _dialled(digits[-10:]):
                return _in_place(text, digits[:-10] + new)

    def abroad(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 8 <= len(digits) <= 15:
            return None
        return _in_place(text, digits[:2] + self.characters("abroad", digits[2:]))

    def ssn(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        rest, serial = divmod(self.permute("ssn", place, 898 * 99 * 9999), 9999)
        area, group = divmod(rest, 99)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"

    def ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
            return None
        new = self.permute("ip", int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, new.to_bytes(4, "big")))

    def iban(self, text: str) -> str | None:
        code = text.replace(" ", "")
        if len(code) < 15 or _remainder(code) != 1:
            return None
        body = self.characters("iban", code[4:])
        return _in_place(text, f"{code[:2]}{98 - _remainder(code[:2] + '00' + body):02}{body}")

    def iso(self, text: str) -> str | None:
        new = self._day(*map(int, text.split("-")))
        return new and f"{new:%Y-%m-%d}"

    def dmy(self, text: str) -> str | None:
        """Day or month first; month first only if the day cannot be."""
        mark = "/" if "/" in text else "."
        first, second, year = text.split(mark)
        order = (0, 1) if int(second) <= 12 else (1, 0)
        pair = (int(first), int(second))
        new = self._day(int(year), pair[order[1]], pair[order[0]])
        if new is None:
            return None
        parts = (new.day, new.month)
        return mark.join([f"{parts[order[0]]:0{len(first)}}", f"{parts[order[1]]:0{len(second)}}", f"{new.year}"])

    def _day(self, year: int, month: int, day: int) -> dt.date | None:
        try:
            place = dt.date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= place < _DAYS:
            return None
        return dt.date.fromordinal(_FIRST_DAY + self.permute("day", place, _DAYS))

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        spans = []
        for begin in (_DIGITS, _ACCOUNT):
            place = begin.search(text)
            while place:
                start = end = place.start()
                found = _NUMBERS.match(text, start)
                if found and not (start and (text[start - 1].isalnum() or text[start - 1] in "_.")):
                    value = found.group()
                    new = getattr(self, found.lastgroup)(value)
                    while new is None and found.lastgroup == "iban" and " " in value:
                        value = value.rpartition(" ")[0]  # words in capitals may follow an account
                        new = self.iban(value)
                    if new is not None:
                        end = start + len(value)
                        spans.append((start, end, new))
                place = begin.search(text, max(end, start + 1))
        at = text.find("@")
        while at >= 0:
            name, domain = _LOCAL.search(text[max(0, at - 64) : at]), _DOMAIN.match(text, at + 1, at + 254)
            if name and domain:
                spans.append((at - len(name.group()), at, self.characters("mail", name.group())))
            at = text.find("@", at + 1)
        out, done, count = [], 0, 0
        for start, end, new in sorted(spans):
            if start >= done:
                out += [text[done:start], new]
                done, count = end, count + 1
        return "".join([*out, text[done:]]), count


def _in_place(text: str, new: str) -> str:
    """``text`` with its letters and digits replaced in turn by those of ``new``."""
    fresh = iter(new)
    return "".join(next(fresh) if c.isalnum() else c for c in text)


def _dialled(digits: str) -> bool:
    """Whether area code and exchange of a ten-digit phone number begin with 2 to 9."""
    return digits[0] > "1" and digits[3] > "1"


def _luhn(digits: str) -> int:
    """The Luhn sum modulo 10; 0 for a valid number."""
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def _remainder(code: str) -> int:
    """An account number's remainder modulo 97; 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def secret_key(spark: SparkSession) -> str:
    """The key in the session's ``KEY_SETTING``, or a new one that nobody knows.

    With a key of one's own, equal values get equal pseudonyms in all runs; with a new one only
    within the run, and no one can compute them again.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised(text: Column, key: str) -> Column:
    """``text, replaced`` of a text column: the text with pseudonyms and the number of values replaced.

    A null text stays null with 0 replaced.  Texts without personal data are
    returned as they are.  ``key`` must be secret; with another key, values get
    other pseudonyms.
    """

    @F.pandas_udf("text string, replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonymiser(key)
        return pd.DataFrame([(None, 0) if t is None else names.replace(t) for t in texts], columns=["text", "replaced"])

    return replace(text)
