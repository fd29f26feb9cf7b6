"""Text expressions: comma splitting and fixed renderings of numbers.

Everything here is built from Spark's own string functions, so it runs in the JVM
with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on every separator, with no quoting rules, dropping trailing empty fields.

    This is the classic ``String.split`` behaviour: ``'a,b,,'`` gives ``[a, b]``,
    ``',a'`` gives ``['', a]``, an empty line gives ``['']`` and a line made only
    of separators gives ``[]``.  Spark's ``split`` keeps trailing empties, so they
    are stripped from the text first; a carriage return after them is text.  ``sep`` is
    one character.
    """
    sep_re = _regex_quote(sep)
    stripped = F.rtrim(line, F.lit(sep))
    only_seps = (F.length(line) > 0) & (F.length(stripped) == 0)
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(F.split(stripped, sep_re, -1))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def four_places(v: Column) -> Column:
    """A double as text with exactly four decimals, rounded half up (``0.8889``)."""
    return v.cast("decimal(38,4)").cast("string")


# Fixed-point scales tried when looking for the shortest decimal that reads back
# as the same 32-bit float.
_FLOAT_SCALES = range(1, 18)


def float32_text(v: Column) -> Column:
    """Shortest round-trip decimal text of a value as a 32-bit float, at least one fractional digit.

    ``0.5``, ``1.0``, ``0.8888889``.  The first fixed-point rounding (ties to
    even, scale 1, 2, ...) that parses back to the same float is the shortest such
    text.  Values that need more places than tried fall back to Spark's own cast.
    """
    f = v.cast("float")
    exact = f.cast("double").cast("decimal(38,18)")
    candidates = []
    for scale in _FLOAT_SCALES:
        text = F.bround(exact, scale).cast("string")
        candidates.append(F.when(text.cast("float") == f, text))
    return F.when(f.isNotNull(), F.coalesce(*candidates, f.cast("string")))
