"""Reading embeddings that may be damaged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sound(vector: Column) -> Column:
    """Whether an array of numbers is not null, not empty and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))
