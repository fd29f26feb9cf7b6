"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tessera.plans.storage import shared_root


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int, value: Column, most_bytes: int | None = None
) -> list[Row]:
    """``label`` and ``value`` of at most ``most`` labelled documents, none of them held out.

    They are taken in the order of a hash of their ids, so the sample is random
    but repeatable.  ``value`` is an expression over the column ``text``; it should be small,
    since the rows are returned to the driver, one for each id and label however
    often a document is repeated.  If ``most_bytes`` is given, ``value`` is binary and the
    sample ends before the document that would exceed it.  The sampled labels are at most
    ``most`` rows and are broadcast, so texts are not shuffled.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most)
    )
    matched = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
    rows = matched.groupBy("id", "label").agg(F.min(value).alias("value")).withColumn("place", F.xxhash64("id"))
    if most_bytes is not None:
        shared_root(docs.sparkSession)
        rows, held, end = rows.checkpoint(), 0, None
        for size in sorted(rows.select("place", F.length("value").alias("bytes")).collect()):
            held += size["bytes"]
            if held > most_bytes:
                end = size["place"]
                break
        rows = rows if end is None else rows.filter(F.col("place") < end)
    return sorted(rows.collect(), key=lambda r: (r["id"], r["label"]))
