"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in a repeatable random order, once
through for every time it may be repeated.  A document's virtual finish time is
the number of words its source has served up to it, half of its own included,
divided by the source's target, so all sources pass time 1 when their targets are
met and a long document falls to the nearer side of that time.  All
queues are merged in the order of finish times and cut where the running total
reaches the budget.

Everything is a DataFrame operation on narrow rows; texts are read once, to count
their words.  A source with a third of all rows is summed in slices of its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import running_total, slice_count
from tessera.operators.ranking import global_rank
from tessera.plans.storage import shared_root

WEIGHTS = (5, 2, 1)
#: Words in the mix for each word of the corpus.
SHARE = 1.5
#: Times that a source may be used at most.
REPEATS = 2
SEED = 17
#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words each source gives to the mix.

    Sources in code point order, null last, take the weights in turn.  The
    targets are in proportion to the weights, but none is above ``repeats``
    times its source; what is cut there goes to the others by weight.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int") + 1)
    ranked = (
        global_rank(sizes, [F.col("source").asc_nulls_last()], "turn", kind="long")
        .withColumn("weight", turn.cast("double"))
        .withColumn("most", (repeats * F.col("source_size")).cast("double"))
        .checkpoint()
    )
    rate, before = 0.0, None
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    while rate != before:
        full = F.col("most") <= F.lit(rate) * F.col("weight")
        given, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        before = rate
        if open_weight:
            rate = max(rate, (budget - given) / open_weight)
    return ranked.select("source", "source_size", F.least("most", F.lit(rate) * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``id, source, size, source_size, target, times`` for every document.

    ``size`` is the number of words of the text (null: 0) and ``times`` how often
    the mix uses it, from 0 to ``repeats``.  Documents without words are never
    used.  A null source is a source of its own.  The choice depends on ids,
    sizes and ``seed`` only, so reruns agree; repeated rows are queued one by one
    and used alike where the cut does not fall between them.  An empty table
    gives an empty result.
    """
    shared_root(docs.sparkSession)
    slices = slice_count(docs.sparkSession)
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        place.alias("place"),
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats).withColumn("queue", _queue()).checkpoint()
    queued = (
        sized.withColumn("queue", _queue())
        .join(targets.drop("source"), "queue")
        .withColumn("slice", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * slices))
        .checkpoint()
    )
    served = running_total(queued, ["queue"], "slice", [F.col("place"), F.col("id"), F.col("size")], "size", "served")
    served = served.drop("slice", "place", "queue").checkpoint()

    merged = (
        served.filter("size > 0")
        .select("id", "size", F.posexplode(F.array(*[_finish(n) for n in range(repeats)])).alias("turn", "finish"))
        .withColumn("slice", F.floor(F.col("finish") / (1 + F.col("finish")) * slices))
        .checkpoint()
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    order = [F.col("finish"), F.col("id"), F.col("turn")]
    last = (
        running_total(merged, [], "slice", order, "size", "total")
        .filter(F.col("total") <= F.lit(budget))
        .agg(F.max(F.struct(*order)).alias("last"))
        .first()["last"]
    )
    times = F.lit(0)
    if last:
        cut = F.struct(*[F.lit(v).cast(merged.schema[n].dataType) for n, v in last.asDict().items()])
        for n in range(repeats):
            at = F.struct(_finish(n).alias("finish"), F.col("id"), F.lit(n).alias("turn"))
            times = times + F.when((F.col("size") > 0) & (at <= cut), 1).otherwise(0)
    return served.select("id", "source", "size", "source_size", "target", times.alias("times"))


def _queue() -> Column:
    """A name for the source that is never null."""
    return F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source")))


def _finish(turn: int) -> Column:
    """Virtual finish time of a document when its source is gone through for the ``turn``-th time."""
    return (F.col("served") - F.col("size") / 2 + turn * F.col("source_size")) / F.col("target")
