"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate until every vertex points at the
smallest id it can reach.  A large-star step ties each vertex's greater
neighbours to its smallest neighbour, a small-star step its smaller ones; links
never multiply, and the number of rounds grows with the logarithm of the graph.
Each step's result is checkpointed to the session's shared folder: lineage stays
short, a lost executor costs one step, and both sides of the next join are plain
exchanges, so adaptive execution can split a vertex that has a third of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import shared_root


def _star(links: DataFrame, greater: bool) -> DataFrame:
    """One star step over ``links`` (``a > b``), returned in the same form."""
    if greater:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).checkpoint()
    moved = links.join(roots, "a")
    if greater:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        own = roots.select("a", F.col("root").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(own)
    return moved.filter("a != b").distinct().checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for each linked id but the smallest of its component.

    ``links`` has two columns of longs, the ends of each link; order, repeats,
    self-links and nulls do not matter.  ``component`` is the smallest id that
    ``id`` can reach.  A table without links gives an empty result.
    """
    shared_root(links.sparkSession)
    one, other = links.columns
    links = (
        links.dropna()
        .select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
        .filter("a != b")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = seen
        links = _star(_star(links, greater=True), greater=False)
