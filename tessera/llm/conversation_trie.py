"""The tree of shared beginnings of conversations.

Conversations are sorted by their turns, so those that begin alike stand side by side.
Every block of the sorted rows is peeled from its greatest depth: conversations that end
at a depth join those already cut down to it, equal ones become one node with all
its figures, the last turn is cut off and the rest is grouped again.

Only nodes on the edge of a block can go on in the next one.  All figures are sums once
a node that the block before has seen already is counted there alone, so the parts of such
nodes are added up afterwards.  The number of Spark stages does not depend on the depth,
and a conversation that a third of all rows repeat is spread over many blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import WORD
from tessera.operators.ordering import slice_count
from tessera.plans.storage import shared_root

#: Bytes that stand for one turn in a path.
STEP = 16
_FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PARTS = f"{_FIGURES}, ends string, first_end long, key binary, parent_key binary"


class Node:
    """One beginning of conversations, with the figures of those in a block that share it."""

    def __init__(self, path: bytes):
        self.path, self.parent, self.words = path, None, None
        self.least = self.members = self.children = self.leaves = self.saved = 0
        self.is_leaf = True
        self.ended: list[int] = []

    def add(self, least: int, members: int, words: np.ndarray) -> None:
        self.least = min(self.least, least) if self.members else least
        self.members += members
        self.words = words


def peel(ids: list[int], paths: list[bytes], words: list[np.ndarray], shared: int, covered: bool) -> list[Node]:
    """The nodes of a block of conversations sorted by path and id.

    ``shared`` is the depth down to which the first path agrees with the one before the
    block, -1 for the very first; ``covered`` tells whether the first path begins
    with all of that one.
    """
    ended = defaultdict(list)
    for at, path in enumerate(paths):
        ended[len(path) // STEP].append(at)
    seen = {paths[0][: STEP * d] for d in range(shared + 1)}
    nodes, level = [], {}
    for depth in range(max(ended), -1, -1):
        for at in ended[depth]:
            node = level.setdefault(paths[at], Node(paths[at]))
            node.add(ids[at], 1, words[at])
            node.ended.append(ids[at])
        above = {}
        for path, node in level.items():
            fresh = path not in seen
            node.leaves += node.is_leaf
            if covered and depth == shared and not fresh:
                node.leaves -= 1  # the last path before the block has counted itself as a leaf
            if depth:
                node.saved += (node.members - fresh) * int(node.words[depth - 1])
                parent = node.parent = above.setdefault(path[:-STEP], Node(path[:-STEP]))
                parent.add(node.least, node.members, node.words)
                parent.is_leaf = False
                parent.children += fresh
                parent.leaves += node.leaves
                parent.saved += node.saved
            nodes.append(node)
        level = above
    return nodes


def _agreement(one: bytes, other: bytes) -> int:
    """The depth down to which two paths agree."""
    most = min(len(one), len(other)) // STEP
    return next((d for d in range(most) if one[d * STEP : (d + 1) * STEP] != other[d * STEP : (d + 1) * STEP]), most)


def _peel_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for batch in batches:
        if batch.empty:
            continue
        ids, paths = batch["conv_id"].tolist(), batch["path"].tolist()
        if last is None:
            shared, covered = int(batch["shared"].iloc[0]), bool(batch["covered"].iloc[0])
        else:
            shared = _agreement(last, paths[0])
            covered = shared * STEP == len(last)
        last = paths[-1]
        nodes = peel(ids, paths, batch["words"].tolist(), shared, covered)
        edge = {p[: STEP * d] for p, most in ((paths[0], shared), (last, len(last) // STEP)) for d in range(most + 1)}
        names = {p: blake2b(p, digest_size=STEP).digest() for p in edge}
        rows = []
        for n in nodes:
            name, above = names.get(n.path), n.parent and names.get(n.parent.path)
            ends = ",".join(map(str, n.ended))
            rows.append((
                n.least, len(n.path) // STEP, n.parent.least if n.parent and not above else None,
                n.members, n.children, n.leaves, n.saved,
                ends if name else sha256(ends.encode()).hexdigest(), n.ended[0] if n.ended else None, name, above,
            ))
        columns = list(zip(*rows))
        names_of = [c.split()[0] for c in _PARTS.split(", ")]
        yield pd.DataFrame({c: pd.array(v, "Int64") if i < 7 or c == "first_end" else pd.Series(v, dtype=object)
                            for i, (c, v) in enumerate(zip(names_of, columns))})


def _join_parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of the ended conversations of nodes whose parts come one after another, in order."""
    key, digest, any_yet = None, None, False
    for batch in batches:
        done = []
        for name, ends in zip(batch["key"], batch["ends"]):
            if name != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest, any_yet = name, sha256(), False
            if ends:
                digest.update(("," * any_yet + ends).encode())
                any_yet = True
        yield pd.DataFrame(done, columns=["key", "ends_sha256"], dtype=object)
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"], dtype=object)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns that conversations share.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's turns are
    ordered by ``turn``, null first, and turns of equal number in a fixed order of their
    contents; null roles and texts are empty ones.  ``conversations`` may list
    further ``conv_id`` that have no turns and belong to the root alone.  Rows without
    a ``conv_id`` take no part, and without conversations there are no nodes.

    A node is named by ``conv_id``, the smallest conversation in it, and ``depth``; the
    root has depth 0.  ``n_convs`` conversations begin with it, ``n_children``
    nodes follow directly and ``n_leaves`` of its subtree have none.  ``saved_tokens`` are
    the words that need no second reading if each node of the subtree is read once.
    ``ends_sha256`` is the SHA-256 of the ids that end there, ascending and joined by commas.

    One conversation is held as a row, with about 20 bytes for each turn.
    """
    shared_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    step = F.struct(
        "turn",
        F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(2 * STEP)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = steps.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = whole.select(
        "conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words")
    )
    ranged = paths.repartitionByRange(slice_count(turns.sparkSession), "path", "conv_id")
    ordered = ranged.sortWithinPartitions("path", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint()

    # one row for each partition: how its first path agrees with the last one before it
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("part")))
    depth = F.expr(f"int(least(length(first), length(before)) / {STEP})")
    same = F.filter(
        F.sequence(F.lit(0), depth),
        lambda d: F.substring("first", F.lit(1), d * STEP) == F.substring("before", F.lit(1), d * STEP),
    )
    edges = edges.withColumn("shared", F.when(F.col("before").isNull(), -1).otherwise(F.size(same) - 1))
    edges = edges.select("part", "shared", F.expr(f"coalesce(shared * {STEP} = length(before), false)").alias("covered"))
    parts = ordered.join(F.broadcast(edges), "part").mapInPandas(_peel_blocks, _PARTS).checkpoint()

    cut = parts.filter("key is not null")
    sums = cut.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.first("parent_key").alias("parent_key"),
    )
    in_order = cut.select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    digests = in_order.mapInPandas(_join_parts, "key binary, ends_sha256 string")
    joined = sums.join(digests, "key").checkpoint()

    figures = [c.split()[0] for c in _FIGURES.split(", ")]
    inner = parts.filter("key is null").withColumnRenamed("ends", "ends_sha256")
    settled = inner.filter("parent_key is null").select(*figures, "ends_sha256")
    open_nodes = inner.drop("parent_conv_id").unionByName(joined, allowMissingColumns=True).filter("parent_key is not null")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    root = joined.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (
        open_nodes.join(parents, "parent_key")
        .select(*figures, "ends_sha256")
        .unionByName(settled)
        .unionByName(root.select(*figures, "ends_sha256"))
    )
