"""Dense clusters of readings of any shape and place (DBSCAN).

A reading is core if a given share of all readings lies within ``reach`` of it, so dense places
are few however many readings there are.  The work narrows down to them:

1. Blocks as wide as the reach are counted.  A core reading can only lie where a block and those
   around it hold enough readings; at most 9 times ``parts`` blocks do, whatever the table's
   size.  All other readings are left aside but for those next to these blocks.
2. Blocks are cut into ``SPLIT`` x ``SPLIT`` squares.  Counts of the squares that lie wholly
   within reach, and of those that reach touches, settle most squares without looking at a reading.
3. Squares left open are halved, and again as long as they hold many places.  What lay wholly within
   reach stays counted, so only what the circle cuts through is looked at anew.  Squares shrink
   as the table grows, and the work grows with the readings instead of their square.
4. Only places in the squares left open at last are compared with places, and only with those in
   squares that their circle cuts through.

Clusters are joined in the same way: squares side by side first, then those wholly within reach of
each other, and halved squares and single places only between clusters that no square joins.  Readings at one place count as one place with a
weight, so a device that always reports the same place costs nothing.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.ordering import slice_count
from tessera.plans.storage import new_work_dir
from tessera.plans.tables import write_table

#: Squares to a side of a block.
SPLIT = 8
#: From here on two different 32-bit coordinates are more than any sensible reach apart.
_SPARSE = 2.0**40
_SQUARE = ["sx", "sy"]
#: Squares are halved until comparing their places costs less than this many times the next halving ...
_WORTH = 8
#: ... or so few comparisons are left that a further step is not worth its start.
_FEW = 100_000_000
#: Places that so many halvings do not part are compared one by one; offsets double with each.
_FINEST = 7
#: Half of the squares next to a square; the other half sees it from there.
_NEXT = [(0, 1), (1, -1), (1, 0), (1, 1)]


def _square(v: Column, side: float, level: int = 0) -> Column:
    """The square of a coordinate along one axis, its side halved ``level`` times.

    Huge coordinates get a square for each value, far from all others, made of their
    exponent and mantissa.
    """
    power = F.floor(F.log2(F.abs(v)))
    own = (power * 2**26 + F.abs(v) / F.pow(F.lit(2.0), power - 23)) * 1024 + 2.0**45
    return F.when(F.abs(v) < _SPARSE, F.floor(v / (side / 2**level))).otherwise((F.signum(v) * own).cast("long") * 2**level)


def _offsets(whole: bool) -> list[tuple[int, int]]:
    """Squares wholly within reach of every place of the square at (0, 0), or those only partly so."""
    far = SPLIT + 1
    found = []
    for i in range(-far, far + 1):
        for j in range(-far, far + 1):
            most = (abs(i) + 1) ** 2 + (abs(j) + 1) ** 2
            least = max(abs(i) - 1, 0) ** 2 + max(abs(j) - 1, 0) ** 2
            if (most <= SPLIT**2) if whole else (least <= SPLIT**2 < most):
                found.append((i, j))
    return found


def _halved(cut: list[tuple[int, int]], split: int) -> list[tuple[int, int, int, int, bool]]:
    """What becomes of the offsets that the circle cuts when squares are halved to ``split`` a block.

    Each has the half along x and y that it is seen from, the offset there, and whether the square
    lies wholly within reach.  Squares out of reach are left out.
    """
    found = []
    for px, py, a, b in itertools.product((0, 1), repeat=4):
        for i, j in ((2 * i + a - px, 2 * j + b - py) for i, j in cut):
            if max(abs(i) - 1, 0) ** 2 + max(abs(j) - 1, 0) ** 2 <= split**2:
                found.append((px, py, i, j, (abs(i) + 1) ** 2 + (abs(j) + 1) ** 2 <= split**2))
    return found


def _around(squares: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """``squares`` once for each offset, with the square there as ``tx, ty``."""
    listed = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in offsets))
    moved = squares.withColumn("_o", F.explode(listed))
    return moved.withColumns({"tx": F.col("sx") + F.col("_o.i"), "ty": F.col("sy") + F.col("_o.j")}).drop("_o")


def _there(df: DataFrame, *columns: str) -> DataFrame:
    """The square of ``df`` renamed to join what lies around, and ``columns`` with ``t_`` before their names."""
    return df.select(F.col("sx").alias("tx"), F.col("sy").alias("ty"), *(F.col(c).alias(f"t_{c}") for c in columns))


def _near(reach: float) -> Column:
    """Whether the places ``x, y`` and ``t_x, t_y`` are within reach of each other."""
    dx, dy = F.col("x") - F.col("t_x"), F.col("y") - F.col("t_y")
    return dx * dx + dy * dy <= reach * reach


def _reached(
    asked: DataFrame, one: DataFrame, other: DataFrame, key: list[str], need: int, reach: float, folder: str
) -> DataFrame:
    """The places of ``one`` with at least ``need`` readings of ``other`` within reach, with the ``key`` of those.

    ``asked`` has the squares and keys in question; readings count for each key by themselves.  Both
    tables of places have ``x, y, n``, and ``other`` has the key.
    """
    spark, side = asked.sparkSession, reach / SPLIT

    def squares(places: DataFrame, level: int, *names: str) -> DataFrame:
        return places.withColumns({c: _square(F.col(v), side, level) for c, v in zip(names, "xy")})

    def spread(df: DataFrame, name: str) -> DataFrame:
        return write_table(df.repartition(slice_count(spark)), f"{folder}/{name}-{level}")

    level, split, found = 0, SPLIT, []
    cut = _offsets(whole=False)
    ring = [(px, py, i, j, w) for px in (0, 1) for py in (0, 1) for w in (True, False) for i, j in _offsets(whole=w)]
    left = asked.select(F.col("sx").alias("ux"), F.col("sy").alias("uy"), *key, F.lit(0).cast("long").alias("sure"))
    while True:
        up = 1 if level else 0
        own = squares(one, level, *_SQUARE).groupBy(*_SQUARE).agg(F.count(F.lit(1)).alias("k"))
        own = own.withColumns({"ux": F.shiftright("sx", up), "uy": F.shiftright("sy", up)}).join(left, ["ux", "uy"])
        own = spread(own.drop("ux", "uy"), "halves")
        there = squares(other, level, "tx", "ty").groupBy("tx", "ty", *key)
        there = write_table(there.agg(F.sum("n").alias("t_n"), F.count(F.lit(1)).alias("t_k")), f"{folder}/there-{level}")
        offsets = F.broadcast(spark.createDataFrame(ring, "px int, py int, i int, j int, whole boolean"))
        half = (F.col("sx").bitwiseAND(1) == F.col("px")) & (F.col("sy").bitwiseAND(1) == F.col("py"))
        bounds = (
            own.join(offsets, half)
            .withColumns({"tx": F.col("sx") + F.col("i"), "ty": F.col("sy") + F.col("j")})
            .join(there, ["tx", "ty", *key])
            .groupBy(*_SQUARE, *key, "sure", "k")
            .agg(
                F.sum("t_n").alias("all"),
                F.sum(F.when(F.col("whole"), F.col("t_n")).otherwise(0)).alias("more"),
                F.sum(F.when(F.col("whole"), 0).otherwise(F.col("t_k"))).alias("t_k"),
            )
            .filter(F.col("sure") + F.col("all") >= need)
            .select(*_SQUARE, *key, (F.col("sure") + F.col("more")).alias("sure"), (F.col("k") * F.col("t_k")).alias("pairs"))
        )
        bounds = write_table(bounds, f"{folder}/bounds-{level}")
        placed = squares(one, level, *_SQUARE)
        found.append(placed.join(bounds.filter(F.col("sure") >= need).drop("sure", "pairs"), _SQUARE).select(*one.columns, *key))
        unsettled = bounds.filter(F.col("sure") < need).drop("pairs")
        pairs, count = bounds.filter(F.col("sure") < need).agg(F.sum("pairs"), F.count(F.lit(1))).first()
        if not pairs or pairs <= max(_FEW, _WORTH * count * len(cut)) or level == _FINEST:
            break
        level, split = level + 1, 2 * split
        ring = _halved(cut, split)
        cut = [(i, j) for px, py, i, j, whole in ring if not (px or py or whole)]
        left = unsettled.withColumnsRenamed({"sx": "ux", "sy": "uy"})

    if pairs:
        offsets = F.broadcast(spark.createDataFrame(cut, "i int, j int"))
        beside = squares(other, level, "tx", "ty").select("tx", "ty", *key, F.col("x").alias("t_x"), F.col("y").alias("t_y"), F.col("n").alias("t_n"))
        own = [c for c in one.columns if c not in _SQUARE]
        single = (
            placed.select(*own, *_SQUARE).join(unsettled, _SQUARE)
            .crossJoin(offsets)
            .withColumns({"tx": F.col("sx") + F.col("i"), "ty": F.col("sy") + F.col("j")})
            .join(beside, ["tx", "ty", *key])
            .filter(_near(reach))
            .groupBy(*own, *key, "sure").agg(F.sum("t_n").alias("more"))
            .filter(F.col("sure") + F.col("more") >= need)
        )
        found.append(single.select(*own, *key))
    return functools.reduce(DataFrame.unionByName, (f.select(*(c for c in one.columns if c not in _SQUARE), *key) for f in found))


def density_clusters(points: DataFrame, reach: float = 50.0, parts: int = 1000) -> DataFrame:
    """``cluster_id, n_core, n_border, n_devices, min_x, max_x, min_y, max_y`` of each dense cluster.

    Readings are near if the line between them is at most ``reach`` long, in double precision.  A
    reading is core if one in ``parts`` of all readings or more, itself included, is near it.
    Core readings near each other share a cluster, named by its smallest ``point_id``; other
    readings near one of them border on it, on several clusters if so placed.  Readings without
    finite coordinates take no part, and rows of equal ``point_id`` are one reading.
    """
    spark = points.sparkSession
    folder = new_work_dir(spark, "clusters")
    side = reach / SPLIT

    def spread(df: DataFrame, name: str) -> DataFrame:
        """A table in as many files as there are slices: few rows here can make many in the next step."""
        return write_table(df.repartition(slice_count(spark)), f"{folder}/{name}")

    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))  # false for NaN, the greatest number
    seen = points.filter(finite).dropDuplicates(["point_id"])
    x, y = (F.col(c).cast("double").alias(c) for c in "xy")
    seen = seen.select("point_id", "source_id", x, y).groupBy("x", "y", "source_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("point_id").alias("first")
    )
    seen = seen.withColumns({"sx": _square(F.col("x"), side), "sy": _square(F.col("y"), side)})
    seen = write_table(seen, f"{folder}/seen")

    # 1. blocks in which a reading can be core, and the places in and next to them
    block = {c: F.floor(F.col(c) / SPLIT) for c in _SQUARE}
    blocks = seen.groupBy(*(b.alias(c) for c, b in block.items())).agg(F.sum("n").alias("n"))
    blocks = write_table(blocks, f"{folder}/blocks")
    total = blocks.agg(F.sum("n")).first()[0] or 0
    ring = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    held = _around(blocks, ring).groupBy(F.col("tx").alias("sx"), F.col("ty").alias("sy")).agg(F.sum("n").alias("n"))
    dense = write_table(held.filter(F.col("n") * parts >= total).select(*_SQUARE), f"{folder}/dense")
    beside = _around(dense, ring).select(F.col("tx").alias("bx"), F.col("ty").alias("by")).distinct()
    inside = dense.select(F.col("sx").alias("bx"), F.col("sy").alias("by"), F.lit(True).alias("dense"))
    wanted = write_table(beside.join(inside, ["bx", "by"], "left"), f"{folder}/wanted")
    close = seen.withColumns({"bx": block["sx"], "by": block["sy"]}).join(wanted, ["bx", "by"])
    places = close.groupBy("x", "y", *_SQUARE).agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.first("dense").alias("dense")
    )
    places = spread(places, "places")

    # 2. to 4. squares settled by counts, and places compared one by one where counts leave it open
    open_squares = places.filter("dense").select(*_SQUARE).distinct()
    need = -(-total // parts)
    core = _reached(open_squares, places.drop("dense"), places, [], need, reach, f"{folder}/core_places")
    core = spread(core.withColumns({"sx": _square(F.col("x"), side), "sy": _square(F.col("y"), side)}), "core")

    # clusters of neighbouring squares with core places, then of those that reach each other
    named = write_table(core.groupBy(*_SQUARE).agg(F.min("first").alias("first")), f"{folder}/named")
    side_by_side = _around(named, _NEXT).join(_there(named, "first"), ["tx", "ty"]).select("first", "t_first")
    tied = connected_components(side_by_side).select(F.col("id").alias("first"), "component")
    group = F.coalesce("component", "first").alias("cluster")
    rough = spread(named.join(tied, "first", "left").select(*_SQUARE, group), "rough")
    pair = ["cluster", "t_cluster"]

    whole, partly = _offsets(whole=True), _offsets(whole=False)

    def meeting(offsets: list[tuple[int, int]]) -> DataFrame:
        return _around(rough, offsets).join(_there(rough, "cluster"), ["tx", "ty"]).filter("cluster < t_cluster")

    joined = write_table(meeting(whole).select(*pair).distinct(), f"{folder}/joined")
    apart = meeting(partly).join(joined, pair, "left_anti").select(*_SQUARE, "t_cluster").distinct()
    parted = core.join(rough, _SQUARE)
    by_place = _reached(
        apart, parted.select("x", "y", "n", "cluster"), parted.select("x", "y", "n", F.col("cluster").alias("t_cluster")),
        ["t_cluster"], 1, reach, f"{folder}/meeting",
    ).select(*pair).distinct()
    merged = connected_components(joined.unionByName(by_place)).select(F.col("id").alias("cluster"), "component")
    final = F.coalesce("component", "cluster").alias("cluster_id")
    clusters = write_table(rough.join(merged, "cluster", "left").select(*_SQUARE, final), f"{folder}/clusters")

    members = core.join(clusters, _SQUARE)
    outer = places.join(core.select("x", "y"), ["x", "y"], "left_anti").select("x", "y", *_SQUARE, "n")
    outer = spread(outer, "outer")
    beside = _around(outer.select(*_SQUARE).distinct(), whole + partly).join(_there(clusters, "cluster_id"), ["tx", "ty"])
    beside = beside.select(*_SQUARE, F.col("t_cluster_id").alias("cluster_id")).distinct()
    border = _reached(beside, outer.select("x", "y", "n"), members, ["cluster_id"], 1, reach, f"{folder}/border")
    border = border.groupBy("cluster_id").agg(F.sum("n").alias("n_border"))

    extent = (f(c).cast("float").alias(f"{name}_{c}") for c in "xy" for name, f in (("min", F.min), ("max", F.max)))
    sizes = members.groupBy("cluster_id").agg(F.sum("n").alias("n_core"), *extent)
    devices = (
        seen.join(members.select("x", "y", "cluster_id"), ["x", "y"])
        .select("cluster_id", "source_id").distinct()
        .groupBy("cluster_id").agg(F.count("source_id").alias("n_devices"))
    )
    return (
        sizes.join(devices, "cluster_id")
        .join(border, "cluster_id", "left")
        .select(
            "cluster_id", "n_core", F.coalesce("n_border", F.lit(0)).cast("long").alias("n_border"), "n_devices",
            "min_x", "max_x", "min_y", "max_y",
        )
    )
