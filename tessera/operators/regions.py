"""Connected regions of hot cells.

Regions are the connected components of the hot cells under 8-neighbour
adjacency.  The number of rounds grows with the logarithm of the longest region,
however thin and winding it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import GridSpec
from tessera.operators.components import connected_components
from tessera.operators.grid import adjacency
from tessera.plans.storage import shared_root


def connected_regions(hot: DataFrame, spec: GridSpec) -> DataFrame:
    """``cell_id, region_id, region_size`` for each cell of ``hot`` (``cell_id, cx, cy``).

    ``region_id`` is the smallest cell id in the region.
    """
    shared_root(hot.sparkSession)
    cells = hot.select("cell_id", "cx", "cy").checkpoint()  # scored once for links and labels
    links = (
        adjacency(cells, spec.dims())
        .select("cell_id", "neighbour_id")
        .join(cells.select(F.col("cell_id").alias("neighbour_id")), "neighbour_id")
    )
    tied = connected_components(links).withColumnRenamed("id", "cell_id")
    region = F.coalesce("component", "cell_id").alias("region_id")
    labels = cells.join(tied, "cell_id", "left").select("cell_id", region)
    sizes = labels.groupBy("region_id").agg(F.count(F.lit(1)).alias("region_size"))
    return labels.join(sizes, "region_id").select("cell_id", "region_id", "region_size")
