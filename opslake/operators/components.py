"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain of n nodes converges in about log n iterations. Each step
is an aggregation and a lookup join, so no node's adjacency list is ever collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.joins import lookup_join
from opslake.runtime.scratch import iterate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node id.

    ``edges`` must have two columns of non-null node ids. The minimum nodes themselves are omitted.
    """
    id_cols = edges.columns
    links = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("neighbour")
    )
    links = links.filter(F.col("node") != F.col("neighbour")).distinct()
    stars = iterate(
        links, lambda stored: _small_star(_large_star(stored), stored), _is_star_forest
    )
    return stars.withColumnRenamed("neighbour", "component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour. ``links`` always point from larger to smaller id."""
    return links.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "neighbour")
    joined = lookup_join(links, min_neighbours, ["neighbour"])
    return joined.select("node", F.coalesce("least", "neighbour").alias("neighbour"))


def _small_star(links: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour.

    ``stored_links`` are the links before the large-star step, which leaves ``node`` unchanged.
    """
    points_to_min = F.col("neighbour") == F.col("least")
    source_node = F.when(points_to_min, F.col("node")).otherwise(F.col("neighbour"))
    joined = lookup_join(
        links, _min_neighbours(links), ["node"], "inner", drawn_from=stored_links
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    nodes = links.select(
        F.posexplode(F.array("neighbour", "node")).alias("points", "id")
    )
    degrees = nodes.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
