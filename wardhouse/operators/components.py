"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length. A node's neighbours are only ever
aggregated to their minimum and joined back, so a high-degree node doesn't overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's smallest node.

    Roots themselves and isolated nodes are omitted from the result.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()
    while True:
        edges = materialise(edges, "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = lookup(
        edges, _find_min_neighbours(edges).toDF("root", "lowest"), "root"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined_df = lookup(edges, _find_min_neighbours(edges), "node", "inner")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, id)")
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()
