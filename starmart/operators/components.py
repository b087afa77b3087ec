"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count grows with the logarithm of the longest path, and no iteration increases the
edge count. Nothing is broadcast, and the edges of a high-degree node are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from starmart.operators.joins import add_group_aggregates
from starmart.operators.reshape import stack
from starmart.session import frees_scratch, materialize


@frees_scratch
def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node of its component.

    Roots and nodes that have only self-loops are omitted from the result.
    """
    edges = pairs.select(
        greatest(left, right).alias("node"), least(left, right).alias("other")
    )
    while True:
        # A checkpoint would keep Spark's size estimate, which every join squares. After a dozen
        # iterations, just computing that estimate stalls the job.
        edges = materialize(
            edges.filter(col("node") != col("other")).distinct(), "links"
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, other = col("node"), col("other")
    return stack(
        edges, [], [{"node": node, "other": other}, {"node": other, "other": node}]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    is_unfinished = (F.min("other") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unfinished.alias("is_unfinished"))
    )
    return nodes.filter("is_unfinished").isEmpty()


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return add_group_aggregates(
        edges, ["node"], ["other"], {"smallest": F.min("other")}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    larger_endpoint = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return _with_smallest_neighbour(edges).select(
        larger_endpoint.alias("node"), col("smallest").alias("other")
    )
