"""Connected components for clustering near-duplicate pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tillcast.llm.frames import materialise, with_salted_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edges (``node``, ``other``) with its component's minimum node ID.

    Returns ``node`` and ``root``, excluding the roots themselves. Large-star and small-star steps
    alternate (Kiveris et al., 2014), so a chain converges in a logarithmic number of iterations,
    the edge count never grows, and a high-degree node's edges stay distributed across tasks.
    """
    canonical_edges = edges.filter("node != other").select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    links = materialise(canonical_edges.distinct(), "links")
    while not _is_star_forest(links):
        links = materialise(_small_star(_large_star(links)).distinct(), "links")
    return links.withColumnRenamed("other", "root")


def spanning_stars(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to at most one (node, root) edge per node, preserving connectivity.

    Node IDs must be less than ``num_nodes``.
    """
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    nodes = np.flatnonzero(root != np.arange(num_nodes))
    return nodes, root[nodes]


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``node``, ``other``) in both directions."""
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_salted_aggregate(edges, "node", "other", "smallest", F.min, "other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(symmetrise_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return node_stats.filter("smallest < node AND degree > 1").count() == 0
