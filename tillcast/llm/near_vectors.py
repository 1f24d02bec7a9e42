"""Find near-duplicate embeddings using a nearest-neighbour graph and its connected components."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tillcast.llm.dense_groups import count_dense_links
from tillcast.llm.frames import materialise
from tillcast.llm.graph import symmetrise_edges, connected_components
from tillcast.llm.neighbour_graph import (
    SATURATED,
    NNDescentSettings,
    oversized_bucket_members,
    run_nn_descent,
    filter_links,
    assign_lsh_buckets,
    seed_graph,
)
from tillcast.llm.recall_audit import (
    SCATTERED,
    estimate_recall_by_stratum,
    sample_true_links,
    with_strata,
)
from tillcast.llm.vector_tiles import link_probes

log = logging.getLogger(__name__)


class NearVectorResult(NamedTuple):
    """The result of `find_near_vectors`.

    ``members`` has a row per input row: the id, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the id
    equals ``component_id``).
    ``links`` has the graph's edges at or above the threshold: ``id``, ``other_id`` and ``cosine``.
    Each vector is identified by the smallest id among its exact duplicates. If its links exceed
    the neighbour list capacity, only the closest are included.
    ``recall`` is the mean fraction of true links found per audited vector in the worst stratum:
    dense groups, oversized buckets or the rest. It is also 1 if an exhaustive comparison shows
    that there are no links.
    """

    members: DataFrame
    links: DataFrame
    recall: float


def find_near_vectors(
    vectors: DataFrame,
    settings: NNDescentSettings = NNDescentSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> NearVectorResult:
    """Link vectors with the same label and dimension whose cosine similarity meets the threshold.

    There are no false positives. Exact duplicates are searched once and are always linked. Where
    even the largest neighbour lists are saturated, links are counted exactly, so dense groups are
    not undercounted. A stratum whose audited recall is too low falls back to brute-force
    comparison with all vectors, regardless of cost.

    A row has no links if its label is null, or its vector is null, empty or zero, or contains a
    null or non-finite value. Repeated rows count as exact duplicates. A row with a null id is
    linked normally, but never supplies a component id and is not kept. Other columns are ignored,
    and empty input produces empty results.
    """
    row_nodes, points = _deduplicate_vectors(vectors, id_col, vector_col, label_col)
    graph = None
    for attempt in range(settings.max_attempts):
        buckets = assign_lsh_buckets(points, settings, attempt)
        graph = run_nn_descent(
            seed_graph(points, settings, attempt, graph, buckets), points, settings
        )
        roots, edges, dense_nodes = _decompose_graph(graph, settings)
        counts = _sum_link_counts(
            _count_links(points, roots, edges, dense_nodes, settings)
        )
        if attempt == 0:
            strata = with_strata(
                points, oversized_bucket_members(buckets, settings), dense_nodes
            )
            true_links = sample_true_links(strata, settings)
        recalls = estimate_recall_by_stratum(true_links, counts)
        if recalls.get(SCATTERED, 1) >= settings.min_recall:
            break

    exact_strata = set()
    while (
        low_recall_strata := {
            s for s, recall in recalls.items() if recall < settings.min_recall
        }
        - exact_strata
    ):
        log.warning(
            "The audited recall is only %.4f; comparing exactly", min(recalls.values())
        )
        exact_strata |= low_recall_strata
        flagged = strata.select(
            *points.columns, col("stratum").isin(exact_strata).alias("is_probe")
        )
        graph, exact_counts = link_probes(graph, flagged, settings)
        roots, edges, dense_nodes = _decompose_graph(graph, settings)
        non_probes = flagged.filter("NOT is_probe").drop("is_probe")
        counts = _sum_link_counts(
            exact_counts.union(
                _count_links(non_probes, roots, edges, dense_nodes, settings)
            )
        )
        recalls = estimate_recall_by_stratum(true_links, counts)
    return NearVectorResult(
        _build_members(row_nodes, roots, counts).withColumnRenamed("id", id_col),
        _map_links_to_ids(filter_links(graph, settings), row_nodes),
        min(recalls.values(), default=1.0),
    )


def _deduplicate_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-node mapping (``id``, ``node``, ``copies``) and the distinct valid vectors.

    Each invalid row gets a unique negative node id, so that null does not become a hot join key.
    """
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_usable = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    input_rows = vectors.select(
        col(id_col).alias("id"),
        xxhash64(label, size(vector)).alias("space"),
        vector.alias("vector"),
        is_usable.eqNullSafe(True).alias("is_usable"),
    )
    keys = ["space", "vector"]
    distinct_vectors = (
        input_rows.filter("is_usable").groupBy(*keys).agg(count("*").alias("copies"))
    )
    sorted_vectors = distinct_vectors.sortWithinPartitions(keys)
    points = materialise(
        sorted_vectors.withColumn("node", monotonically_increasing_id()), "points"
    )
    valid_rows = (
        input_rows.filter("is_usable").join(points, keys).select("id", "node", "copies")
    )
    invalid_rows = input_rows.filter("NOT is_usable").selectExpr(
        "id", "~monotonically_increasing_id()", "1L"
    )
    return materialise(valid_rows.union(invalid_rows), "vector-rows"), points


def _decompose_graph(
    graph: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the graph's component roots, symmetrised edges and dense nodes.

    A saturated neighbour list cannot hold all its links, so its node and that node's neighbours
    are marked as dense.
    """
    roots = connected_components(graph.filter("cosine IS NULL").select("node", "other"))
    edges = materialise(
        symmetrise_edges(filter_links(graph, settings)).distinct(), "edges"
    )
    saturated = graph.filter(col("floor") == SATURATED).select("node").distinct()
    dense_nodes = symmetrise_edges(edges.join(saturated, "node")).select(
        "node", lit(True).alias("is_dense")
    )
    return roots, edges, dense_nodes.distinct()


def _count_links(
    points: DataFrame,
    roots: DataFrame,
    edges: DataFrame,
    dense_nodes: DataFrame,
    settings: NNDescentSettings,
) -> DataFrame:
    """Return partial ``links`` counts per node among ``points``, excluding its own duplicates.

    Links among dense nodes are counted exactly, and all others are read from the edges.
    """
    endpoints = edges.select("node").distinct()
    flagged = points.join(dense_nodes, "node", "left").join(
        endpoints, "node", "left_semi"
    )
    linked_points = materialise(flagged.fillna({"is_dense": False}), "linked-points")
    neighbours = linked_points.selectExpr(
        "node AS other", "copies AS links", "is_dense AS other_is_dense"
    )
    joined_edges = edges.join(linked_points.select("node", "is_dense"), "node").join(
        neighbours, "other"
    )
    sparse_counts = joined_edges.filter("NOT (is_dense AND other_is_dense)").select(
        "node", "links"
    )
    dense_counts = count_dense_links(
        _with_root(linked_points.filter("is_dense"), roots), settings
    )
    return sparse_counts.union(dense_counts)


def _sum_link_counts(counts: DataFrame) -> DataFrame:
    return materialise(
        counts.groupBy("node").agg(F.sum("links").alias("links")), "counts"
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_members(
    row_nodes: DataFrame, roots: DataFrame, counts: DataFrame
) -> DataFrame:
    # Every linked node has a count, so a single join gives the rows both their counts and roots.
    nodes = materialise(_with_root(counts, roots), "linked-nodes")
    members = row_nodes.join(nodes, "node", "left").selectExpr(
        "id",
        "zeroifnull(links) + copies - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
    component_ids = materialise(
        members.groupBy("root").agg(F.min("id").alias("component_id")), "components"
    )
    return members.join(component_ids, "root").selectExpr(
        "id", "n_links", "component_id", "coalesce(id = component_id, false) AS kept"
    )


def _map_links_to_ids(links: DataFrame, row_nodes: DataFrame) -> DataFrame:
    canonical_ids = row_nodes.groupBy("node").agg(F.min("id").alias("id"))
    links_with_ids = links.join(canonical_ids, "node").join(
        canonical_ids.toDF("other", "other_id"), "other"
    )
    return links_with_ids.select("id", "other_id", "cosine")
