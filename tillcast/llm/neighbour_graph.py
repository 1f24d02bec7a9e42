"""Approximate k-nearest-neighbour graph, refined by NN-descent (Dong et al., 2011).

``points`` is a materialised table of distinct vectors: ``node``, ``space``, ``vector`` and ``copies``.
The graph has one row per neighbour-list entry: ``node``, ``other``, ``cosine``, ``is_new``, and
``floor``, the similarity a candidate must exceed to enter that list. A link is an edge whose cosine
meets the threshold. Rows with a null cosine are not list entries; they only record that two nodes
are connected by links.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.frames import (
    map_cells,
    mean_arrays_by_key,
    materialise,
    with_salted_aggregate,
)
from tillcast.llm.vector_cells import (
    hyperplane_buckets,
    project_members,
    propose_neighbours,
)

# Sentinel floors for a neighbour list with spare capacity, and for one full of links at maximum size.
HAS_ROOM, SATURATED = -2.0, 2.0
_CANDIDATES_PER_CELL = 3
# A bucket is oversized when it exceeds this multiple of the target row count.
_OVERSIZE_FACTOR = 4
# Number of independent splits per level: first of an oversized bucket, then of oversized sub-buckets.
_BUCKET_SPLITS = (3, 1)


@dataclass(frozen=True)
class NNDescentSettings:
    """Similarity threshold, search parameters and recall audit settings for NN-descent.

    A neighbour list holds ``neighbours`` entries and doubles whenever it fills with links, up to
    ``max_neighbours``. Lists are seeded from random-hyperplane LSH buckets of about ``bucket_rows``
    rows, using enough hash tables that a pair at the threshold shares no bucket with probability
    ``seed_miss``. A task compares at most about ``cell_rows`` by ``cell_rows`` vectors at once.
    NN-descent iterates until it adds no links, or for at most ``max_steps`` if set.

    The audit samples about ``audit_rows`` vectors per stratum and grows the sample until
    ``audit_linked`` of them have links. A stratum whose recall is below ``min_recall`` falls back to
    exact comparison against all vectors. Scattered vectors benefit from new buckets, so their search
    is first retried with a new seed, for up to ``max_attempts`` attempts in total.
    """

    threshold: float = 0.98
    neighbours: int = 6
    max_neighbours: int = 48
    bucket_rows: int = 128
    seed_miss: float = 0.002
    cell_rows: int = 512
    max_steps: int | None = None
    audit_rows: int = 2_000
    min_recall: float = 0.99
    max_attempts: int = 3
    audit_linked: int = 500

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and not above 1")
        if min(self.audit_rows, self.audit_linked, self.max_attempts) < 1:
            raise ValueError(
                "audit_rows, audit_linked and max_attempts must be at least 1"
            )


def assign_lsh_buckets(
    points: DataFrame, settings: NNDescentSettings, seed: int = 0
) -> DataFrame:
    """Materialise each ``node`` with its LSH ``bucket`` in every hash table and the bucket ``size``."""
    max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    bits = max(math.ceil(math.log2(max_space_size / settings.bucket_rows)), 1)
    miss_prob = 1 - (1 - math.acos(settings.threshold) / math.pi) ** bits
    num_tables = (
        max(math.ceil(math.log(settings.seed_miss, miss_prob)), 2) if miss_prob else 2
    )
    bucket_fn = partial(hyperplane_buckets, tables=num_tables, bits=bits, seed=seed)
    return materialise(
        _with_bucket_size(points.mapInArrow(bucket_fn, "node long, bucket long")),
        "buckets",
    )


def oversized_bucket_members(
    buckets: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the members of buckets too large for all-pairs comparison during seeding."""
    return buckets.filter(
        col("size") > min(_OVERSIZE_FACTOR * settings.bucket_rows, settings.cell_rows)
    )


def seed_graph(
    points: DataFrame,
    settings: NNDescentSettings,
    seed: int = 0,
    graph: DataFrame | None = None,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Initialise or extend a graph by comparing vectors that share a bucket.

    ``buckets`` defaults to the result of `assign_lsh_buckets`. Oversized buckets are split, and any
    that remain too large are salted across several cells.
    """
    buckets = assign_lsh_buckets(points, settings, seed) if buckets is None else buckets
    split_buckets = _split_oversized_buckets(buckets, points, settings, seed)
    num_salts = ceil(col("size") / settings.cell_rows)
    salt = pmod(xxhash64("node", "bucket", lit(seed)), num_salts)
    members = split_buckets.select("node", xxhash64("bucket", salt).alias("cell"))
    return _local_join(
        members, points.withColumn("floor", lit(HAS_ROOM)), graph, settings
    )


def run_nn_descent(
    graph: DataFrame, points: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Compare each node's neighbours pairwise until the link count converges or ``max_steps`` is hit."""
    link_count = filter_links(graph, settings).count()
    for _ in islice(count(), settings.max_steps):
        members = _build_neighbourhoods(graph, settings)
        graph = _local_join(
            members, with_similarity_floors(points, graph), graph, settings
        )
        previous_count = link_count
        link_count = filter_links(graph, settings).count()
        if link_count == previous_count:
            break
    return graph


def filter_links(graph: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Return the edges whose cosine similarity meets the threshold."""
    return graph.filter(col("cosine") >= settings.threshold)


def with_similarity_floors(points: DataFrame, graph: DataFrame) -> DataFrame:
    """Add each point's neighbour-list ``floor`` and materialise the result."""
    floors = (
        graph.filter("cosine IS NOT NULL")
        .groupBy("node")
        .agg(F.max("floor").alias("floor"))
    )
    return materialise(
        points.join(floors, "node", "left").fillna({"floor": HAS_ROOM}), "floors"
    )


def merge_candidates(
    graph: DataFrame | None, offers: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Merge candidate edges (``node``, ``other``, ``cosine``) into the graph, keeping the nearest."""
    edges = offers.withColumn("is_new", lit(True))
    if graph is not None:
        edges = edges.union(graph.select("node", "other", "cosine", lit(False)))
    return materialise(_keep_nearest_neighbours(edges, settings), "neighbours")


def _with_bucket_size(buckets: DataFrame) -> DataFrame:
    return with_salted_aggregate(buckets, "bucket", "node", "size", F.sum, lit(1))


def _split_oversized_buckets(
    buckets: DataFrame,
    points: DataFrame,
    settings: NNDescentSettings,
    seed: int,
    splits: tuple[int, ...] = _BUCKET_SPLITS,
) -> DataFrame:
    """Split oversized buckets at their centroids, returning ``node``, ``bucket`` and ``size``.

    Hyperplanes through the origin barely separate vectors with a similar direction, such as
    embeddings of one topic. With random salting alone, a close pair would rarely share a cell.
    """
    is_oversized = col("size") > _OVERSIZE_FACTOR * settings.bucket_rows
    if buckets.filter(is_oversized).isEmpty():
        return buckets
    members = (
        buckets.filter(is_oversized)
        .join(points.drop("copies"), "node")
        .withColumn("cut", explode(sequence(lit(1), lit(splits[0]))))
        .withColumn("bucket", xxhash64("bucket", "cut"))
        .withColumn("bits", floor(log2(col("size") / settings.bucket_rows)))
    )
    schema = "node long, bucket long, heights array<float>"
    projected = materialise(
        members.mapInArrow(partial(project_members, seed=seed), schema), "heights"
    )
    sign_bits = zip_with(
        "heights", "centre", lambda projection, mean: projection > mean
    )
    sub_buckets = projected.join(
        mean_arrays_by_key(projected, "bucket", "heights", "centre"), "bucket"
    ).select("node", xxhash64("bucket", sign_bits).alias("bucket"))
    sub_buckets = _with_bucket_size(sub_buckets)
    if splits[1:]:
        sub_buckets = _split_oversized_buckets(
            materialise(sub_buckets, "buckets"), points, settings, seed, splits[1:]
        )
    return buckets.filter(~is_oversized).unionByName(sub_buckets)


def _build_neighbourhoods(graph: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Build a cell per node with a new neighbour: the node plus its forward and reverse neighbours.

    Hub nodes keep only their nearest neighbours, so cell size is bounded by the maximum list size.
    """
    bidirectional_edges = graph.filter("cosine IS NOT NULL").selectExpr(
        "stack(2, node, other, other, node) AS (cell, node)", "cosine", "is_new"
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy(desc("cosine"), "node"))
    return (
        bidirectional_edges.withColumn("rank", rank)
        .filter(col("rank") <= 2 * settings.max_neighbours)
        .groupBy("cell")
        .agg(collect_set("node").alias("nodes"), bool_or("is_new").alias("is_new"))
        .filter("is_new")
        .select("cell", explode(array_append("nodes", col("cell"))).alias("node"))
    )


def _local_join(
    members: DataFrame,
    points: DataFrame,
    graph: DataFrame | None,
    settings: NNDescentSettings,
) -> DataFrame:
    propose = partial(
        propose_neighbours,
        threshold=settings.threshold,
        offers=_CANDIDATES_PER_CELL,
        max_links=settings.max_neighbours,
    )
    cells = members.join(points.drop("copies"), "node")
    candidates = map_cells(
        cells, ["space", "node"], propose, "node long, other long, cosine double"
    )
    return merge_candidates(graph, candidates, settings)


def _keep_nearest_neighbours(
    edges: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Keep each node's top-k edges, doubling k up to ``max_neighbours`` while links fill the list."""
    node_window = Window.partitionBy("node", when(col("cosine").isNull(), col("other")))
    link_count = count_if(col("cosine") >= settings.threshold).over(node_window)
    doublings = greatest(floor(log2(col("links") / settings.neighbours)) + 1, lit(0))
    capacity = least(
        settings.neighbours * F.pow(2, doublings), lit(settings.max_neighbours)
    )
    kth_cosine = F.max(when(col("rank") == capacity, col("cosine"))).over(node_window)
    saturated_floor = when(col("links") == settings.max_neighbours, SATURATED)
    return (
        edges.groupBy("node", "other", isnull("cosine"))
        .agg(F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new"))
        .withColumn(
            "rank", row_number().over(node_window.orderBy(desc("cosine"), "other"))
        )
        .filter(col("rank") <= settings.max_neighbours)
        .withColumn("links", link_count)
        .filter(col("rank") <= capacity)
        .withColumn("floor", coalesce(saturated_floor, kth_cosine, lit(HAS_ROOM)))
        .select("node", "other", "cosine", "is_new", "floor")
    )
