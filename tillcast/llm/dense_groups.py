"""Exact link counts for vector groups that are too dense for neighbour lists.

By the triangle inequality, all vectors within half the threshold angle of a group's centroid are
linked to each other. This core needs no internal comparisons, regardless of size. Only pairs with
a non-core (rim) vector are compared, in tiles that are distributed across tasks and emit counts
instead of pairs.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    least,
    transform,
    xxhash64,
)

from tillcast.llm.frames import let, map_cells, mean_arrays_by_key, materialise
from tillcast.llm.neighbour_graph import NNDescentSettings
from tillcast.llm.vector_cells import count_tile_links

_EPSILON = 1e-9


def count_dense_links(points: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Return partial ``links`` counts that sum to each ``node``'s total within its ``root``."""
    flagged = materialise(_with_core_flag(points, settings.threshold), "dense-points")
    group_sizes = flagged.groupBy("root").agg(
        ceil(count_if("is_core") / settings.cell_rows).alias("cores"),
        ceil(count_if(~col("is_core")) / settings.cell_rows).alias("rims"),
        expr("sum(if(is_core, copies, 0)) AS core_rows"),
    )
    with_sizes = flagged.join(materialise(group_sizes, "dense-groups"), "root")
    core_links = with_sizes.filter("is_core").selectExpr(
        "node", "core_rows - copies AS links"
    )

    # Non-core blocks are numbered from 0 upwards, and core blocks from -1 downwards.
    block_pairs = with_sizes.filter("rims > 0").selectExpr(
        *("root", "node", "space", "vector", "copies"),
        "if(is_core, -1 - pmod(hash(node), cores), pmod(hash(node), rims)) AS block",
        "explode(sequence(if(is_core, 0, -cores), rims - 1)) AS partner",
    )
    tile_id = xxhash64("root", least("block", "partner"), greatest("block", "partner"))
    count_fn = partial(count_tile_links, threshold=settings.threshold)
    tiles = block_pairs.withColumn("cell", tile_id)
    return core_links.union(
        map_cells(tiles, ["space", "node"], count_fn, "node long, links long")
    )


def _with_core_flag(points: DataFrame, threshold: float) -> DataFrame:
    """Flag points near their group's centroid. Its exact position does not affect link counts."""
    max_abs = array_max(transform("vector", lambda x: F.abs(x)))
    scaled_vector = let(max_abs, lambda scale: transform("vector", lambda x: x / scale))
    scaled = points.withColumn("own", scaled_vector)
    norm_product = (
        f"sqrt({_dot_product('own', 'own')} * {_dot_product('centre', 'centre')})"
    )
    cosine = expr(
        f"zeroifnull(try_divide({_dot_product('own', 'centre')}, {norm_product}))"
    )
    is_core = cosine >= math.cos(math.acos(threshold) / 2) + _EPSILON
    with_centroids = scaled.join(
        mean_arrays_by_key(scaled, "root", "own", "centre"), "root"
    )
    return with_centroids.select(*points.columns, is_core.alias("is_core"))


def _dot_product(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"
