"""Exact similarity search between selected vectors (probes) and all vectors in the same space.

Probes and other vectors are partitioned into blocks. Each probe block is paired with every block,
one tile per pair. This covers all pairs involving a probe, and no task holds more than two blocks
at once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, greatest, least, xxhash64

from tillcast.llm.arrays import run_boundaries
from tillcast.llm.frames import map_cells, materialise
from tillcast.llm.graph import spanning_stars
from tillcast.llm.neighbour_graph import (
    NNDescentSettings,
    with_similarity_floors,
    merge_candidates,
)
from tillcast.llm.vector_cells import normalise_vectors

# Larger blocks reduce shuffle volume. Their cosines are computed in chunks to limit memory use.
_CELLS_PER_BLOCK = 8
_CHUNK_ROWS = 64
_LINK_SCHEMA = pa.schema(
    {"node": "int64", "other": "int64", "cosine": "double", "links": "int64"}
)


def count_probe_links(points: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Count rows linked to each probe, excluding its duplicates. Unlinked probes are omitted."""
    count_fn = partial(_count_links, threshold=settings.threshold)
    counts_df = map_cells(
        _assign_tiles(points, settings),
        ["space", "node"],
        count_fn,
        "node long, links long",
    )
    return counts_df.groupBy("node").agg(F.sum("links").alias("links"))


def link_probes(
    graph: DataFrame, points: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Find every link with at least one endpoint flagged ``is_probe``.

    Returns the graph, with its connectivity and neighbour lists updated from these links, and a
    DataFrame of ``node`` and ``links`` that counts them at both endpoints.
    """
    find_fn = partial(
        _find_links, threshold=settings.threshold, max_links=settings.max_neighbours
    )
    # A saturated neighbour list still accepts a link that exceeds its minimum similarity.
    floor = least("floor", F.min("cosine").over(Window.partitionBy("node")))
    neighbours_df = graph.filter("cosine IS NOT NULL").withColumn("floor", floor)
    tiles_df = _assign_tiles(with_similarity_floors(points, neighbours_df), settings)
    schema = "node long, other long, cosine double, links long"
    links_df = materialise(
        map_cells(tiles_df, ["space", "node"], find_fn, schema), "exact-links"
    )
    candidates_df = links_df.filter("links IS NULL").drop("links")
    return merge_candidates(graph, candidates_df, settings), links_df.filter(
        "links > 0"
    ).select("node", "links")


def _assign_tiles(points: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Emit each point once per tile. Probe blocks are numbered up from 0, others down from -1."""
    block_rows = _CELLS_PER_BLOCK * settings.cell_rows
    block_counts_df = points.groupBy("space").agg(
        ceil(count_if("is_probe") / block_rows).alias("probes"),
        ceil(count_if(~col("is_probe")) / block_rows).alias("others"),
    )
    paired_df = points.join(
        materialise(block_counts_df.filter("probes > 0"), "blocks"), "space"
    ).selectExpr(
        *points.drop("is_probe").columns,
        "if(is_probe, pmod(hash(node), probes), -1 - pmod(hash(node), others)) AS block",
        "explode(sequence(if(is_probe, -others, 0), probes - 1)) AS partner",
    )
    tile_id = xxhash64("space", least("block", "partner"), greatest("block", "partner"))
    return paired_df.withColumn("cell", tile_id)


def _count_links(batch: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    for tile in _iter_tiles(batch):
        nodes, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        link_counts = np.zeros(len(tile), np.int64)
        for chunk_idx, partner_idx, similarities in _iter_similarity_chunks(
            tile, block[block >= 0]
        ):
            link_counts[chunk_idx] = (similarities >= threshold) @ copies[partner_idx]
        yield pa.record_batch(
            {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
        )


def _find_links(
    batch: pa.RecordBatch, threshold: float, max_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour candidates, a spanning forest of all links, and link counts for each tile."""
    for tile in _iter_tiles(batch):
        nodes, copies, floors = (
            tile[name].to_numpy() for name in ("node", "copies", "floor")
        )
        link_counts = np.zeros(len(tile), np.int64)
        forest = np.zeros((2, 0), int)
        for chunk_idx, partner_idx, similarities in _iter_similarity_chunks(
            tile, tile["block"].to_numpy()
        ):
            row, column = (similarities >= threshold).nonzero()
            if not len(row):
                continue
            src = chunk_idx[row]
            dst = partner_idx[column]
            cosine = similarities[row, column]
            np.add.at(link_counts, src, copies[dst])
            forest = np.array(
                spanning_stars(*np.hstack([forest, [src, dst]]), len(tile))
            )
            top_idx = np.flatnonzero(cosine > floors[src])
            top_idx = top_idx[np.lexsort((-cosine[top_idx], src[top_idx]))]
            top_idx = top_idx[
                np.arange(len(top_idx)) - np.searchsorted(src[top_idx], src[top_idx])
                < max_links
            ]
            yield _build_link_batch(
                node=nodes[src[top_idx]],
                other=nodes[dst[top_idx]],
                cosine=cosine[top_idx],
            )
        yield _build_link_batch(node=nodes[forest[0]], other=nodes[forest[1]])
        yield _build_link_batch(
            node=nodes[link_counts > 0], links=link_counts[link_counts > 0]
        )


def _build_link_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = {
        field.name: pa.nulls(len(columns["node"]), field.type) for field in _LINK_SCHEMA
    }
    return pa.record_batch(nulls | columns, _LINK_SCHEMA)


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(
        run_boundaries(batch["cell"].to_numpy(), batch["space"].to_numpy())
    ):
        yield batch[start:end]


def _iter_similarity_chunks(
    tile: pa.RecordBatch, block_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, partner row indices and cosines for each chunk of the given blocks."""
    unit_vectors = normalise_vectors(tile["vector"])
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    for block_id in np.unique(block_ids):
        row_idx = np.flatnonzero(block == block_id)
        partner_idx = np.flatnonzero(block == partner[row_idx[0]])
        partner_matrix = unit_vectors[partner_idx].T
        for chunk_idx in np.split(
            row_idx, range(_CHUNK_ROWS, len(row_idx), _CHUNK_ROWS)
        ):
            similarities = unit_vectors[chunk_idx] @ partner_matrix
            similarities[chunk_idx[:, None] == partner_idx] = -np.inf
            yield chunk_idx, partner_idx, similarities
