"""Vector comparisons within a cell (a small group), using double-precision matrix products."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import run_boundaries
from tillcast.llm.graph import spanning_stars

_MAX_BATCH_ROWS = 1_024
# Prime, so that any stride selects distinct directions.
_DIRECTIONS = 251


def normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a matrix of L2-normalised rows. Vectors must be finite, non-zero and equal-length."""
    matrix = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def split_by_space(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a batch by ``space`` into size-limited chunks of comparable vectors."""
    batch = batch.sort_by("space")
    for start, end in pairwise(run_boundaries(batch["space"].to_numpy())):
        for offset in range(start, end, _MAX_BATCH_ROWS):
            yield batch["space"][start].as_py(), batch[
                offset : min(offset + _MAX_BATCH_ROWS, end)
            ]


def hyperplane_buckets(
    batches: Iterator[pa.RecordBatch], tables: int, bits: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to one bucket per LSH table, using ``bits`` random hyperplanes each."""
    for batch in batches:
        for space, chunk in split_by_space(batch):
            vectors = normalise_vectors(chunk["vector"])
            planes = np.random.default_rng(seed).normal(
                size=(tables, vectors.shape[1], bits)
            )
            hash_codes = (vectors @ planes > 0) @ (1 << np.arange(bits))
            buckets = (hash_codes * tables + np.arange(tables)[:, None]) ^ space
            nodes = np.tile(chunk["node"], tables)
            yield pa.record_batch({"node": nodes, "bucket": buckets.ravel()})


def project_members(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Project each vector onto ``bits`` random directions chosen by its bucket, as ``heights``."""
    for batch in batches:
        for _, chunk in split_by_space(batch):
            vectors = normalise_vectors(chunk["vector"])
            bits = chunk["bits"].to_numpy()
            directions = np.random.default_rng(seed).normal(
                size=(vectors.shape[1], _DIRECTIONS)
            )
            stride, start = np.divmod(chunk["bucket"].to_numpy()[:, None], _DIRECTIONS)
            bit_idx = np.arange(bits.max())
            direction_idx = (
                start + bit_idx * (1 + stride % (_DIRECTIONS - 1))
            ) % _DIRECTIONS
            projections = np.take_along_axis(vectors @ directions, direction_idx, 1)[
                bit_idx < bits[:, None]
            ]
            projection_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(bits)), projections.astype("f4")
            )
            yield chunk.select(["node", "bucket"]).append_column(
                "heights", projection_lists
            )


def propose_neighbours(
    batch: pa.RecordBatch, threshold: float, offers: int, max_links: int
) -> Iterator[pa.RecordBatch]:
    """Run the local join: propose same-cell neighbours with a cosine above each node's ``floor``.

    Each node gets its top ``offers`` candidates, plus any others that meet ``threshold``, up to
    ``max_links`` in total. A spanning forest of all links in the cell is added as rows with a null
    cosine, which preserves connectivity when a link does not fit in any neighbour list.
    """
    nodes = batch["node"].to_numpy()
    floors = batch["floor"].to_numpy()
    pairs = [np.zeros((2, 0), int)]
    cosines = [np.zeros(0)]
    for cell, similarities in _iter_cell_similarities(batch):
        top_idx = np.argsort(-similarities, axis=1)[:, :max_links]
        top_cosines = np.take_along_axis(similarities, top_idx, axis=1)
        is_candidate = top_cosines > floors[cell, None]
        is_candidate[:, offers:] &= top_cosines[:, offers:] >= threshold
        pairs.append(
            cell.start + np.array([is_candidate.nonzero()[0], top_idx[is_candidate]])
        )
        cosines.append(top_cosines[is_candidate])
        if top_cosines.max() >= threshold:
            forest = spanning_stars(
                *(similarities >= threshold).nonzero(), len(similarities)
            )
            pairs.append(cell.start + np.array(forest))
            cosines.append(np.full(len(forest[0]), np.nan))
    src, dst = nodes[np.hstack(pairs)]
    cosine = pa.array(np.concatenate(cosines), from_pandas=True)
    yield pa.record_batch({"node": src, "other": dst, "cosine": cosine})


def count_tile_links(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each node in a tile, count the rows in its ``partner`` block that meet ``threshold``."""
    block, partner, copies = (
        batch[name].to_numpy() for name in ("block", "partner", "copies")
    )
    link_counts = np.zeros(len(batch), np.int64)
    for cell, similarities in _iter_cell_similarities(batch):
        link_counts[cell] = (
            (similarities >= threshold) & (partner[cell, None] == block[cell])
        ) @ copies[cell]
    yield pa.record_batch({"node": batch["node"], "links": link_counts})


def _iter_cell_similarities(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and cosine matrix of each multi-row cell, with self-similarity masked out."""
    vectors = batch["vector"]
    for start, end in pairwise(
        run_boundaries(batch["cell"].to_numpy(), batch["space"].to_numpy())
    ):
        if end - start > 1:
            unit_vectors = normalise_vectors(vectors[start:end])
            similarities = unit_vectors @ unit_vectors.T
            np.fill_diagonal(similarities, -np.inf)
            yield slice(start, end), similarities
