"""Executor-side steps of the repeated substring search: excerpt extraction and cell indexing."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import concat_ranges, run_boundaries
from tillcast.llm.burrows_wheeler import window_equivalence_classes

EXCERPT_SCHEMA = "row long, place long, cell long, digest binary, excerpt binary"
# A repeated span within the excerpt identified by the digest.
REPEAT_SCHEMA = "digest binary, start long, end long"
# Distinct windows from one part of a split cell, shuffled for matching against the other parts.
# A window's start offset is null if it is already known to be repeated.
WINDOW_GROUP_SCHEMA = "cell long, sender long, windows array<struct<window binary, digest binary, start long>>"
# Small cells are indexed together, in blocks sized to fit the CPU cache.
_BLOCK_BYTES = 1 << 17
_WINDOW_TYPE = pa.struct({"window": "binary", "digest": "binary", "start": "int64"})
_RESULT_SCHEMA = pa.schema(
    {
        "digest": "binary",
        "start": "int64",
        "end": "int64",
        "cell": "int64",
        "sender": "int64",
    }
    | {"windows": pa.list_(_WINDOW_TYPE)}
)


def cut_excerpts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield an `EXCERPT_SCHEMA` row per run of a text's contiguous ``stretches`` in one cell."""
    for batch in batches:
        for sub_batch in _split_batch(batch, "text", 8 * _BLOCK_BYTES, "row"):
            excerpts = [
                (row.as_py(), *excerpt)
                for row, text, spans in zip(
                    sub_batch["row"], sub_batch["text"], sub_batch["stretches"]
                )
                for excerpt in _extract_excerpts(text.as_py(), spans.values, length)
            ]
            names = ["row", "place", "cell", "digest", "excerpt"]
            yield pa.record_batch(list(map(list, zip(*excerpts))), names=names)


def index_cells(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield each cell's `REPEAT_SCHEMA` rows, plus `WINDOW_GROUP_SCHEMA` rows for split cells."""
    for block in _split_batch(batch, "excerpt", _BLOCK_BYTES, "cell"):
        data = b"".join(block["excerpt"].to_pylist())
        sizes = np.asarray(pc.binary_length(block["excerpt"]), np.int64)
        offsets = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        positions, excerpt_ids = concat_ranges(offsets, counts), np.arange(
            len(sizes)
        ).repeat(counts)
        class_ids = window_equivalence_classes(np.frombuffer(data, np.uint8), length)[
            positions
        ]
        is_repeated = (
            np.bincount(class_ids, block["copies"].to_numpy()[excerpt_ids])[class_ids]
            > 1
        )

        repeated = np.flatnonzero(is_repeated)
        starts = positions - offsets[excerpt_ids]
        bounds = run_boundaries(
            excerpt_ids[repeated], repeated - np.arange(len(repeated))
        )
        first = repeated[bounds[:-1]]
        last = repeated[bounds[1:] - 1]
        digests = block["digest"].take(excerpt_ids[first])
        yield _make_result_batch(
            digest=digests, start=starts[first], end=starts[last] + length
        )

        split_idx = np.flatnonzero(block["parts"].to_numpy()[excerpt_ids] > 1)
        if len(
            distinct_idx := split_idx[
                np.unique(class_ids[split_idx], return_index=True)[1]
            ]
        ):
            window_digests = [
                _digest(data[pos : pos + length])
                for pos in positions[distinct_idx].tolist()
            ]
            sources = block.drop_columns("excerpt").take(excerpt_ids[distinct_idx])
            yield _repartition_windows(
                sources,
                window_digests,
                pa.array(starts[distinct_idx], mask=is_repeated[distinct_idx]),
            )


def match_parcels(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield a `REPEAT_SCHEMA` row per window that is unique in its part but occurs in another."""
    window_digests, digests, starts = batch["windows"].flatten().flatten()
    codes = window_digests.dictionary_encode().indices.to_numpy()
    is_new_repeat = pc.and_(np.bincount(codes)[codes] > 1, starts.is_valid())
    spans = {"digest": digests, "start": starts, "end": pc.add(starts, length)}
    yield pa.record_batch(spans).filter(is_new_repeat)


def _extract_excerpts(
    text: bytes, spans: pa.StructArray, length: int
) -> Iterator[tuple]:
    offsets, window_counts, cells = map(np.asarray, spans.flatten())
    skipped = offsets + window_counts - np.cumsum(window_counts)
    bounds = run_boundaries(cells, skipped, offsets // _BLOCK_BYTES)
    first_idx = bounds[:-1]
    ends = (offsets + window_counts + length - 1)[bounds[1:] - 1]
    for start, end, cell in zip(
        offsets[first_idx].tolist(), ends.tolist(), cells[first_idx].tolist()
    ):
        yield start, cell, _digest(text[start:end]), text[start:end]


def _repartition_windows(
    sources: pa.RecordBatch, window_digests: list[bytes], starts: pa.Array
) -> pa.RecordBatch:
    """Hash-partition windows by digest into as many new cells as their parent cell has parts."""
    parent_cells, num_parts, source_cells = (
        sources[name].to_numpy() for name in ("whole", "parts", "cell")
    )
    target_cells = (
        parent_cells
        + np.frombuffer(b"".join(window_digests), np.int64)[::2] % num_parts
    )
    order = np.lexsort((source_cells, target_cells))
    bounds = run_boundaries(target_cells[order], source_cells[order])
    entries = pa.StructArray.from_arrays(
        [window_digests, sources["digest"], starts], type=_WINDOW_TYPE
    )
    groups = pa.ListArray.from_arrays(bounds, entries.take(order))
    first_idx = order[bounds[:-1]]
    return _make_result_batch(
        cell=target_cells[first_idx], sender=source_cells[first_idx], windows=groups
    )


def _make_result_batch(**columns) -> pa.RecordBatch:
    """Build a `_RESULT_SCHEMA` batch, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    nulls = {field.name: pa.nulls(num_rows, field.type) for field in _RESULT_SCHEMA}
    return pa.record_batch(nulls | columns, schema=_RESULT_SCHEMA)


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:16]


def _split_batch(
    batch: pa.RecordBatch, data_col: str, target_bytes: int, key: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` in ``data_col``, split only at key boundaries."""
    bounds = run_boundaries(batch[key].to_numpy())
    byte_offsets = np.append(0, np.cumsum(pc.binary_length(batch[data_col])))[
        bounds[:-1]
    ]
    for start, end in pairwise(bounds[run_boundaries(byte_offsets // target_bytes)]):
        yield batch.slice(start, end - start)
