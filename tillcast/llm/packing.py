"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import deque
from collections.abc import Iterator
from itertools import batched, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.frames import text_or_empty
from tillcast.llm.tokens import TOKEN_DTYPE, BatchEncoder

_IDS_PER_PARTITION = 1 << 33
_SEQUENCES_PER_BATCH = 1_000


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: object
    doc_number: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    separator: int = 0,
    max_gap: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``separator`` to each, and pack them into sequences.

    Returns one row per piece: the id; ``doc_number``, which distinguishes duplicate rows;
    ``doc_tokens``; ``start`` and ``length`` within the document; ``sequence_id`` and ``offset``
    within the sequence; and ``ids``, as little-endian 32-bit integers. Each token is in one piece.

    Each partition is packed independently in row-hash order, so there is no shuffle or key skew, and
    a retried task produces the same sequences. At most one sequence per partition has more than
    ``max_gap`` tokens of padding. Setting ``max_gap=capacity`` adds padding but never splits a
    document that fits in one sequence.

    A null or empty text yields only the separator, and a long one spans as many sequences as needed.
    Null ids and duplicate rows are packed normally. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType().add(id_col, docs.select(id_col).schema[0].dataType)
    for name in (
        "doc_number",
        "doc_tokens",
        "start",
        "length",
        "sequence_id",
        "offset",
    ):
        schema.add(name, "long")
    arrow_schema = to_arrow_schema(schema.add("ids", "binary"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenise_batches(batches, tokenizer_json, separator)
        sequences = enumerate(SumOfSquaresPacker(capacity, max_gap).pack(documents))
        for sequence_batch in batched(sequences, _SEQUENCES_PER_BATCH):
            rows = [
                row
                for index, pieces in sequence_batch
                for row in _sequence_to_rows(index, pieces)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return (
        docs.select(
            col(id_col).alias("id"),
            make_valid_utf8(text_or_empty(text_col)).alias("text"),
        )
        .withColumn("turn", xxhash64("id", "text"))
        .sortWithinPartitions("turn")
        .select("id", "text", spark_partition_id().alias("partition"))
        .mapInArrow(pack_partition, schema)
    )


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimise the sum of squared fill-level counts.

    ``counts[level]`` is the number of open sequences filled to that level. Balancing these counts
    keeps gaps of every size available, so most sequences end up exactly full. At most ``max_open``
    sequences are held in memory.
    """

    def __init__(self, capacity: int, max_gap: int, max_open: int = 8_192):
        self.capacity = capacity
        self.max_gap = max_gap
        self.max_open = max_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def pack(self, documents: Iterator[Piece]) -> Iterator[list[Piece]]:
        """Yield sequences as they complete. Long documents are first split into ``capacity`` chunks."""
        for document in documents:
            for start in range(0, len(document.ids), self.capacity):
                yield from self._place(document.part(start, start + self.capacity))
            if self.counts.sum() >= self.max_open:
                yield from self._close_gaps()
        yield from self._close_gaps()
        yield from self._take_open()

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece, or 0 for a new sequence. Ties go to the fullest."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        sequence = [piece]
        if level := self.best_level(len(piece.ids)):
            sequence = self._windows[level].pop() + sequence
            self.counts[level] -= 1
        if level + len(piece.ids) == self.capacity:
            yield sequence
        else:
            self._keep_open(sequence, level + len(piece.ids))

    def _close_gaps(self) -> Iterator[list[Piece]]:
        """Flush all but at most one open sequence, filling the fullest with tokens from the emptiest."""
        sequences = deque(self._take_open())
        while sequences:
            gap = self.capacity - sum(len(piece.ids) for piece in sequences[-1])
            if gap <= self.max_gap:
                yield sequences.pop()
            elif len(sequences) == 1:
                self._keep_open(sequences.pop(), self.capacity - gap)
            else:
                piece = sequences[0].pop()
                sequences[-1].append(piece.part(0, gap))
                if len(piece.ids) > gap:
                    sequences[0].append(piece.part(gap))
                elif not sequences[0]:
                    sequences.popleft()

    def _keep_open(self, sequence: list[Piece], level: int) -> None:
        self._windows[level].append(sequence)
        self.counts[level] += 1

    def _take_open(self) -> list[list[Piece]]:
        """Remove and return all open sequences, in ascending order of fill level."""
        sequences = [sequence for level in self._windows for sequence in level]
        self._windows = [[] for _ in range(self.capacity)]
        self.counts[:] = 0
        return sequences


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, separator: int
) -> Iterator[Piece]:
    encoder = doc_numbers = None
    for batch in filter(len, batches):
        encoder = encoder or BatchEncoder(tokenizer_json)
        doc_numbers = doc_numbers or count(
            batch["partition"][0].as_py() * _IDS_PER_PARTITION
        )
        for doc_id, token_ids in zip(
            batch["id"].to_pylist(), encoder.encode(batch["text"])
        ):
            token_ids = np.append(token_ids, TOKEN_DTYPE.type(separator))
            yield Piece(doc_id, next(doc_numbers), len(token_ids), 0, token_ids)


def _sequence_to_rows(sequence_index: int, pieces: list[Piece]) -> Iterator[tuple]:
    """Yield one output row per piece of a sequence, given its index within the partition."""
    partition_id = pieces[0].doc_number // _IDS_PER_PARTITION
    sequence_id = partition_id * _IDS_PER_PARTITION + sequence_index
    offset = 0
    for *metadata, token_ids in pieces:
        yield *metadata, len(token_ids), sequence_id, offset, token_ids.tobytes()
        offset += len(token_ids)
