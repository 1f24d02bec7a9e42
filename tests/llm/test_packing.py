"""Tests for tokenisation and sequence packing: exact round trips and the sum-of-squares rule."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tillcast.llm import queries, recipe
from tillcast.llm.packing import Piece, SumOfSquaresPacker
from tillcast.llm.tokens import BatchEncoder
from tillcast.sources import warehouse

TEXT_FRAGMENTS = [
    *" " * 4,
    *"\n\t\xa0 \x85\x1caé7.\U0001f600́",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def encoders(name: str = recipe.TOKENIZER) -> tuple[Tokenizer, BatchEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), BatchEncoder(tokenizer_json)


def encode_token_ids(text: str | None) -> bytes:
    ids = encoders()[0].encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


def assert_round_trip(pieces, docs) -> list[int]:
    """Assert that pieces reconstruct the documents and pack contiguously; return sorted sequence lengths."""
    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_key = piece.doc_id, piece.doc_tokens, piece.doc_number
        assert (4 * piece.start, 4 * piece.length) == (
            len(reconstructed[doc_key]),
            len(piece.ids),
        )
        reconstructed[doc_key] += piece.ids
    actual = Counter(
        (doc_id, 4 * size, ids) for (doc_id, size, _), ids in reconstructed.items()
    )
    assert actual == Counter(
        (row[0], len(ids := encode_token_ids(row[1])), ids) for row in docs
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 1024
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [recipe.TOKENIZER, "word_bpe_49k.json"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
    )
)
@settings(deadline=None, max_examples=300)
def test_batch_encoding_matches_per_text_encoding(name, texts):
    tokenizer, encoder = encoders(name)
    actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


def test_best_level_minimises_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(12, 0)
    for _ in range(500):
        packer.counts[1:12], size = rng.choices([0, 0, 1, 2, 5], k=11), rng.randint(
            1, 12
        )
        candidate_levels = [
            level for level in range(13 - size) if level == 0 or packer.counts[level]
        ]
        one_hot = np.eye(13)
        counts_after = {
            level: packer.counts - one_hot[level] + one_hot[level + size]
            for level in candidate_levels
        }
        expected = min(
            candidate_levels,
            key=lambda level: ((counts_after[level][1:12] ** 2).sum(), -level),
        )
        assert packer.best_level(size) == expected


@pytest.mark.parametrize(
    ("max_gap", "max_open", "fill"),
    [(100, 10**6, 0.95), (0, 10**6, 0.999), (3, 5, 0.98)],
)
def test_windows_contain_every_token_exactly_once(max_gap, max_open, fill):
    sizes = random.Random(1).choices(range(1, 100), k=3000)
    pieces = (Piece(i, i, size, 0, np.arange(size)) for i, size in enumerate(sizes))
    windows = list(SumOfSquaresPacker(100, max_gap, max_open).pack(pieces))
    tokens = [
        (doc_id, token)
        for window in windows
        for doc_id, *_, ids in window
        for token in ids
    ]
    assert len(set(tokens)) == len(tokens) == sum(sizes) > fill * 100 * len(windows)
    window_lengths = sorted(
        sum(len(piece.ids) for piece in window) for window in windows
    )
    assert 100 - max_gap <= window_lengths[1] and window_lengths[-1] == 100
    assert (sum(map(len, windows)) == len(sizes)) == (max_gap == 100)


def test_sample_documents_round_trip_with_matching_checksums(spark, data_dir):
    docs = warehouse.read(spark, data_dir, "documents")
    sequence_lengths = assert_round_trip(
        recipe.pack_with_checksums(docs).collect(), docs.collect()
    )
    assert np.mean(sequence_lengths) > 0.995 * 1024
    token_bytes_by_doc = {
        row.doc_id: encode_token_ids(row.text) for row in docs.collect()
    }
    for piece in queries.packed_pieces(spark, data_dir).collect():
        piece_bytes = token_bytes_by_doc[piece.doc_id][4 * piece.start :][
            : 4 * piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_bytes)


def test_packing_is_independent_of_row_order_within_partitions(spark):
    docs = documents(spark, [prose(i, i * 7 % 300) for i in range(120)]).repartition(
        3, "doc_id"
    )
    sorted_dfs = (
        docs.sortWithinPartitions(sort_col).selectExpr("*", "rand()")
        for sort_col in ("text", "doc_id")
    )
    first, second = (
        sorted(recipe.pack_with_checksums(df).collect()) for df in sorted_dfs
    )
    assert first == second
    assert_round_trip(first, docs.collect())


def test_packing_is_deterministic_across_task_retries(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    pieces_df = recipe.pack_with_checksums(
        documents(spark, map(prose, range(200))).repartition(4)
    )
    retried_df = pieces_df.mapInArrow(fail_on_first_attempt, pieces_df.schema)
    assert sorted(retried_df.collect()) == sorted(pieces_df.collect())


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_round_trip(
        recipe.pack_with_checksums(make_edge_case_documents(spark)).collect(),
        make_edge_case_rows(),
    )
    assert recipe.pack_with_checksums(documents(spark, [])).collect() == []
