"""Tests for repeated span removal against a brute-force count of every window."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tillcast.llm import queries
from tillcast.llm.anchors import find_anchor_spans
from tillcast.llm.burrows_wheeler import compute_lcp_array, sort_rotations
from tillcast.llm.repeated_spans import remove_repeated_spans
from tillcast.sources import warehouse

BLOCK_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30)


def reference_span_removal(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, r in zip(text, removal_mask) if not r),
            )
        )
    return results


def run_span_removal(docs, *args) -> Counter:
    rows = remove_repeated_spans(docs, *args).collect()
    return Counter(
        (row[0], row[1], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def make_texts_with_repeats() -> list[str]:
    passage = prose(1, 400)
    long_text = prose(2, 12_000)
    min_span = "".join(random.Random(3).choices("abcdefgh", k=200))
    near_duplicates = [
        passage[:offset] + f"<{offset}>" + passage[offset:]
        for offset in range(0, 2400, 120)
    ]
    return [
        *near_duplicates,
        f"A{min_span}B",
        f"C{min_span}D",
        f"E{min_span[::-1][:199]}F",
        f"G{min_span[::-1][:199]}H",
        # A span split across consecutive documents must not count as a second occurrence.
        min_span.upper(),
        min_span.upper()[:100],
        min_span.upper()[100:],
        "x" * 200,
        "y" * 201,
        "ab" * 40_000,
        "é" * 300 + "è",
        prose(4) + prose(5) + prose(4),
        long_text,
        long_text[32_500:33_100],
        long_text[-200:],
    ]


@given(BLOCK_STRATEGY, st.integers(1, 4), st.integers(1, 80))
@settings(deadline=None, max_examples=300)
def test_lcp_array_matches_common_prefix_lengths(block, copies, limit):
    data = block * copies + block[::2]
    order = sort_rotations(np.array(data, np.uint8), limit)
    prefixes = [(data * (limit + 1))[start : start + limit] for start in order]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        compute_lcp_array(np.array(data, np.uint8)[order - 1], limit).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [1, 9, 32, 33, 200])
def test_anchor_spans_cover_all_windows_and_equal_windows_share_an_anchor(length):
    anchor_by_window = {}
    for text in map(str.encode, make_texts_with_repeats()):
        offsets, window_counts, anchors, _ = find_anchor_spans(text, length)
        assert (offsets == np.cumsum(window_counts) - window_counts).all()
        assert window_counts.sum() == max(len(text) - length + 1, 0)
        for offset, anchor in enumerate(anchors.repeat(window_counts).tolist()):
            assert (
                anchor_by_window.setdefault(text[offset : offset + length], anchor)
                == anchor
            )


@pytest.mark.parametrize(
    ("length", "cell_bytes"), [(200, 2**20), (200, 1500), (20, 2**20)]
)
def test_matches_reference_on_synthetic_repeats(spark, length, cell_bytes):
    texts = make_texts_with_repeats()
    actual = run_span_removal(documents(spark, texts), length, cell_bytes)
    assert actual == Counter(reference_span_removal(list(enumerate(texts)), length))


def test_removes_passage_repeated_in_a_third_of_documents(spark):
    texts = [
        prose(i, 30) + prose(0, 60) * (i % 3 == 0) + prose(-i - 1, 9)
        for i in range(900)
    ]
    assert run_span_removal(documents(spark, texts)) == Counter(
        reference_span_removal(list(enumerate(texts)), 200)
    )


def test_matches_reference_on_sample_documents(spark, data_dir):
    docs = (
        warehouse.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_span_removal(docs, 200)
    ]
    assert sorted(queries.repeated_span_removal(spark, data_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert run_span_removal(make_edge_case_documents(spark)) == Counter(
        reference_span_removal(make_edge_case_rows(), 200)
    )
    assert not run_span_removal(documents(spark, []))
