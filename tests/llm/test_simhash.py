"""Tests for SimHash fingerprints and pigeonhole Hamming search against a brute-force reference."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.by_hand import reference_connected_components, split_words
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tillcast.llm import hamming, queries
from tillcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tillcast.sources import warehouse


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    fingerprints = np.array([value % 2**64 for value in fingerprints], np.uint64)
    within_distance = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return list(map(tuple, np.argwhere(np.triu(within_distance, 1)).tolist()))


def make_clustered_fingerprints() -> list[int]:
    """Build random walks that flip a few bits per step, plus a cluster differing only in the low 12 bits."""
    rng = random.Random(1)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value - 2**63)
    return sorted(
        fingerprints | {0x1234_5678_9ABC_0000 | rng.getrandbits(12) for _ in range(60)}
    )


@pytest.mark.parametrize(
    ("max_distance", "parts", "cell_rows"),
    [(3, None, 512), (3, 4, 5), (3, 3, 512), (3, 2, 20), (5, 4, 512), (0, None, 512)],
)
def test_hamming_search_components_match_brute_force(
    spark, max_distance, parts, cell_rows
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = hamming.hamming_edges(
        fingerprints_df, max_distance, parts, cell_rows
    ).collect()
    expected_edges = [
        (fingerprints[i], fingerprints[j])
        for i, j in find_pairs_within_distance(fingerprints, max_distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_allocated_thresholds_are_valid_and_minimise_cost():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 5, 200)) ** 3, axis=1
    )
    costs[:, 0] = 0
    allocations = hamming.allocate_thresholds(costs) + 1
    valid_allocations = [
        choice for choice in product(range(5), repeat=3) if sum(choice) == 4
    ]
    min_costs = np.min(
        [costs[range(3), choice].sum(0) for choice in valid_allocations], axis=0
    )
    assert (allocations.sum(0) == 4).all()
    assert np.take_along_axis(costs, allocations[:, None], 1).sum(
        (0, 1)
    ) == pytest.approx(min_costs)


def test_probe_plan_groups_correlated_bits_and_skips_skewed_part(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(3000)
    ]
    plan = hamming.plan_probes(make_df(spark, "fingerprint long", zip(fingerprints)), 3)
    assert sorted(plan.parts[0]) == list(range(0, 64, 4))
    thresholds = hamming.allocate_thresholds(plan.costs(np.array(fingerprints)))
    assert set(thresholds[0]) == {-1} and set(thresholds.max(0)) == {1}


def test_matches_reference_on_sample_documents(spark, data_dir):
    docs = sorted(
        warehouse.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = [reference_simhash(text) for _, text in docs]
    component_ids = reference_connected_components(
        range(len(docs)), find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (docs[i].doc_id, f"{fingerprints[i]:016x}", docs[component_ids[i]].doc_id)
        for i in component_ids
    ]
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == expected


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    fingerprints = docs.select("text", F.hex(fingerprint("text"))).collect()
    assert all(
        int(hex_value, 16) == reference_simhash(text)
        for text, hex_value in fingerprints
    )

    groups = group_near_duplicates(docs).collect()
    assert len(groups) == len(make_edge_case_rows())
    blank_doc_components = {
        (row.doc_id, row.component_id) for row in groups if row.fingerprint == 0
    }
    assert blank_doc_components == {(1, 1), (2, 1), (3, 1), (None, 1)}

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = sorted((row.doc_id for row in deduplicated_df.collect()), key=str)
    assert ids == [-(2**63), 1, 4, 5, 6, 7, 7, None]


def test_removes_exact_and_near_duplicates(spark):
    original = prose(1, 3000)
    near_duplicates = [original.replace("ka", "KA"), original + " more"]
    docs = documents(spark, [prose(2), original, *near_duplicates, *[prose(2)] * 500])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [0, 1]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
