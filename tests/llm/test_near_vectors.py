"""Tests for NN-descent and near-duplicate vector grouping against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import make_df
from tests.llm.by_hand import reference_connected_components
from tillcast.llm import queries
from tillcast.llm.near_vectors import find_near_vectors
from tillcast.llm.neighbour_graph import (
    NNDescentSettings,
    run_nn_descent,
    filter_links,
    seed_graph,
)
from tillcast.sources import warehouse

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def pairwise_cosine_similarity(vectors) -> np.ndarray:
    unit_vectors = np.array(vectors, float) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))


def reference_members(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (i, int(n), component_ids[i], component_ids[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(1))
    ]


def make_clustered_rows() -> list[tuple]:
    """Build random vectors, duplicates, a chain, and tight and loose clusters of up to a third of the rows."""
    rng = np.random.default_rng(4)
    groups = [rng.normal(size=(500, 32))]
    for size, noise in [(2, 0.14)] * 60 + [
        (5, 0),
        (9, 0.1),
        (30, 0.14),
        (90, 0.05),
        (450, 0.11),
    ]:
        groups.append(rng.normal(size=32) + noise * rng.normal(size=(size, 32)))
    angles = 0.15 * np.arange(15)[:, None]
    groups.append(np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1])
    vectors = np.vstack([*groups, groups[-2][:3]])
    ids = rng.permutation(len(vectors)).tolist()
    return [(i, vector.tolist(), int(i % 10 == 0)) for i, vector in zip(ids, vectors)]


def test_finds_synthetic_clusters_with_full_recall(spark):
    rows = make_clustered_rows()
    result = find_near_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), NNDescentSettings(cell_rows=100)
    )
    assert sorted(result.members.collect()) == reference_members(rows)
    assert result.recall == 1

    similarities = pairwise_cosine_similarity([vector for _, vector, _ in sorted(rows)])
    links = result.links.collect()
    assert min(link.cosine for link in links) >= 0.98
    assert all(
        abs(similarities[link.id, link.other_id] - link.cosine) < 1e-12
        for link in links
    )
    assert (
        max(Counter(link.id for link in links).values())
        == NNDescentSettings.max_neighbours
    )


def test_nn_descent_recovers_links_missing_from_seed_graph(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 3))
    rows = [(node, 0, vector.tolist(), 1) for node, vector in enumerate(vectors)]
    points_df = make_df(
        spark, "node long, space long, vector array<double>, copies long", rows
    )
    settings = NNDescentSettings(seed_miss=0.9, cell_rows=16)
    true_link_count = (pairwise_cosine_similarity(vectors) >= 0.98).sum()
    initial_graph = seed_graph(points_df, settings)
    assert filter_links(initial_graph, settings).count() < 0.5 * true_link_count
    refined_graph = run_nn_descent(initial_graph, points_df, settings)
    assert filter_links(refined_graph, settings).count() > 0.99 * true_link_count
    neighbour_counts = (
        refined_graph.filter("cosine IS NOT NULL").groupBy("node").count()
    )
    assert neighbour_counts.agg(F.max("count")).first()[0] > 2 * settings.neighbours


def test_seed_graph_finds_near_duplicates_in_below_threshold_cluster(spark):
    rng = np.random.default_rng(7)
    cluster = rng.normal(size=64) + 0.25 * rng.normal(size=(12_000, 64))
    vectors = np.vstack([cluster, cluster[:400] + 0.13 * rng.normal(size=(400, 64))])
    rows = [(node, 0, vector.tolist(), 1) for node, vector in enumerate(vectors)]
    points_df = make_df(
        spark, "node long, space long, vector array<double>, copies long", rows
    )
    links = filter_links(
        seed_graph(points_df, NNDescentSettings()), NNDescentSettings()
    )
    pair_count = links.filter(col("other") - col("node") == len(cluster)).count()
    assert pair_count >= 396


def test_recall_audit_detects_missing_links_and_retries(spark, caplog):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(300, 64)), 2, axis=0) + 0.12 * rng.normal(
        size=(600, 64)
    )
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)],
    )
    low_recall_options = {"bucket_rows": 1, "seed_miss": 0.9, "max_steps": 0}
    single_attempt = find_near_vectors(
        embeddings_df, NNDescentSettings(**low_recall_options, max_attempts=1)
    )
    link_count = single_attempt.members.agg(F.sum("n_links")).first()[0]
    assert single_attempt.recall == pytest.approx(
        link_count / (pairwise_cosine_similarity(vectors) >= 0.98).sum()
    )
    assert "audited recall" in caplog.text
    assert link_count == (pairwise_cosine_similarity(vectors) >= 0.98).sum()
    assert (
        find_near_vectors(embeddings_df, NNDescentSettings(**low_recall_options)).recall
        >= 0.99
    )


def make_loose_and_dense_clusters(loose: int, dense: int = 0) -> list[tuple]:
    """Build a loose cluster with a few links per vector just above the threshold, plus a dense cluster."""
    rng = np.random.default_rng(8)
    loose_vectors = np.ones(64) + 0.19 * rng.normal(size=(loose, 64))
    dense_vectors = -np.ones(64) + 0.02 * rng.normal(size=(dense, 64))
    return [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(np.vstack([loose_vectors, dense_vectors]))
    ]


def test_cluster_failing_recall_audit_falls_back_to_exact_search(spark):
    rows = make_loose_and_dense_clusters(1_000, dense=60)
    rows += [(2_000 + i, vector, label) for i, vector, label in rows[::7]]
    settings = NNDescentSettings(cell_rows=16, max_steps=1)
    result = find_near_vectors(make_df(spark, EMBEDDINGS_SCHEMA, rows), settings)
    members = sorted(result.members.collect())
    expected = reference_members(rows)
    assert sum(member.n_links for member in members) == sum(
        member[1] for member in expected
    )
    assert members == expected
    assert result.recall == 1
    links = result.links.filter("id < 1000").select("id", "other_id").collect()
    similarities = pairwise_cosine_similarity([vector for _, vector, _ in rows[:1_000]])
    in_top_k = (-similarities).argsort().argsort() < settings.max_neighbours
    assert (
        sorted(map(list, links))
        == np.argwhere((similarities >= 0.98) & in_top_k).tolist()
    )


def test_dense_cluster_does_not_inflate_recall_estimate(spark):
    rows = make_loose_and_dense_clusters(150, dense=2_000)
    settings = NNDescentSettings(
        cell_rows=32, max_steps=0, max_attempts=1, max_neighbours=12
    )
    result = find_near_vectors(make_df(spark, EMBEDDINGS_SCHEMA, rows), settings)
    loose_members = zip(sorted(result.members.collect()), reference_members(rows[:150]))
    recalls = [
        member.n_links / n_links
        for member, (_, n_links, *_) in loose_members
        if n_links
    ]
    assert recalls and result.recall <= np.mean(recalls) + 1e-9


def test_audit_sample_grows_until_it_contains_links(spark):
    rng = np.random.default_rng(9)
    base_vectors = rng.normal(size=(1_500, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:20] + 0.17 * rng.normal(size=(20, 64))]
    )
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)],
    )
    low_recall_options = {
        "bucket_rows": 1,
        "seed_miss": 0.9,
        "max_steps": 0,
        "max_attempts": 1,
    }
    result = find_near_vectors(
        embeddings_df, NNDescentSettings(**low_recall_options, audit_rows=10)
    )
    link_count = result.members.agg(F.sum("n_links")).first()[0]
    assert result.recall == pytest.approx(
        link_count / (pairwise_cosine_similarity(vectors) >= 0.98).sum()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *(
            (10 + 2 * i + copy, vector, 0)
            for i, vector in enumerate(invalid_vectors)
            for copy in (0, 1)
        ),
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 1),
        (33, [1.0, 2.0, 0.0], 0),
        (2, [1.0, 2.0], 0),
        (2, [1.0, 2.0], 0),
        (3, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS node", "1 AS kept", "1 AS id"
    )
    expected_singletons = [(i, 0, i, True) for i, *_ in rows[:-4]]
    expected_linked = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
    ]
    members = find_near_vectors(embeddings_df).members.collect()
    assert Counter(map(tuple, members)) == Counter(
        expected_singletons + expected_linked
    )


def test_handles_empty_input(spark):
    result = find_near_vectors(make_df(spark, EMBEDDINGS_SCHEMA, []))
    assert (result.members.collect(), result.links.collect(), result.recall) == (
        [],
        [],
        1,
    )


def test_matches_reference_on_sample_embeddings(spark, data_dir):
    expected = reference_members(
        warehouse.read(spark, data_dir, "embeddings").collect()
    )
    actual = queries.embedding_near_copies(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == expected
