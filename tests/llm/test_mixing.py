"""Tests for source mixing by hash threshold, checked against a sort-based reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import length

from tests.building import make_df
from tests.llm.by_hand import split_words
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows
from tillcast.llm import mixing, queries, recipe
from tillcast.sources import warehouse

MEASURED_SCHEMA = "doc_id long, source string, size long, ticket long"


def reference_target_sizes(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 3 * sizes[source]
            ]
        ):
            return targets | capped
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_optimal_mix(rows) -> None:
    """Assert that each source's sample matches the best cutoff in hash (``ticket``) order."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_target_sizes(sizes).items():
        source_rows, size_by_hash = rows_by_source[source], Counter()
        for row in source_rows:
            assert (row.source_size, row.target) == pytest.approx(
                (sizes[source], target)
            )
            size_by_hash[row.ticket] += row.size
        cumulative_sizes = accumulate(
            [size for _, size in sorted(size_by_hash.items())] * 3, initial=0
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= min(abs(total - target) for total in cumulative_sizes) + 1
        )
        copies = [row.copies for row in sorted(source_rows, key=lambda row: row.ticket)]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, 3
        )


def make_skewed_rows() -> list[tuple]:
    """Build rows with a hot source, tiny sources that hit their cap, and clustered hashes.

    The hashes of source ``b`` differ only in their low-order bits.
    """
    rng = random.Random(3)
    sources = (
        ["hot"] * 3000 + ["A", "a", "￿", "\U0001f600"] * 9 + ["b", "c", None] * 900
    )
    return [
        (
            i,
            source,
            rng.choice([0, 1, 40, 900]),
            rng.getrandbits(12 if source == "b" else 60),
        )
        for i, source in enumerate(sources)
    ] + [(-1, "empty", 0, 5)]


def test_sources_meet_their_capped_targets(spark):
    measured_df = make_df(spark, MEASURED_SCHEMA, make_skewed_rows())
    rows = mixing.count_copies(measured_df, recipe.mix_plan(measured_df)).collect()
    assert len(rows) == len(make_skewed_rows()) and {row.copies for row in rows} == {
        0,
        1,
        2,
        3,
    }
    assert_optimal_mix(rows)


def test_larger_budget_mixes_contain_smaller_ones(spark):
    measured_df = make_df(spark, MEASURED_SCHEMA, make_skewed_rows())
    budgets = (0.01, 0.3, 1.0, 50.0)
    weights_df = mixing.compute_source_sizes(measured_df).withColumn(
        "weight", length("source")
    )
    rows = mixing.count_copies(
        measured_df, mixing.plan_mix(measured_df, weights_df, budgets)
    ).collect()
    copies_by_doc = defaultdict(list)
    words_by_budget = Counter()
    for row in sorted(rows, key=lambda row: row.budget):
        copies_by_doc[row.doc_id].append(row.copies)
        words_by_budget[row.budget] += row.size * row.copies
    assert all(copies == sorted(copies) for copies in copies_by_doc.values())
    assert words_by_budget[0.3] == pytest.approx(
        0.3 * sum(row[2] for row in make_skewed_rows()), rel=0.01
    )
    assert words_by_budget[50.0] == 3 * sum(
        row[2] for row in make_skewed_rows() if row[1] is not None
    )


def test_source_mix_on_sample_documents(spark, data_dir):
    docs = warehouse.read(spark, data_dir, "documents")
    mix_df = queries.source_mix(spark, data_dir)
    word_counts = {row.doc_id: len(split_words(row.text)) for row in docs.collect()}
    measured_df = mixing.measure(docs.repartition(5))
    recomputed_rows = mixing.count_copies(
        measured_df, recipe.mix_plan(measured_df)
    ).collect()
    assert_optimal_mix(recomputed_rows)
    expected = [
        (
            row.doc_id,
            word_counts[row.doc_id],
            row.source_size,
            row.target,
            row.size * row.copies,
        )
        for row in recomputed_rows
    ]
    assert sorted(row[:5] for row in mix_df.collect()) == sorted(expected)


def test_edge_case_rows_are_replicated_unchanged_without_sort_or_python_udf(
    spark, capsys
):
    docs = make_edge_case_documents(spark)
    measured_df = mixing.measure(docs)
    plan = recipe.mix_plan(measured_df)
    copy_counts = mixing.count_copies(measured_df, plan).collect()
    word_counts = [len(split_words(text)) for _, text, *_ in make_edge_case_rows()]
    assert sorted(row.size for row in copy_counts) == sorted(word_counts)
    assert_optimal_mix(copy_counts)

    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )
    expected = Counter(row.doc_id for row in copy_counts for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    mixed_df.explain()
    assert not {"Sort", "SortMergeJoin", "ArrowEvalPython"} & set(
        capsys.readouterr().out.split()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no documents", "no words"])
def test_empty_corpus_has_zero_targets_and_copies(spark, texts):
    measured_df = mixing.measure(documents(spark, texts))
    rows = mixing.count_copies(measured_df, recipe.mix_plan(measured_df)).collect()
    assert [(row.target, row.copies) for row in rows] == [(0, 0)] * len(texts)
