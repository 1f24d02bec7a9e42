"""Tests for text statistics and the n-gram likelihood ratio against exact, unhashed counts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df
from tests.llm.by_hand import split_words
from tests.llm.corpus import documents, junk, make_edge_case_documents, prose
from tillcast.llm import quality_rules, queries
from tillcast.llm.quality_rules import TextStats, apply_quality_rules, fit_log_ratios
from tillcast.sources import warehouse


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    )


def byte_trigrams(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + 3] for i in range(len(data) - 2)]


@given(st.text("aé#< \n\r\v\xa0\x1c\U0001f600", max_size=60))
def test_text_stats_match_reference(text):
    assert quality_rules.compute_text_stats(text.encode()) == reference_text_stats(text)


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_log_ratios_match_exact_counts(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_IDS", broadcast_ids)
    texts = [*map(prose, range(80)), *map(junk, range(80, 92))]
    docs = documents(spark, texts)
    trusted_ids = make_df(spark, "doc_id long", zip([*range(40), 0, None]))
    raw_counts, target_counts = (
        Counter(g for t in corpus for g in byte_trigrams(t))
        for corpus in (texts, texts[:40])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    prior = quality_rules.SMOOTHING
    log_ratios = {
        g: math.log(
            (target_counts[g] + prior) / (raw_counts[g] * target_fraction + prior)
        )
        for g in raw_counts
    }
    for row in apply_quality_rules(docs, fit_log_ratios(docs, trusted_ids)).collect():
        assert (
            abs(
                row.log_ratio
                - np.mean([log_ratios[g] for g in byte_trigrams(row.text)])
            )
            < 0.05
        )
        assert row.kept == (row.doc_id < 80)


def test_fitting_from_trusted_texts_matches_fitting_from_int32_ids(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_IDS", 0)
    docs = documents(spark, [*map(prose, range(20)), junk(20), None])
    ratios_from_ids = fit_log_ratios(docs, make_df(spark, "doc_id int", zip(range(10))))
    ratios_from_texts = quality_rules.fit_log_ratios_from_texts(
        docs, documents(spark, map(prose, range(10)))
    )
    assert ratios_from_ids.any() and np.array_equal(ratios_from_ids, ratios_from_texts)


def test_base_rule_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(100)]
    cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:50] + ["x"] * 50,
        unique_words[:50] + ["x"] * 51,
    ]
    docs = documents(spark, map(" ".join, cases))
    rows = sorted(
        apply_quality_rules(docs, fit_log_ratios(docs, docs.limit(0))).collect()
    )
    assert (
        [row.kept for row in rows]
        == [not row.base_failed for row in rows]
        == [0, 1, 1, 0]
    )


def test_text_stats_and_accuracy_on_sample_documents(spark, data_dir):
    docs, labels = (
        warehouse.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    stats_by_doc = {
        row[0]: row[1:6]
        for row in queries.quality_rule_verdicts(spark, data_dir).collect()
    }
    assert stats_by_doc == {
        row.doc_id: reference_text_stats(row.text) for row in docs.collect()
    }

    log_ratios = fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(docs, log_ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions = (
        held_out_df.filter("NOT base_failed").select("kept", "quality").collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for predicted, quality in predictions
                    if quality == label
                ]
            )
            >= 0.95
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = apply_quality_rules(docs, fit_log_ratios(docs, docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[name] for name in TextStats._fields) == reference_text_stats(
            row.text
        )
        assert (row.figures, row.kept) == ("extra", row.n_words >= 50)
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )
