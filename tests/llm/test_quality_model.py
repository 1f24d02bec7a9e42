"""Tests for the byte-level quality model: gradients, full-text coverage and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.building import make_df
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    junk,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tillcast.llm import byte_network, queries, recipe
from tillcast.llm.byte_network import ByteNetwork, chunks_of
from tillcast.llm.quality_model import quality_score, train_quality_model
from tillcast.sources import warehouse


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i) for i in range(120)]
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i % 4 != 0)) for i in range(120)])
    return train_quality_model(documents(spark, texts), labels, steps=200)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    texts = [prose(1, 50).encode(), b"short"]
    labels = np.array([1, 0])
    initial_network = ByteNetwork.untrained(rng, 0.5)
    network = ByteNetwork(
        *(weight + rng.normal(size=weight.shape) / 10 for weight in initial_network)
    )
    gradients = network.gradient(list(map(chunks_of, texts)), labels)

    def compute_loss(**overrides) -> float:
        probabilities = np.array(
            [network._replace(**overrides).probability(text) for text in texts]
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, weight, gradient in zip(network._fields, network, gradients):
        step = 1e-7 * rng.normal(size=weight.shape)
        loss_delta = compute_loss(**{name: weight + step}) - compute_loss(
            **{name: weight - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("size", [5, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_filter_window(size):
    text = np.random.default_rng(size).bytes(size)
    width = byte_network.FILTER_WIDTH
    chunks = [chunk.tobytes() for chunk in chunks_of(text)]
    for start in range(size - width + 1):
        assert any(text[start : start + width] in chunk for chunk in chunks)


def test_classifies_unseen_documents_using_full_text(model):
    assert all(model.probability(prose(i).encode()) > 0.5 for i in range(500, 530))
    assert all(model.probability(junk(i).encode()) < 0.5 for i in range(500, 530))
    assert model.probability((prose(1, 3000) + junk(3, 30_000)).encode()) < 0.5


def test_training_samples_every_chunk_of_long_text(spark, monkeypatch):
    texts = [prose(1, 1_500) + " déjà vu", "short", ""]
    seen = set()
    original_gradient = ByteNetwork.gradient

    def gradient_spy(network, batch, labels):
        seen.update(chunk.tobytes() for text in batch for chunk in text)
        return original_gradient(network, batch, labels)

    monkeypatch.setattr(ByteNetwork, "gradient", gradient_spy)
    labels = make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0), (2, 0)])
    train_quality_model(documents(spark, texts), labels, steps=50)
    chunks = {chunk.tobytes() for text in texts for chunk in chunks_of(text.encode())}
    assert len(seen) == len(chunks) and seen == chunks


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).collect()
    labels = dict(
        warehouse.read(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    assert len(scores) == warehouse.read(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_training_is_independent_of_held_out_labels_and_row_order(
    spark, data_dir, tmp_path
):
    flipped_quality = when(recipe.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = warehouse.read(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(warehouse.path(tmp_path, "labels"))
    docs = warehouse.read(spark, data_dir, "documents").repartition(5)
    docs.write.parquet(warehouse.path(tmp_path, "documents"))
    first, second = (
        recipe.train_default_quality_model(spark, input_dir)
        for input_dir in (data_dir, tmp_path)
    )
    assert all(map(np.array_equal, first, second))


def test_handles_edge_case_rows(spark, model):
    scores = (
        make_edge_case_documents(spark).select("text", quality_score(model)).collect()
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_accepts_all_texts_when_no_labels_are_valid(spark):
    labels = make_df(
        spark, LABELS_SCHEMA, [(None, 0), (1, None), (2, 0), (2, 1), (3, 7), (999, 0)]
    )
    for docs in (make_edge_case_documents(spark), documents(spark, [])):
        assert train_quality_model(docs, labels).probability(b"anything") == 0.5
