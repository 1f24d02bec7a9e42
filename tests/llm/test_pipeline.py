"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table
from tests.llm.by_hand import split_words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    junk,
    make_edge_case_documents,
    prose,
)
from tests.llm.test_packing import assert_round_trip
from tillcast.llm.frames import materialise
from tillcast.llm.secret_scan import MASK
from tillcast.sources import warehouse

FAKE_SECRET_KEY = "9f2c41d07be35a86c4e19d7f03b258a6e47c1d90"


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and its labels, and return the directory.

    The corpus has 200 clean documents, 40 low-quality documents, an exact and a near
    duplicate of the first document, and one document containing a secret.
    """
    corpus_dir = tmp_path_factory.mktemp("corpus")
    first_text = prose(0, 3000)
    texts = [
        first_text,
        *map(prose, range(1, 200)),
        *map(junk, range(200, 240)),
        first_text,
        first_text + " too",
    ]
    texts.append(f'{prose(300)} token = "{FAKE_SECRET_KEY}" {prose(301)}')
    rows = [(i, text, "en", "abc"[i % 3], len(text)) for i, text in enumerate(texts)]
    labels = [(i, int(i < 200)) for i in range(0, 240, 2)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows),
        warehouse.path(corpus_dir, "documents"),
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), warehouse.path(corpus_dir, "labels")
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, planted_dir):
    docs = warehouse.read(spark, planted_dir, "documents")
    outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = materialise(stage(spark, docs, planted_dir), name)
        outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed, packed = outputs

    assert sorted(row.doc_id for row in filtered) == [*range(200), 240, 241, 242]
    assert sorted(row.doc_id for row in deduplicated) == [*range(200), 242]
    [before], [after] = set(deduplicated) - set(masked), set(masked) - set(deduplicated)
    assert (after.text, after.n_chars) == (
        before.text.replace(FAKE_SECRET_KEY, MASK),
        len(after.text),
    )

    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert set(mixed) <= set(masked)
    weights = [8 * word_counts[source] / word_counts.total() for source in "abc"]
    assert weights == pytest.approx([5, 2, 1], abs=0.24)
    assert_round_trip(packed, mixed)
    assert_round_trip(corpus_pipeline.run(spark, planted_dir).collect(), mixed)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, planted_dir, name):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    docs = make_edge_case_documents(spark)
    assert stage(spark, docs.limit(0), planted_dir).collect() == []
    result = stage(spark, docs, planted_dir)
    assert 6 in {row.doc_id for row in result.collect()}
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(result.collect()) <= set(
            docs.collect()
        )
