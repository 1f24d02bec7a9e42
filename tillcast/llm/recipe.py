"""Corpus table schemas and the operator defaults shared by the queries and the pipeline.

Each table is stored as ``<name>.parquet`` in one data directory:

``documents``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``labels``
    ``doc_id`` and ``quality`` (1 for good, 0 for bad). Only some documents are labelled.
``embeddings``
    ``vec_id``, ``embedding`` and ``label``.
``pages``
    ``page_id``, ``url`` and ``html``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillcast.llm.byte_network import ByteNetwork
from tillcast.llm.mixing import plan_mix, assign_cyclic_weights, compute_source_sizes
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality_model import train_quality_model
from tillcast.llm.secret_examples import generate_seed_findings
from tillcast.llm.secret_scan import SecretForest, train_secret_forest
from tillcast.sources import warehouse

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out of quality model training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_default_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = warehouse.read(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(warehouse.read(spark, data_dir, "documents"), labels)


def train_default_secret_forest(spark: SparkSession) -> SecretForest:
    """Train the secret classifier on seed findings, since the tables contain no reviewed ones."""
    return train_secret_forest(generate_seed_findings(spark))


def mix_plan(sized_docs: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, cycling through source weights 5, 2 and 1."""
    return plan_mix(
        sized_docs,
        assign_cyclic_weights(compute_source_sizes(sized_docs), SOURCE_WEIGHTS),
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and add a checksum to each piece.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    pieces = pack_documents(docs, os.path.join(resolved_dir, TOKENIZER))
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "doc_number", "ids"),
    )
