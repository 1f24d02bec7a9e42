"""Train and apply a byte-level document quality classifier."""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    length,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from tillcast.llm.byte_network import CHUNK_BYTES, ByteNetwork, fit_network
from tillcast.llm.frames import to_utf8_bytes, materialise
from tillcast.sources.scratch import short_lived_scratch

ACCEPTANCE_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_096,
    steps: int = 800,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Train the network on documents labelled 1 (good) or 0 (bad) in ``labels``.

    Up to ``max_examples`` whole documents are sampled by id hash. Training samples from all their
    chunks, and only the sampled chunks are collected to the driver: at most 15 MB by default.
    The model is deterministic regardless of row order or partitioning.

    Null ids, null labels and ids with conflicting labels are ignored. Unless both classes are
    present, the model gives every text the same score, which is 0.5 if there are no examples.
    """
    label = col(label_col).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_col).alias("id"))
        .agg(avg(label).alias("label"))
        .filter("label IN (0, 1)")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    sampled_docs = (
        docs.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("key", monotonically_increasing_id())
    )
    with short_lived_scratch():
        examples = materialise(sampled_docs, "examples")
        sizes = examples.select("id", "key", "label", length("text").alias("length"))
        index = sizes.toArrow().sort_by("id")
        read_chunks = partial(_read_chunks, examples, index["key"].to_pylist())
        return fit_network(
            index["length"].to_pylist(), index["label"].to_numpy(), read_chunks, steps
        )


def quality_score(model: ByteNetwork, text: Column | str = "text") -> Column:
    """Return the probability that a text is good, using all its bytes. Null is treated as empty.

    The score depends only on the text, so duplicate rows get the same score. Long texts are scored
    a few chunks at a time, and no shuffle is needed.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    return score(to_utf8_bytes(text))


def _read_chunks(
    examples: DataFrame, keys: list[int], places: set[tuple[int, int]]
) -> dict[tuple[int, int], bytes]:
    """Collect the chunk for each (index into ``keys``, byte offset) pair in ``places``."""
    offsets_by_index = defaultdict(list)
    for index, offset in places:
        offsets_by_index[index].append(offset)
    requests = pa.Table.from_pylist(
        [
            {"key": keys[index], "number": index, "offsets": offsets}
            for index, offsets in offsets_by_index.items()
        ]
    )
    chunks = transform(
        "offsets", lambda offset: col("text").substr(offset + 1, lit(CHUNK_BYTES))
    )
    joined = examples.join(
        broadcast(examples.sparkSession.createDataFrame(requests)), "key"
    )
    return {
        (row["number"], offset): chunk
        for row in joined.select("number", chunks.alias("chunks")).toArrow().to_pylist()
        for offset, chunk in zip(offsets_by_index[row["number"]], row["chunks"])
    }
