"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from tillcast.functions.parsing import column_named
from tillcast.llm.frames import (
    to_utf8_bytes,
    text_or_empty,
    materialise,
    unique_column_name,
)
from tillcast.llm.graph import connected_components
from tillcast.llm.hamming import FINGERPRINT_BITS, hamming_edges

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Only A to Z are lower-cased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words is a single shingle. Tied bits are set to 0, so null text or text with
    no words has a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text))


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that are connected by fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row, including duplicates, with the id, ``fingerprint`` and
    ``component_id`` (the smallest id in the group). Documents with no words form one group. Rows
    with a null id are grouped as usual but ignored when choosing ``component_id``. Other columns
    are ignored. Empty input produces empty output.
    """
    members_df = _assign_groups(docs, shingle_size, max_distance, id_col, text_col)
    component_ids_df = materialise(
        members_df.groupBy("root").agg(F.min("doc.id").alias("component_id")), "groups"
    )
    return members_df.join(component_ids_df, "root").select(
        col("doc.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `group_near_duplicates`, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by row hash.
    """
    members_df = _assign_groups(docs, shingle_size, max_distance, id_col, text_col)
    key_col = unique_column_name(docs, "doc")
    rank_col = unique_column_name(docs, "rank")
    # A string key lets the window and the join share one shuffle of the documents.
    canonical_key = min_by("doc", struct(col("doc.id").isNull(), "doc")).cast("string")
    canonical_keys_df = (
        members_df.groupBy("root").agg(canonical_key.alias(key_col)).select(key_col)
    )
    metadata = struct(*map(column_named, docs.drop(text_col).columns))
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(metadata.cast("string"))
    )
    return (
        docs.withColumn(key_col, _row_key(id_col, text_col).cast("string"))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(canonical_keys_df, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _assign_groups(
    docs: DataFrame, shingle_size: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, its fingerprint, and the ``root`` fingerprint of its group.

    Fingerprints are deduplicated first, so exact duplicates do not increase the cost of the search.
    """
    fingerprints_df = docs.select(
        _row_key(id_col, text_col).alias("doc"),
        fingerprint(text_col, shingle_size).alias("fingerprint"),
    )
    fingerprints_df = materialise(fingerprints_df, "fingerprints")
    distinct_df = materialise(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots_df = connected_components(hamming_edges(distinct_df, max_distance))
    members_df = fingerprints_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialise(
        members_df.withColumn("root", coalesce("root", "fingerprint")), "members"
    )


def _row_key(id_col: str, text_col: str) -> Column:
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
