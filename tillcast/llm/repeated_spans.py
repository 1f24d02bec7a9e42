"""Exact substring deduplication: remove long strings that occur more than once in a corpus.

A whole corpus is too large to index on one machine, so the work is partitioned by anchor. Identical
windows have identical anchors, so a window whose anchor occurs once is unique. The rest are spread
over many small, independent Burrows-Wheeler indexes, with identical windows co-located.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.anchors import MAX_WINDOW_BYTES, find_anchor_spans
from tillcast.llm.excerpts import (
    EXCERPT_SCHEMA,
    WINDOW_GROUP_SCHEMA,
    REPEAT_SCHEMA,
    cut_excerpts,
    index_cells,
    match_parcels,
)
from tillcast.llm.frames import (
    to_utf8_bytes,
    materialise_and_clean_up,
    let,
    map_cells,
    materialise,
)

# An anchor covering at most this many bytes is assigned a cell based on its first occurrence.
_LIGHT_ANCHOR_BYTES = 16_384
_NEIGHBOURHOOD_BYTES = 4_096
_SPANS = "array<struct<start: long, end: long>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 200,
    cell_bytes: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Matches
    never cross document boundaries. Returns one row per input row: the id, ``n_bytes``, the maximal
    removed ``spans`` (``start`` and exclusive ``end`` in UTF-8 bytes), and the ``kept`` bytes,
    which may begin or end inside a multi-byte character.

    An anchor with more than ``cell_bytes`` of distinct excerpts is indexed in several shards, which
    then exchange the digests of their distinct windows. ``cell_bytes`` does not affect the result.

    Null text is treated as empty. Duplicate rows count as repeats of each other. Ids are only passed
    through, so they may be null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < min_length <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_length must lie between 1 and {MAX_WINDOW_BYTES}")
    texts = docs.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text"))
    texts = materialise(texts.withColumn("row", monotonically_increasing_id()), "texts")
    excerpts = materialise_and_clean_up(
        docs.sparkSession, partial(_extract_excerpts, texts, min_length), "excerpts"
    )
    repeats = _find_repeated_spans(excerpts, min_length, cell_bytes)
    doc_spans = excerpts.join(repeats, "digest").selectExpr(
        "row", "place + start AS start", "place + end AS end"
    )
    spans = coalesce("spans", array().cast(_SPANS))
    return texts.join(_merge_spans(doc_spans), "row", "left").select(
        col("id").alias(id_col),
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("text"), spans).alias("kept"),
    )


def _find_shared_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return the window ranges whose anchor occurs more than once, each with its anchor's cell.

    Most anchors are assigned a cell by their first occurrence. Consecutive ranges of a duplicated
    passage then share a cell and are shuffled as one excerpt instead of many overlapping ones.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            anchor_spans = [
                find_anchor_spans(text.as_py(), length) for text in batch["text"]
            ]
            row_ids = (
                batch["row"]
                .to_numpy()
                .repeat([spans.shape[1] for spans in anchor_spans])
            )
            names = ["row", "place", "windows", "anchor", "uses"]
            yield pa.record_batch([row_ids, *np.hstack(anchor_spans)], names=names)

    schema = "row long, place long, windows long, anchor long, uses long"
    ranges = materialise(
        texts.select("row", "text").mapInArrow(extract_anchors, schema), "stretches"
    )
    first_cell = min_by(
        xxhash64("row", expr(f"place DIV {_NEIGHBOURHOOD_BYTES}")), "row"
    )
    is_small = F.sum(col("windows") + length) <= _LIGHT_ANCHOR_BYTES
    cells = ranges.groupBy("anchor").agg(
        F.sum("uses").alias("uses"),
        when(is_small, first_cell).otherwise(col("anchor")).alias("cell"),
    )
    cells = materialise(cells.filter("uses > 1").drop("uses"), "shared-anchors")
    return ranges.join(cells, "anchor").select("row", "place", "windows", "cell")


def _extract_excerpts(texts: DataFrame, length: int) -> DataFrame:
    """Extract the bytes of the shared ranges as excerpts, each with its offset, cell and digest."""
    ranges = materialise_and_clean_up(
        texts.sparkSession, partial(_find_shared_ranges, texts, length), "shared"
    )
    sorted_ranges = sort_array(collect_list(struct("place", "windows", "cell"))).alias(
        "stretches"
    )
    texts_with_ranges = texts.select("row", "text").join(
        ranges.groupBy("row").agg(sorted_ranges), "row"
    )
    return texts_with_ranges.mapInArrow(
        partial(cut_excerpts, length=length), EXCERPT_SCHEMA
    )


def _find_repeated_spans(
    excerpts: DataFrame, length: int, cell_bytes: int
) -> DataFrame:
    """Find the repeated spans in each distinct excerpt. Duplicates are indexed once, with a count."""
    excerpt_counts = excerpts.groupBy("cell", "digest", "excerpt").agg(
        count("*").alias("copies")
    )
    distinct = materialise(excerpt_counts, "distinct-excerpts")
    num_shards = ceil(F.sum(F.length("excerpt")) / cell_bytes).alias("parts")
    oversized = materialise(
        distinct.groupBy("cell").agg(num_shards).filter("parts > 1"), "crowded-cells"
    )
    sharded = (
        distinct.join(oversized, "cell", "left")
        .fillna({"parts": 1})
        .withColumnRenamed("cell", "whole")
        .withColumn("cell", xxhash64("whole", pmod(xxhash64("digest"), "parts")))
    )
    index_fn = partial(index_cells, length=length)
    results = materialise(
        map_cells(
            sharded, ["digest"], index_fn, f"{REPEAT_SCHEMA}, {WINDOW_GROUP_SCHEMA}"
        ),
        "repeats",
    )
    window_groups = results.filter("cell IS NOT NULL").select(
        "cell", "sender", "windows"
    )
    cross_shard_repeats = map_cells(
        window_groups, ["sender"], partial(match_parcels, length=length), REPEAT_SCHEMA
    )
    return (
        results.filter("cell IS NULL")
        .select(cross_shard_repeats.columns)
        .union(cross_shard_repeats)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each row."""
    row_window = Window.partitionBy("row").orderBy("start")
    previous_max_end = F.max("end").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("start") > previous_max_end)
        .withColumn("number", count_if("is_apart").over(row_window))
        .groupBy("row", "number")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Casting through Spark strings does not decode them."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(text).cast("long"))

    def slice_gaps(full_text: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: full_text.substr(start + 1, end - start)
        )

    return array_join(let(text, slice_gaps).cast("array<string>"), "").cast("binary")
