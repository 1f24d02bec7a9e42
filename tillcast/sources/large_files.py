"""Read large CSV files in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts
inside quotes. This module reads files as chunks of plain lines and only moves the partial records
at chunk boundaries between tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    decode,
    expr,
    isnotnull,
    last,
    lit,
    nullif,
    when,
)

from tillcast.functions import csv_text
from tillcast.sources.scratch import materialise

_CHUNK_KEYS = ["file_name", "chunk"]


def read_chunks(lines: DataFrame, encoding: str) -> DataFrame:
    """Group scanned lines into chunks: ``file_name``, ``text`` and a ``chunk`` key in file order."""

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            offsets = np.append(0, pc.run_end_encode(batch["split"]).run_ends)
            content = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), b"\n"
            )
            chunks = batch.drop_columns(["split", "line"]).take(offsets[:-1])
            yield chunks.append_column("n", [batch_index] * len(chunks)).append_column(
                "bytes", content
            )

    lines_with_metadata = lines.selectExpr(
        *(
            f"_metadata.{name}"
            for name in ("file_name", "file_size", "file_block_start")
        ),
        "xxhash64(_metadata.file_name, _metadata.file_block_start) AS split",
        "binary(value) AS line",
    )
    raw_chunks = lines_with_metadata.mapInArrow(
        join_lines, "name string, total long, at long, n long, bytes binary"
    )
    # Materialise the chunks, since another scan might split the files at different offsets.
    chunks = materialise(
        raw_chunks.selectExpr(
            "url_decode(replace(name, '+', '%2B')) AS file_name",
            *("struct(at, n) AS chunk", "total", "length(bytes) + 1 AS size", "bytes"),
        ),
        "export-chunks",
    )
    # The text reader strips the byte-order mark (BOM). Detect this from the size and restore it.
    files = chunks.groupBy("file_name").agg(
        F.min("chunk").alias("chunk"), expr("max(total) > sum(size) AS had_mark")
    )
    flagged_chunks = chunks.join(
        materialise(files.filter("had_mark"), "export-marks"), _CHUNK_KEYS, "left"
    )
    content = expr("if(had_mark, X'EFBBBF' || bytes, bytes)")
    return flagged_chunks.select(*_CHUNK_KEYS, decode(content, encoding).alias("text"))


def reassemble_records(chunks: DataFrame) -> DataFrame:
    """Reassemble chunks into parts of complete records, each with its file's ``header``."""
    boundaries = materialise(_cuts(chunks), "export-cuts")
    fragment_sql = "if(inside, struct(chunk, coalesce(left(text, remainder), text) AS piece), NULL)"
    continuations = (
        chunks.join(boundaries, _CHUNK_KEYS)
        .groupBy("file_name", col("owner").alias("chunk"))
        .agg(
            expr(
                f"array_join(sort_array(collect_list({fragment_sql})).piece, '\n') AS ending"
            ),
            F.max(when(~col("inside"), csv_text.first_record(col("text")))).alias(
                "head"
            ),
        )
    )
    adjustments = materialise(
        boundaries.join(continuations, _CHUNK_KEYS, "full"), "export-repairs"
    )
    continuation = nullif("ending", lit(""))
    header = csv_text.first_record(concat_ws("\n", "head", continuation)).alias(
        "header"
    )
    trimmed_text = expr("if(inside, substr(text, remainder + 1), text)")
    parts = chunks.join(adjustments, _CHUNK_KEYS, "left").select(
        "file_name",
        concat_ws("\n", trimmed_text, continuation).alias("text"),
        isnotnull("head").alias("starts_file"),
    )
    return parts.join(
        adjustments.filter("head IS NOT NULL").select("file_name", header), "file_name"
    )


def _cuts(chunks: DataFrame) -> DataFrame:
    """Return each file's header chunk and the chunks that start ``inside`` a quoted field.

    ``owner`` is the chunk where the split record starts. ``remainder`` is that record's length in
    the current chunk, or null if it spans the whole chunk. Each chunk is evaluated independently
    for both initial quote states. If both give the same final state, the chunk determines the
    state; otherwise it preserves or toggles the incoming state.
    """
    text = col("text")
    transitions = chunks.select(
        *_CHUNK_KEYS,
        csv_text.ends_in_quotes(text, starts_in_quotes=False)
        .cast("int")
        .alias("if_outside"),
        csv_text.ends_in_quotes(text, starts_in_quotes=True)
        .cast("int")
        .alias("if_inside"),
        csv_text.record_remainder_length(text).alias("remainder"),
        text.rlike(r"[^\r\n]").alias("has_text"),
    )
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    toggle_count = col("flips")
    base_state = last(
        when(if_outside == if_inside, if_outside - toggle_count), True
    ).over(preceding_window)
    start_chunk = last(
        expr("if(NOT inside OR remainder IS NOT NULL, chunk, NULL)"), True
    )
    return (
        transitions.withColumn(
            "flips", count_if(if_outside > if_inside).over(preceding_window)
        )
        .withColumn("inside", (coalesce(base_state, lit(0)) + toggle_count) % 2 == 1)
        .withColumn(
            "opens",
            col("has_text") & (count_if("has_text").over(preceding_window) == 0),
        )
        .withColumn(
            "owner",
            when(col("inside"), start_chunk.over(preceding_window)).otherwise(
                col("chunk")
            ),
        )
        .filter("inside OR opens")
        .select(*_CHUNK_KEYS, "inside", "owner", "remainder")
    )
