"""Ingest CSV exports as they arrive in a folder, using the same rules as the batch job."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.parsing import AMOUNT_TYPE
from tillcast.jobs.ingest import ExportFormat, read_orders
from tillcast.operators.exports import (
    OTHER_COLUMNS,
    DEFAULT_COLUMNS,
    find_skipped_files,
    cast_columns,
)
from tillcast.session import get_task_count
from tillcast.sources.exports import (
    FILE_PATTERN,
    read_file_parts,
    list_exports,
    scan_exports,
)
from tillcast.sources.folders import literal_path
from tillcast.sources.scratch import short_lived_scratch
from tillcast.streaming.batch_log import BatchLog
from tillcast.streaming.runner import MAX_FILES_PER_BATCH, create_stream_reader, start

# A stream cannot infer types from all values before its first write, so numeric columns are fixed.
_NUMERIC_COLUMNS = {"quantity": "bigint", "discount": "double"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def orders_table(path: str) -> BatchLog:
    """Return the table of cleaned records from all files ingested so far."""
    parsed_types = {"order_date": "timestamp_ntz", "sales": AMOUNT_TYPE}
    columns_ddl = ", ".join(
        f"{name} {parsed_types.get(name, 'string')}" for name in DEFAULT_COLUMNS
    )
    other_columns_ddl = f"{OTHER_COLUMNS} map<string, string>"
    return BatchLog(
        f"{path}/orders", f"file_id bigint, {columns_ddl}, {other_columns_ddl}"
    )


def watch_exports(
    spark: SparkSession,
    folder: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
    batch_size: int = MAX_FILES_PER_BATCH,
    export_format: ExportFormat = ExportFormat(),
) -> StreamingQuery:
    """Append each file's records exactly once to the `orders_table` at ``path``.

    Files must be fully written before they are moved into the folder. The stream carries only file
    paths, so a batch can read a large file in splits. Here ``infer_types`` casts quantity and
    discount to numeric types, with null for unparseable values.
    """
    column_types = _NUMERIC_COLUMNS if export_format.infer_types else {}
    untyped_format = replace(export_format, infer_types=False)

    @short_lived_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths, since Spark repeats a batch's files if a name looks like a glob.
        if paths := {file.path for file in batch_df.collect()}:
            session = batch_df.sparkSession
            # Cap listing parallelism on the stream's own session to avoid one task per path.
            session.conf.set(_LISTING_PARALLELISM_KEY, str(get_task_count(session)))
            records, files, _ = read_orders(
                read_file_parts(session, paths), untyped_format
            )
            _rejections_table(path).add(
                files.filter("reason IS NOT NULL").hint("rebalance"), batch_id
            )
            orders_table(path).add(cast_columns(records, column_types), batch_id)

    reader = create_stream_reader(spark, _FILE_SCHEMA, batch_size).option(
        "pathGlobFilter", FILE_PATTERN
    )
    file_stream = reader.format("binaryFile").load(literal_path(folder))
    writer = file_stream.select("path").writeStream.foreachBatch(process_batch)
    return start(spark, writer, checkpoint, every)


def read_rejected_exports(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Return the files in the watched folder that were not ingested, with the reason for each."""
    # The file source skips empty and hidden files, so they must be found separately.
    skipped_files = find_skipped_files(
        list_exports(spark, folder), scan_exports(spark, [folder])
    )
    return _rejections_table(path).read(spark).unionByName(skipped_files)


def _rejections_table(path: str) -> BatchLog:
    return BatchLog(
        f"{path}/refused", "file_id bigint, file_name string, reason string"
    )
