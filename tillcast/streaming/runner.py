"""Create file stream sources and start streaming queries."""

import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.session import SHUFFLE_PARTITIONS_KEY, default_settings, get_task_count
from tillcast.sources.folders import Folder
from tillcast.sources.scratch import create_scratch_folder

MAX_FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3
# Replayed batches use one file per task. Files much smaller than this are not worth the overhead.
_MIN_ROWS_PER_FILE = 10_000

# Late rows must never be dropped, so state cannot expire. It is therefore kept on disk in RocksDB
# with changelog checkpointing. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_size: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, reading up to ``batch_size`` files per micro-batch."""
    return create_stream_reader(spark, schema, batch_size).parquet(folder)


def create_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_size: int
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    options = {"maxFilesPerTrigger": batch_size, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def replay(df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    landing_dir = f"{create_scratch_folder(spark, 'replay')}/landing"
    rows_per_batch = math.ceil(df.count() / n_batches)
    n_files = min(rows_per_batch // _MIN_ROWS_PER_FILE + 1, get_task_count(spark))
    df.write.option("maxRecordsPerFile", math.ceil(rows_per_batch / n_files)).parquet(
        landing_dir
    )
    return watch_folder(
        spark,
        landing_dir,
        df.schema,
        compute_files_per_batch(spark, landing_dir, n_batches),
    )


def compute_files_per_batch(
    spark: SparkSession, folder: str, n_batches: int = REPLAY_BATCHES
) -> int:
    """Return the batch size that processes a folder in ``n_batches``, or as few more as needed."""
    n_files = Folder(spark, folder).count("[^_.]*")
    batch_size = math.ceil(n_files / n_batches)
    if batch_size * (n_batches - 1) >= n_files:
        batch_size -= 1
    return max(1, min(batch_size, MAX_FILES_PER_BATCH))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint.

    ``every`` is the processing-time trigger interval, such as ``"1 minute"``. By default, the query
    uses the ``availableNow`` trigger to process all available input and stop, like a scheduled job.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = _STATE_SETTINGS | {SHUFFLE_PARTITIONS_KEY: str(get_task_count(spark))}
    # A streaming query copies the session configuration when it starts.
    with _SETTINGS_LOCK, default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
