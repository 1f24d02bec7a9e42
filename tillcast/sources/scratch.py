"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import is_local
from tillcast.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory; only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its URI."""
    folder = Folder(spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}")
    folder.create_temporary()
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, as long-running streams require."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove_temporary()


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that later steps do not recompute it."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_layout(df: DataFrame) -> DataFrame:
    """Like `materialise`, but checkpoint to preserve partitions and the row order within them."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
