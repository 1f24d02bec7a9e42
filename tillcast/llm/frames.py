"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillcast.session import default_settings, get_task_count
from tillcast.sources.scratch import create_scratch_folder, short_lived_scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8, returning empty bytes for nulls."""
    return text_or_empty(text).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` or its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss."""
    return materialise_and_clean_up(df.sparkSession, lambda: df, label)


def materialise_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like `materialise`, but also delete the intermediate scratch tables created by ``build``.

    Upstream shuffle files are released too, since they are never read after the write.
    """
    path = f"{create_scratch_folder(spark, label)}/rows"
    with short_lived_scratch():
        df = build()
        with default_settings(spark, {_SHUFFLE_CLEANUP: "true"}):
            df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_salted_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Add the per-key sum, minimum or maximum of ``value``, salting keys to avoid skew.

    Rows are salted by ``salt_by``, so the final aggregation reads one partial result per salt.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), get_task_count(df.sparkSession))
    )
    partial = salted.groupBy(key, "salt").agg(agg_fn(value).alias(output_col))
    totals = partial.withColumn(
        output_col, agg_fn(output_col).over(Window.partitionBy(key))
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def mean_arrays_by_key(
    df: DataFrame, key: str, array_col: str, output_col: str
) -> DataFrame:
    """Materialise the element-wise mean of each key's arrays, using map-side aggregation."""
    means = (
        df.select(key, posexplode(array_col))
        .groupBy(key, "pos")
        .agg(avg("col").alias("x"))
    )
    mean_array = sort_array(collect_list(struct("pos", "x")))["x"]
    return materialise(means.groupBy(key).agg(mean_array.alias(output_col)), "means")


def map_cells(
    df: DataFrame,
    sort_cols: Sequence[str],
    map_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to Arrow batches of complete groups, keyed by the long column ``cell``.

    Callers must keep cells small; one call handles many cells. Rows are sorted by ``cell`` and
    ``sort_cols``, which must uniquely identify each row so that task retries are deterministic.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            cells = batch["cell"].to_numpy()
            if last_cell_start := int(np.searchsorted(cells, cells[-1])):
                yield from map_fn(batch.slice(0, last_cell_start))
            pending = [batch.slice(last_cell_start)]
        for batch in pending:
            yield from map_fn(batch)

    partitioned = df.repartition(get_task_count(df.sparkSession), "cell")
    return partitioned.sortWithinPartitions("cell", *sort_cols).mapInArrow(
        map_partition, schema
    )


def sum_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``count_fn`` to every batch and sum the resulting fixed-shape count arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(shape, np.int64)).ravel()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"slot": indices, "n": counts[indices]})

    partial = df.mapInArrow(count_partition, "slot long, n long")
    summed = partial.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    return totals
