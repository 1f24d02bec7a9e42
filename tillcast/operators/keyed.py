"""Null-safe joins, windows and aggregations on key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tillcast.session import get_task_count

Keys = Sequence[str]


def series_window(keys: Keys) -> WindowSpec:
    """Return a window per series. Use after monthly aggregation, which bounds partition size."""
    return Window.partitionBy(*keys)


def ordered_series_window(keys: Keys) -> WindowSpec:
    """Return a window per series, ordered by month ascending."""
    return Window.partitionBy(*keys).orderBy("ds")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    if not on:
        raise ValueError("A join needs at least one key column")
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def full_outer_join_by_month(
    left: DataFrame, right: DataFrame, keys: Keys
) -> DataFrame:
    """Full outer join two DataFrames that each have at most one row per series and month.

    Implemented as a union and an aggregation. Unlike a join, this preserves existing partitioning
    by ``keys`` on both sides, so joining a series to its forecast adds no shuffle.
    """
    join_keys = [*keys, "ds"]
    combined = spread(left, keys).unionByName(
        spread(right, keys), allowMissingColumns=True
    )
    aggregates = [
        F.max(name).alias(name) for name in combined.columns if name not in join_keys
    ]
    return combined.groupBy(*join_keys).agg(*aggregates)


def latest_per_key(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Partial aggregation reduces rows before the shuffle, so skewed keys are not a bottleneck.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def spread(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before compute-heavy work.

    Adaptive query execution sizes partitions by bytes and would coalesce such small rows into a few
    tasks. Data that is already partitioned this way is not shuffled again.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys) if keys else df
