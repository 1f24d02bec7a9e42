"""Exact row numbers and quantiles for data that is too large to sort in one task."""

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    size,
    spark_partition_id,
    split,
)

from tillcast.operators.keyed import Keys, null_safe_join
from tillcast.sources.scratch import materialise_with_layout, materialise

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
# Maximum number of distinct values per group that `exact_quantile` sorts in a single task.
MAX_SORTED_VALUES = 100_000
_SKETCH_ACCURACY = 10_000


def sort_evenly(df: DataFrame, order_by: Keys) -> DataFrame:
    """Sort across range partitions, adding a tie-breaker to avoid skew from duplicate sort keys."""
    with_tie_breaker = df.withColumn("_tie", monotonically_increasing_id())
    return with_tie_breaker.orderBy(*order_by, "_tie").drop("_tie")


def number_rows(df: DataFrame, order_by: Keys, output_column: str = "seq") -> DataFrame:
    """Sort rows across range partitions and number them from 1, without gaps.

    A row's number is its position in its partition plus the sizes of all preceding partitions. The
    sorted rows are checkpointed because range boundaries are sampled and could change on
    recomputation.
    """
    sorted_df = materialise_with_layout(sort_evenly(df, order_by))
    partition_id = spark_partition_id()
    sizes = dict(
        sorted_df.select(partition_id.alias("part")).groupBy("part").count().collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_index = monotonically_increasing_id() % 2**_ROW_BITS
    return sorted_df.select(
        (get(offset_array, partition_id) + row_index).alias(output_column), "*"
    )


def exact_quantile(
    df: DataFrame,
    keys: Keys,
    value_column: str,
    quantile: Fraction,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return the ``ceil(quantile * n)``-th smallest of each group's ``n`` non-null values.

    While any group has too many distinct values to sort, approximate percentiles split them into
    buckets, exact counts identify the bucket containing the target rank, and the search continues
    in that bucket. The approximation affects only convergence speed, never the result.
    """
    grouped = df.filter(col(value_column).isNotNull()).groupBy(
        *keys, col(value_column).alias("_value")
    )
    candidates = materialise(grouped.agg(count("*").alias("_copies")), "quantile")
    target_rank = expr(
        f"(sum(_copies) * {quantile.numerator} - 1) DIV {quantile.denominator} + 1"
    )
    ranks = candidates.groupBy(*keys).agg(target_rank.alias("_rank"))
    while (
        not candidates.groupBy(*keys)
        .count()
        .filter(col("count") > max_sorted)
        .isEmpty()
    ):
        candidates, ranks = _narrow_candidates(candidates, ranks, keys)
    quantile_rows = _find_row_at_rank(
        null_safe_join(candidates, ranks, keys), keys, "_value"
    )
    return quantile_rows.select(*keys, col("_value").alias(value_column))


def _narrow_candidates(
    candidates: DataFrame, ranks: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split each group's distinct values into about 100 buckets and keep the target rank's bucket."""
    percentiles = percentile_approx(
        "_value", [step / 100 for step in range(1, 100)], _SKETCH_ACCURACY
    )
    boundaries = materialise(
        candidates.groupBy(*keys).agg(percentiles.alias("_cuts")), "quantile"
    )
    bucketed = null_safe_join(candidates, boundaries, keys).select(
        *candidates.columns, _bucket_index(col("_value")).alias("_stretch")
    )
    sizes = bucketed.groupBy(*keys, "_stretch").agg(F.sum("_copies").alias("_copies"))
    target_buckets = materialise(
        _find_row_at_rank(null_safe_join(sizes, ranks, keys), keys, "_stretch"),
        "quantile",
    )
    remaining = null_safe_join(
        bucketed,
        target_buckets.select(*keys, "_stretch"),
        [*keys, "_stretch"],
        "left_semi",
    )
    return materialise(remaining.drop("_stretch"), "quantile"), target_buckets.select(
        *keys, "_rank"
    )


def _bucket_index(value: Column) -> Column:
    return size(F.filter("_cuts", lambda boundary: boundary < value))


def _find_row_at_rank(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Find each group's first row whose cumulative count reaches ``_rank``; rebase the rank to it."""
    frequency = col("_copies")
    preceding_count = (
        F.sum(frequency).over(Window.partitionBy(*keys).orderBy(order_by)) - frequency
    )
    with_relative_rank = df.withColumn("_rank", col("_rank") - preceding_count)
    return with_relative_rank.filter(col("_rank").between(1, frequency))
