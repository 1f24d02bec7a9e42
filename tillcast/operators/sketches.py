"""Approximate distinct counts and quantiles of order lines using bounded, mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    year,
)

from tillcast.functions.months import month_number, month_start
from tillcast.operators.dimensions import with_region
from tillcast.operators.keyed import Keys
from tillcast.operators.series import filter_complete_lines

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
MAX_BROADCAST_STORES = 500_000
AMOUNT_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_regional_customers(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct customers per region for each month and its trailing 12-month window.

    Sketches are built before any shuffle: per region and month if the stores table is small enough
    to broadcast, otherwise per store and month. Regional and trailing counts come from unions of
    those sketches, so order lines are scanned only once. Both paths give the same estimates.
    """
    valid_df = lines.filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
    if stores.count() <= MAX_BROADCAST_STORES:
        by_region = _build_hll_sketches(
            with_region(valid_df, broadcast(stores)), "sales_region"
        )
    else:
        by_region = (
            with_region(_build_hll_sketches(valid_df, "store_id"), stores)
            .groupBy("sales_region", "ds")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                hll_union_agg("buyers").alias("buyers"),
            )
        )
    window = (
        Window.partitionBy("sales_region")
        .orderBy(month_number("ds"))
        .rangeBetween(-11, 0)
    )
    return by_region.select(
        "sales_region",
        "ds",
        "n_lines",
        _estimate_cardinality(col("buyers")).alias("month_customers"),
        _estimate_cardinality(hll_union_agg("buyers").over(window)).alias(
            "year_customers"
        ),
    )


def estimate_amount_quantiles(lines: DataFrame, keys: Keys = ()) -> DataFrame:
    """Estimate quantiles of line amounts per key and calendar year, without interpolation."""
    probabilities = list(AMOUNT_QUANTILES.values())
    estimates = percentile_approx(
        col("sales").cast("double"), probabilities, _RANK_ACCURACY
    )
    quantiles = [estimates[i].alias(name) for i, name in enumerate(AMOUNT_QUANTILES)]
    grouped = filter_complete_lines(lines).groupBy(
        *keys, year("order_date").alias("year")
    )
    return grouped.agg(count("*").alias("n_lines"), *quantiles)


def _build_hll_sketches(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key, month_start("order_date").alias("ds")).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate an HLL sketch's distinct count, independent of insertion order.

    An unmerged sketch's estimate depends on insertion order; a union with itself removes that
    dependency.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
