"""Plans for monthly time series, feature engineering and model-free diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillcast.jobs.features import build_features
from tillcast.jobs.maintenance import refresh_monthly_series
from tillcast.operators import diagnostics, features, sketches
from tillcast.operators.series import (
    cast_amounts_to_double,
    head_and_tail,
    monthly_series,
    monthly_totals,
)
from tillcast.plans import BY_STORE, inputs
from tillcast.sources import warehouse

BY_STORE_AND_PRODUCT = ("store_id", "product_id")
BY_SEGMENT_AND_CATEGORY = ("segment", "category")


def build_company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build company-wide monthly calendar, lag and rolling features, split chronologically."""
    return build_features(spark, warehouse.table(data_dir, "order_lines")).table()


def build_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-store monthly calendar, lag and rolling features, split chronologically."""
    return build_features(
        spark, warehouse.table(data_dir, "order_lines"), BY_STORE
    ).table()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store lag features as of the start of each month, excluding late-arriving lines."""
    return features.point_in_time_features(
        inputs.order_lines(spark, data_dir), BY_STORE
    )


def store_product_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series for each store and product."""
    lines = inputs.order_lines(spark, data_dir)
    return cast_amounts_to_double(
        monthly_series(lines, BY_STORE_AND_PRODUCT, n_lines=count("*"))
    )


def incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, first_build: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Build the store series as of ``first_build``, then refresh them and report the changes."""
    lines = inputs.order_lines(spark, data_dir)
    monthly_table = inputs.create_scratch_table(spark, "monthly")
    refresh_monthly_series(lines, monthly_table, BY_STORE, loaded_before=first_build)
    return cast_amounts_to_double(
        refresh_monthly_series(lines, monthly_table, BY_STORE)
    )


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five months of each store's series."""
    return cast_amounts_to_double(
        head_and_tail(inputs.get_store_series(spark, data_dir), BY_STORE)
    )


def series_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's date range, dropped warm-up months, and training and test periods."""
    return features.split_audit(inputs.get_store_totals(spark, data_dir), BY_STORE)


def series_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the length and sparsity of each store-product series to assess forecastability."""
    totals = monthly_totals(inputs.order_lines(spark, data_dir), BY_STORE_AND_PRODUCT)
    return diagnostics.profile_sparsity(totals, BY_STORE_AND_PRODUCT)


def segment_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales growth metrics per customer segment and product category."""
    series = monthly_series(
        inputs.read_categorised_lines(spark, data_dir), BY_SEGMENT_AND_CATEGORY
    )
    return diagnostics.compute_growth_metrics(series, BY_SEGMENT_AND_CATEGORY)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's sales into a moving-average trend, seasonal index and remainder."""
    return diagnostics.decompose(inputs.get_store_series(spark, data_dir), BY_STORE)


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each store's monthly sales at each feature lag."""
    return diagnostics.autocorrelations(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region, by month and over the trailing year."""
    lines = inputs.order_lines(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return sketches.estimate_regional_customers(lines, stores)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of order line amounts per product category and year."""
    return sketches.estimate_amount_quantiles(
        inputs.read_categorised_lines(spark, data_dir), ["category"]
    )
