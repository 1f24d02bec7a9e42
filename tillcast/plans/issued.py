"""Revision history, accuracy metrics and planning outputs for issued forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tillcast.jobs.maintenance import upsert_runs
from tillcast.operators import accuracy, allocation, intervals
from tillcast.operators.runs import build_revision_history
from tillcast.plans import BY_STORE, inputs


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each store's monthly forecast, with revision amounts."""
    return build_revision_history(inputs.forecast_runs(spark, data_dir), BY_STORE)


def merge_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast per store and month after upserting the latest quarter's runs."""
    runs = inputs.forecast_runs(spark, data_dir)
    target_table = inputs.create_scratch_table(spark, "forecasts")
    latest_quarter = runs.agg(trunc(F.max("issued_on"), "quarter")).first()[0]
    in_latest_quarter = col("issued_on") >= lit(latest_quarter)
    for batch in (runs.filter(~in_latest_quarter), runs.filter(in_latest_quarter)):
        upsert_runs(batch, target_table, BY_STORE)
    return target_table.read(spark)


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error, bias and prediction interval coverage by forecast horizon."""
    return accuracy.horizon_accuracy(*_read_series_and_runs(spark, data_dir), BY_STORE)


def forecast_skill_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasts in effect each month with a seasonal naive baseline, per store."""
    return accuracy.compute_forecast_skill(
        *_read_series_and_runs(spark, data_dir), BY_STORE
    )


def band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-months with sales outside the prediction interval in effect at the time."""
    return accuracy.find_interval_breaches(
        *_read_series_and_runs(spark, data_dir), BY_STORE
    )


def overforecast_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least three months in which a store's sales were below forecast."""
    return accuracy.find_shortfall_streaks(
        inputs.get_store_comparison(spark, data_dir), BY_STORE
    )


def variance_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's largest monthly forecast variance by product category."""
    totals = inputs.get_store_category_totals(spark, data_dir)
    forecast = inputs.get_latest_store_forecast(spark, data_dir)
    return allocation.largest_variance_by_part(totals, forecast, BY_STORE, "category")


def forecast_category_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each store's future forecast to product categories by recent sales share."""
    totals = inputs.get_store_category_totals(spark, data_dir)
    forecast = inputs.get_latest_store_forecast(spark, data_dir)
    return allocation.allocate_forecast(totals, forecast, BY_STORE, "category")


def calibrated_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale future prediction intervals by factors that give 95% coverage of past actuals."""
    return intervals.calibrate_intervals(
        *_read_series_and_runs(spark, data_dir), BY_STORE
    )


def annual_total_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's total sales with 95% intervals, per region and company-wide."""
    stores = inputs.stores(spark, data_dir)
    return intervals.forecast_next_year_totals(
        *_read_series_and_runs(spark, data_dir), stores
    )


def _read_series_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.get_store_series(spark, data_dir), inputs.forecast_runs(
        spark, data_dir
    )
