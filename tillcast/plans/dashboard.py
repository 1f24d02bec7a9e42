"""Dashboard plans that compare actual sales with each store's latest issued forecast."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.dashboard import (
    FORECAST_PAGE,
    read_dashboard,
    refresh_dashboard,
    refresh_forecast_page,
)
from tillcast.operators import measures
from tillcast.plans import BY_STORE, inputs
from tillcast.sources import warehouse
from tillcast.sources.scratch import create_scratch_folder


def company_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard pages and return the company's headline KPIs."""
    orders, runs = (
        warehouse.table(data_dir, name) for name in ("order_lines", "forecast_runs")
    )
    output_dir = create_scratch_folder(spark, "dashboard")
    refresh_dashboard(spark, orders, runs, output_dir)
    return read_dashboard(spark, output_dir)["summary/headline"].select(
        "total_actual_sales",
        "total_forecast_sales",
        "average_monthly_forecast",
        "headline_variance",
        "next_month_forecast",
        "yoy_growth_forecast",
    )


def company_forecast_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the company's monthly forecast, trend, seasonality and 80% interval."""
    output_dir = create_scratch_folder(spark, "dashboard")
    refresh_forecast_page(spark, warehouse.table(data_dir, "forecast_runs"), output_dir)
    return read_dashboard(spark, output_dir)[FORECAST_PAGE]


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's total actual sales, total forecast and forecast year-over-year growth."""
    total_columns = ("total_actual_sales", "total_forecast_sales")
    growth_columns = ("last_actual_month", "yoy_growth_forecast")
    return _store_kpis(spark, data_dir).select(
        *BY_STORE, *total_columns, *growth_columns
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average monthly forecast and its first forecast after the last actual."""
    columns = (
        "forecast_months",
        "average_monthly_forecast",
        "next_month",
        "next_month_forecast",
    )
    return (
        _store_kpis(spark, data_dir)
        .filter("forecast_months > 0")
        .select(*BY_STORE, *columns)
    )


def sales_forecast_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual minus forecast sales per store, in total and for overlapping months."""
    columns = ("headline_variance", "shared_months", "aligned_variance")
    return _store_kpis(spark, data_dir).select(*BY_STORE, *columns)


def monthly_sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per store, using actuals where available and forecasts otherwise."""
    return measures.coalesce_actual_and_forecast(
        inputs.get_store_comparison(spark, data_dir), BY_STORE
    )


def monthly_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each store's actual and forecast sales into a year-by-month table."""
    return measures.year_grid(inputs.get_store_comparison(spark, data_dir), BY_STORE)


def month_of_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's share of a store's sales across all years."""
    return measures.calendar_month_shares(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )


def monthly_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals and forecasts by store and month, flagging over-forecasts."""
    return measures.actual_vs_forecast(
        inputs.get_store_comparison(spark, data_dir), BY_STORE
    )


def monthly_variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's months by absolute forecast error."""
    return measures.rank_variances(
        inputs.get_store_comparison(spark, data_dir), BY_STORE
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly store actuals and forecasts to region and company level."""
    comparison = inputs.get_store_comparison(spark, data_dir)
    return measures.regional_totals(comparison, inputs.stores(spark, data_dir))


def _store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.compute_kpis(inputs.get_store_comparison(spark, data_dir), BY_STORE)
