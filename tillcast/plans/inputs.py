"""Shared plan inputs: source tables and store-level series and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.design import training_split
from tillcast.models.store import load_models
from tillcast.operators.dimensions import with_category
from tillcast.operators.measures import compare_to_forecast
from tillcast.operators.runs import get_latest_run
from tillcast.operators.series import fill_gaps, monthly_totals
from tillcast.plans import BY_STORE
from tillcast.sources import warehouse
from tillcast.sources.exports import (
    read_archive_headers,
    archive_parts,
    restore_archive,
)
from tillcast.sources.scratch import create_scratch_folder
from tillcast.sources.tables import ParquetTable


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.read(spark, data_dir, "order_lines")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.read(spark, data_dir, "order_feed")


def forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.read(spark, data_dir, "forecast_runs")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.read(spark, data_dir, "stores")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, warehouse.table(data_dir, "saved_models"), BY_STORE)


def read_categorised_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_category(
        order_lines(spark, data_dir), warehouse.read(spark, data_dir, "products")
    )


def get_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(order_lines(spark, data_dir), BY_STORE)


def get_store_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(
        read_categorised_lines(spark, data_dir), [*BY_STORE, "category"]
    )


def get_store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_gaps(get_store_totals(spark, data_dir), BY_STORE)


def get_store_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_split(get_store_series(spark, data_dir), BY_STORE)


def get_latest_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point forecast from each store's latest run."""
    return get_latest_run(forecast_runs(spark, data_dir), BY_STORE).select(
        *BY_STORE, "ds", "yhat"
    )


def get_store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_to_forecast(
        get_store_series(spark, data_dir),
        get_latest_store_forecast(spark, data_dir),
        BY_STORE,
    )


def read_export_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_parts(warehouse.read(spark, data_dir, "order_exports"))


def read_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive_headers(warehouse.read(spark, data_dir, "order_exports"))


def restore_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as files in a scratch folder and return its path."""
    export_dir = create_scratch_folder(spark, "exports")
    restore_archive(warehouse.read(spark, data_dir, "order_exports"), export_dir)
    return export_dir


def create_scratch_table(spark: SparkSession, name: str) -> ParquetTable:
    return ParquetTable(f"{create_scratch_folder(spark, name)}/{name}")
