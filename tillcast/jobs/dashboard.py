"""Refresh the datasets for the company dashboard's four pages."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tillcast.jobs.features import load_series
from tillcast.models.spec import INTERVAL_WIDTH
from tillcast.operators import measures
from tillcast.operators.runs import aggregate_forecasts, get_latest_run
from tillcast.operators.serving import from_serving
from tillcast.sources.folders import literal_path
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import TableLike, as_table
from tillcast.sources.versions import VersionedFolder, get_subfolder_name

log = logging.getLogger(__name__)

FORECAST_PAGE = "forecast/months"


def refresh_dashboard(
    spark: SparkSession, orders: TableLike, forecast_runs: TableLike, folder: str
) -> None:
    """Replace all pages atomically, from a single read of the orders and store forecasts."""
    series = load_series(spark, orders)
    write_pages(
        measures.compare_to_forecast(
            series, _read_company_forecast(spark, forecast_runs)
        ),
        folder,
    )


def refresh_forecast_page(
    spark: SparkSession, forecast_runs: TableLike, folder: str
) -> None:
    """Replace only the forecast page, without reading orders; other pages are unchanged."""
    current = VersionedFolder(spark, folder).current()
    existing = current.notes["datasets"] if current else {}
    _commit_version(
        spark,
        folder,
        {FORECAST_PAGE: _read_company_forecast(spark, forecast_runs)},
        existing,
    )


def refresh_from_serving(
    spark: SparkSession, serving: TableLike, folder: str, width: float = INTERVAL_WIDTH
) -> None:
    """Replace all pages by summing the series in a serving table with interval width ``width``."""
    monthly = from_serving(as_table(serving).read(spark))
    forecast = aggregate_forecasts(monthly.filter("yhat IS NOT NULL"), width)
    actuals = monthly.filter("y IS NOT NULL").groupBy("ds").agg(F.sum("y").alias("y"))
    write_pages(measures.compare_to_forecast(actuals, forecast), folder)


def write_pages(comparison: DataFrame, folder: str) -> None:
    """Write the output of `build_page_datasets` as a single new version of the folder."""
    # There is only one row per month, so a single task can build each page without a shuffle.
    datasets = build_page_datasets(
        materialise(comparison, "company-months").coalesce(1)
    )
    _commit_version(comparison.sparkSession, folder, datasets, {})


def build_page_datasets(comparison: DataFrame) -> dict[str, DataFrame]:
    """Build the company-level chart and KPI datasets, keyed by ``<page>/<dataset>``."""
    # The next month is relative to the last actual month, so it is null if there are no actuals.
    next_month_cols = {
        name: when(isnotnull("last_actual_month"), col(name))
        for name in ("next_month", "next_month_forecast")
    }
    return {
        "summary/headline": measures.compute_kpis(comparison).withColumns(
            next_month_cols
        ),
        "summary/monthly_line": measures.coalesce_actual_and_forecast(comparison),
        FORECAST_PAGE: comparison.filter("yhat IS NOT NULL").drop("y"),
        "seasonal/year_grid": measures.year_grid(comparison),
        "seasonal/month_shares": measures.calendar_month_shares(comparison),
        "variance/months": measures.rank_variances(comparison),
    }


def read_dashboard(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all datasets from the latest committed refresh."""
    version = VersionedFolder(spark, folder).current()
    if version is None:
        raise FileNotFoundError(f"There is no finished dashboard at {folder}")
    return {
        name: spark.read.schema(schema).parquet(
            literal_path(f"{folder}/{subfolder}/{name}")
        )
        for name, (subfolder, schema) in version.notes["datasets"].items()
    }


def _read_company_forecast(spark: SparkSession, forecast_runs: TableLike) -> DataFrame:
    return aggregate_forecasts(
        get_latest_run(as_table(forecast_runs).read(spark), ["store_id"])
    )


def _commit_version(
    spark: SparkSession, folder: str, datasets: dict[str, DataFrame], existing: dict
) -> None:
    """Write datasets in parallel and commit them, merged over ``existing``, as a new version."""
    versions = VersionedFolder(spark, folder)
    staging_path = versions.draft()

    @inheritable_thread_target(spark)
    def write_dataset(name: str) -> tuple[str, str]:
        datasets[name].write.parquet(f"{staging_path}/{name}")
        return get_subfolder_name(staging_path), datasets[name].schema.toDDL()

    with ThreadPoolExecutor() as pool:
        written = dict(zip(datasets, pool.map(write_dataset, datasets)))
    versions.commit(staging_path, datasets=existing | written)
    log.info("Refreshed %s in %s", ", ".join(datasets), folder)
