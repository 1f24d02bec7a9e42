"""Daily, product-level and hierarchical forecasting jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillcast.jobs.features import load_monthly_totals
from tillcast.jobs.reporting import FitReport, report_fits
from tillcast.jobs.training import train_on_series
from tillcast.models import hierarchy, intermittent
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict
from tillcast.models.spec import DEFAULT_SPEC, ModelSpec
from tillcast.models.store import saved_spec
from tillcast.operators.keyed import Keys, full_outer_join_by_month, series_window
from tillcast.operators.series import cast_amounts_to_double, fill_gaps
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import TableLike, as_table

DAILY_SPEC = ModelSpec(regressors={}, step="day").with_cycle("weekly", 7, 3)
# Yearly seasonality cannot be separated from the trend with less than two years of history.
MIN_DAYS = 730


class Forecast(NamedTuple):
    """The forecast ``rows`` and a report on the underlying model ``fits``."""

    rows: DataFrame
    fits: FitReport


def forecast_days(
    totals: DataFrame,
    model_store: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DAILY_SPEC,
    days_ahead: int = 365,
) -> Forecast:
    """Fit and save a model per series of daily totals, then predict from the reloaded models.

    The output includes the actual ``y`` for past days and each seasonality's separate effect.
    Series shorter than `MIN_DAYS` are excluded.
    """
    daily = fill_gaps(materialise(totals, "daily-totals"), keys, step="day")
    with_counts = daily.withColumn("_days", count("*").over(series_window(keys)))
    series = with_counts.filter(col("_days") >= MIN_DAYS).drop("_days")
    run = train_on_series(series, model_store, keys, spec)
    forecast = predict(run.models, keys, days_ahead, spec=saved_spec(run.models, spec))
    joined = full_outer_join_by_month(
        cast_amounts_to_double(series, ["y"]), forecast, keys
    )
    return Forecast(joined.filter("yhat IS NOT NULL"), run.fits)


def forecast_products(
    spark: SparkSession,
    orders: TableLike,
    target: TableLike,
    keys: Keys = ("store_id",),
    product_col: str = "product_id",
    spec: ModelSpec = DEFAULT_SPEC,
    months_ahead: int = 12,
) -> Forecast:
    """Overwrite ``target`` with monthly forecasts per store and product, and read it back.

    Products with regular demand get a fitted model. Those with intermittent demand or a failed fit
    fall back to a smoothed demand rate.
    """
    series_keys = [*keys, product_col]
    rates = intermittent.estimate_demand_rates(
        load_monthly_totals(spark, orders, series_keys), series_keys, keys
    )
    training = intermittent.select_regular_series(rates, series_keys)
    models = materialise(fit_models(training, series_keys, spec), "product-models")
    fits = report_fits(models)
    forecast = predict(models, series_keys, months_ahead, spec=spec)
    as_table(target).replace(
        intermittent.combine_methods(rates, forecast, series_keys, months_ahead)
    )
    return Forecast(as_table(target).read(spark), fits)


def forecast_hierarchy(store_totals: DataFrame, stores: DataFrame) -> Forecast:
    """Forecast next year for stores, regions and the company, reconciled across the levels."""
    series = hierarchy.build_hierarchy_series(store_totals, stores)
    models = materialise(hierarchy.node_models(series), "node-models")
    fits = report_fits(models)
    return Forecast(hierarchy.reconcile(hierarchy.base_forecasts(series, models)), fits)
