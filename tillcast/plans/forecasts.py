"""Forecasting plans: end-to-end model pipelines, plus baseline and complementary methods."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import forecasting
from tillcast.jobs.publishing import (
    forecast_from_exports,
    publish_forecast,
    run_or_resume,
)
from tillcast.jobs.training import evaluate_pooled_regression, train_models
from tillcast.models import baselines, clustering, pooled
from tillcast.models.design import training_split
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict
from tillcast.models.spec import DEFAULT_SPEC
from tillcast.operators.dimensions import with_region
from tillcast.operators.keyed import full_outer_join_by_month
from tillcast.operators.series import (
    cast_amounts_to_double,
    daily_totals,
    fill_gaps,
    repeat_last_year,
    roll_up,
)
from tillcast.plans import BY_STORE, inputs
from tillcast.sources import warehouse
from tillcast.sources.scratch import create_scratch_folder

# The default model with days in month, order count and mean discount as extra regressors.
PLANNING_SPEC = DEFAULT_SPEC.with_regressors(days="day(last_day(ds))").with_measures(
    n_orders="count(DISTINCT order_id)", mean_discount="avg(discount)"
)


def company_forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV exports and return the company-level serving table."""
    orders, models, serving = (
        inputs.create_scratch_table(spark, name)
        for name in ("orders", "models", "serving")
    )
    export_dir = inputs.restore_export_folder(spark, data_dir)
    forecast_from_exports(spark, export_dir, orders, models, serving, allow_empty=True)
    return serving.read(spark)


def resumable_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store pipeline through training, then resume it and return the serving table."""
    orders = warehouse.table(data_dir, "order_lines")
    run_dir = create_scratch_folder(spark, "run")
    serving = inputs.create_scratch_table(spark, "serving")
    run_or_resume(spark, orders, run_dir, serving, BY_STORE, until="models")
    run_or_resume(spark, orders, run_dir, serving, BY_STORE)
    return serving.read(spark)


def planned_forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish store forecasts, assuming last year's order counts and discounts repeat."""
    orders = warehouse.table(data_dir, "order_lines")
    models, serving = (
        inputs.create_scratch_table(spark, name) for name in ("models", "serving")
    )
    run = train_models(spark, orders, models, BY_STORE, PLANNING_SPEC)
    plan = repeat_last_year(run.split, BY_STORE).select(
        *BY_STORE, "ds", *PLANNING_SPEC.measures
    )
    publish_forecast(
        spark, models, orders, serving, BY_STORE, plan=plan, in_detail=True
    )
    # An empty model store has no model spec, so the serving table would lack the measure columns.
    published_df = serving.read(spark).unionByName(
        plan.limit(0), allowMissingColumns=True
    )
    forecast_columns = ("trend", "yearly", "effects", "yhat")
    return published_df.select(
        *BY_STORE, "ds", "y", *PLANNING_SPEC.measures, *forecast_columns
    )


def daily_cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of daily sales per region, with separate yearly and weekly seasonality."""
    keys = ["sales_region"]
    by_store = daily_totals(inputs.order_lines(spark, data_dir), BY_STORE)
    totals = roll_up(with_region(by_store, inputs.stores(spark, data_dir)), keys)
    forecast = forecasting.forecast_days(
        totals, inputs.create_scratch_table(spark, "models"), keys
    ).rows
    forecast_columns = ("trend", "yearly", "weekly", "yhat", "yhat_lower", "yhat_upper")
    return forecast.select(*keys, "ds", "y", *forecast_columns)


def store_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year per store and product.

    Frequently sold products use a fitted model; those with intermittent demand use a sales rate.
    """
    orders = warehouse.table(data_dir, "order_lines")
    target = inputs.create_scratch_table(spark, "items")
    return forecasting.forecast_products(spark, orders, target).rows


def region_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two years per region and product category, fitting on the full history."""
    keys = ("sales_region", "category")
    by_store = inputs.get_store_category_totals(spark, data_dir)
    series = fill_gaps(
        roll_up(with_region(by_store, inputs.stores(spark, data_dir)), keys), keys
    )
    models = fit_models(
        training_split(series, keys, test_months=0, warmup_months=0), keys
    )
    joined_df = full_outer_join_by_month(
        cast_amounts_to_double(series), predict(models, keys), keys
    )
    return joined_df.filter("yhat IS NOT NULL").drop("is_future")


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year, reconciled across the store, region and company hierarchy."""
    totals = inputs.get_store_totals(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return forecasting.forecast_hierarchy(totals, stores).rows


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive baselines on each store's last year and return their error metrics."""
    return baselines.backtest_naive_baselines(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's next year with additive Holt-Winters exponential smoothing."""
    return baselines.forecast_holt_winters(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )


def short_series_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year for stores with too little history to fit a model.

    Combines each store's sales level with company-wide seasonality.
    """
    return baselines.forecast_with_pooled_seasonality(
        inputs.get_store_totals(spark, data_dir), BY_STORE
    )


def champion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's next year with the better of its saved model and seasonal naive."""
    series = inputs.get_store_series(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    return baselines.select_champion_forecasts(series, models, BY_STORE)


def pooled_feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each store's test months one step ahead with a linear model pooled across stores."""
    orders = warehouse.table(data_dir, "order_lines")
    return evaluate_pooled_regression(spark, orders, BY_STORE).predictions


def pooled_multistep_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled multi-step predictions for the last year of each store with enough history."""
    return pooled.year_ahead_predictions(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by seasonal sales profile."""
    profiles = clustering.seasonal_profiles(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )
    return clustering.cluster_profiles(profiles)
