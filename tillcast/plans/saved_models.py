"""Plans that validate and summarise saved models and publish their forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.publishing import publish_forecast
from tillcast.models import evaluation
from tillcast.models.scoring import predict, summarise_models
from tillcast.models.store import check_models
from tillcast.plans import BY_STORE, inputs
from tillcast.sources import warehouse


def publish_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the serving table of each store's actuals and saved model forecast."""
    models_table, orders_table = (
        warehouse.table(data_dir, name) for name in ("saved_models", "order_lines")
    )
    serving_table = inputs.create_scratch_table(spark, "serving")
    publish_forecast(spark, models_table, orders_table, serving_table, BY_STORE)
    return serving_table.read(spark)


def saved_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store's model is usable, unfitted, damaged or missing."""
    models = inputs.saved_models(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return check_models(models, stores, BY_STORE)


def saved_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's seasonality settings, final trend slope and yearly seasonal range."""
    return summarise_models(inputs.saved_models(spark, data_dir), BY_STORE)


def saved_model_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the year after its training period, using current actuals."""
    series = inputs.get_store_series(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    return evaluation.rescore(series, models, BY_STORE)


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation chart data: prediction intervals and actuals labelled train or test."""
    series = inputs.get_store_series(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    return evaluation.compare_saved_forecasts(series, models, BY_STORE)


def forecast_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store forecasts with trend, yearly and calendar components and an 80% interval."""
    forecast = predict(inputs.saved_models(spark, data_dir), BY_STORE, width=0.8)
    components = ("ds", "is_future", "trend", "yearly", "extra", "yhat")
    interval_bounds = ("yhat_lower AS lower_80", "yhat_upper AS upper_80")
    return forecast.selectExpr(*BY_STORE, *components, *interval_bounds)
