"""Individual modelling steps, from training data to an evaluated forecast."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions import model_form
from tillcast.functions.aggregates import error_metrics
from tillcast.jobs.training import train_models
from tillcast.models import design, evaluation, scoring, store
from tillcast.models.fitting import fit_models
from tillcast.models.spec import PUBLISHED_MONTHS
from tillcast.operators.series import monthly_series
from tillcast.plans import BY_SEGMENT, BY_STORE, inputs
from tillcast.sources import warehouse


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months to predict for each saved model, with their calendar regressors."""
    return _effects(spark, data_dir, "is_future", "year", "month", "quarter")


def standardized_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's monthly regressors, standardised with its training statistics."""
    return _effects(spark, data_dir, "year_z", "month_z", "quarter_z")


def fourier_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly Fourier terms for each saved model and month, one per coefficient."""
    angle_df = _build_future_frame(spark, data_dir).selectExpr(
        "*", f"{model_form.season_angle()} AS angle"
    )
    return angle_df.selectExpr(
        *BY_STORE, "ds", f"{model_form.model_fourier_terms('angle')} AS fourier"
    )


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model for each customer segment."""
    series = monthly_series(inputs.order_lines(spark, data_dir), BY_SEGMENT)
    return fit_models(design.training_split(series, BY_SEGMENT), BY_SEGMENT)


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per customer segment and return its holdout predictions and error metrics."""
    orders = warehouse.table(data_dir, "order_lines")
    return train_models(
        spark, orders, inputs.create_scratch_table(spark, "models"), BY_SEGMENT
    ).scores()


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved models and validate their schema."""
    return inputs.saved_models(spark, data_dir)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save only the usable models to a new model store and read them back."""
    target = inputs.create_scratch_table(spark, "models")
    store.save_models(
        store.filter_usable_models(model_load(spark, data_dir)), target, BY_STORE
    )
    return store.load_models(spark, target, BY_STORE)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seasonalities configured for each saved model."""
    return scoring.seasonality_settings(model_load(spark, data_dir), BY_STORE)


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's point forecast for its training period and the next two years."""
    return _select_forecast_columns(spark, data_dir, "yhat")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95% prediction intervals of each saved model's forecast."""
    return _select_forecast_columns(spark, data_dir, "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's forecast trend and its two multiplicative components."""
    return _select_forecast_columns(spark, data_dir, "trend", "yearly", "extra")


def holdout_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each saved model's forecast to its store's holdout months."""
    split_df = inputs.get_store_training_split(spark, data_dir)
    return evaluation.holdout_forecast(
        forecast_predict(spark, data_dir), split_df, BY_STORE
    )


def evaluation_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each store's holdout months to its saved model's predictions."""
    split_df = inputs.get_store_training_split(spark, data_dir)
    return evaluation.holdout_predictions(
        split_df, forecast_predict(spark, data_dir), BY_STORE
    )


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error of each store's saved model on its holdout months."""
    return _select_error_metric(spark, data_dir, "mae")


def forecast_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean squared error of each store's saved model on its holdout months."""
    return _select_error_metric(spark, data_dir, "mse")


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root mean squared error of each store's saved model on its holdout months."""
    return _select_error_metric(spark, data_dir, "rmse")


def _build_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.extend_months(
        store.filter_usable_models(model_load(spark, data_dir)), PUBLISHED_MONTHS
    )


def _effects(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return design.effect_columns(_build_future_frame(spark, data_dir), BY_STORE).select(
        *BY_STORE, "ds", *names
    )


def _select_forecast_columns(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return scoring.predict(model_load(spark, data_dir), BY_STORE).select(
        *BY_STORE, "ds", *names
    )


def _select_error_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    metrics_df = (
        evaluation_left_join(spark, data_dir).groupBy(*BY_STORE).agg(*error_metrics())
    )
    return metrics_df.select(*BY_STORE, name)
