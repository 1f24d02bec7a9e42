"""Plans for fitting the trend and seasonality model and evaluating it on holdout months."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.training import retrain_stale, train_models
from tillcast.models import design, evaluation
from tillcast.models.fitting import fit_models
from tillcast.models.spec import PUBLISHED_MONTHS
from tillcast.models.store import save_models
from tillcast.plans import BY_STORE, inputs
from tillcast.sources import warehouse
from tillcast.sources.scratch import materialise


def train_evaluate_company_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the company model; return its monthly fit, components, intervals and holdout errors."""
    orders = warehouse.table(data_dir, "order_lines")
    return train_models(
        spark, orders, inputs.create_scratch_table(spark, "models")
    ).months()


def train_evaluate_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per store and return its holdout predictions and error metrics."""
    orders = warehouse.table(data_dir, "order_lines")
    return train_models(
        spark, orders, inputs.create_scratch_table(spark, "models"), BY_STORE
    ).scores()


def trend_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's scaled training time and sales, with the trend's hinge features."""
    windows = design.training_windows(
        inputs.get_store_training_split(spark, data_dir), BY_STORE
    )
    return design.trend_columns(windows, BY_STORE)


def future_frame_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's future frame with regressors and Fourier terms rounded to 10 decimals."""
    windows = design.training_windows(
        inputs.get_store_training_split(spark, data_dir), BY_STORE
    )
    future_df = design.extend_months(windows, PUBLISHED_MONTHS)
    return design.effect_columns(future_df, BY_STORE, decimals=10)


def fit_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save models; return the parameters and objective for stores with enough history."""
    models = materialise(
        fit_models(inputs.get_store_training_split(spark, data_dir), BY_STORE), "fitted"
    )
    save_models(models, inputs.create_scratch_table(spark, "models"), BY_STORE)
    training_columns = ("train_start", "train_end", "y_scale", "changepoints")
    estimate_columns = ("k", "m", "sigma", "delta", "beta", "objective")
    return models.filter("status = 'ok'").select(
        *BY_STORE, *training_columns, *estimate_columns
    )


def retrain_stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain missing, corrupt and stale models and return the outcome for each store."""
    orders, saved_models = (
        warehouse.table(data_dir, name) for name in ("order_lines", "saved_models")
    )
    return retrain_stale(
        spark,
        orders,
        saved_models,
        inputs.create_scratch_table(spark, "models"),
        BY_STORE,
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's predictions for the year after each of three historical cutoffs."""
    return evaluation.backtest_rolling_origins(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )


def tune_trend_flexibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three changepoint prior scales per store on a validation year and mark the best."""
    trials = evaluation.tune_changepoint_prior(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )
    return trials.withColumn("prior_scale", trials["prior_scale"].cast("decimal(4,3)"))
