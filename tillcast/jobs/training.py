"""Fit, save and score models, for all series or only for those whose model is stale."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, when

from tillcast.functions.months import months_from
from tillcast.jobs.features import load_series, load_monthly_totals
from tillcast.jobs.reporting import (
    ErrorMetricsReport,
    FitReport,
    TrainTestSplitReport,
    report_errors,
    report_fits,
    report_split,
)
from tillcast.models import pooled
from tillcast.models.design import training_split
from tillcast.models.evaluation import (
    fitted_months,
    holdout_predictions,
    holdout_report,
)
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict, seasonality_settings
from tillcast.models.spec import DEFAULT_SPEC, Seasonality, ModelSpec
from tillcast.models.store import (
    load_models,
    save_models,
    saved_spec,
    filter_usable_models,
)
from tillcast.operators.features import TEST_MONTHS, WARMUP_MONTHS, split_audit
from tillcast.operators.keyed import Keys, spread, series_window
from tillcast.operators.series import fill_gaps
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import TableLike

log = logging.getLogger(__name__)

# A model is stale once this many new months of training data are available.
STALE_MONTHS = 3


class SavedModels(NamedTuple):
    """Models reloaded from the model store, with their fit report and seasonalities."""

    models: DataFrame
    fits: FitReport
    seasonalities: list[Seasonality]


class PooledRun(NamedTuple):
    """Holdout predictions and error metrics for a model pooled across all series."""

    predictions: DataFrame
    errors: ErrorMetricsReport


@dataclass(frozen=True)
class TrainingRun:
    """The result of `train_models`.

    ``split`` holds the train/test split, and ``tested`` the materialised holdout predictions.
    """

    models: DataFrame
    fits: FitReport
    seasonalities: list[Seasonality]
    periods: TrainTestSplitReport
    errors: ErrorMetricsReport
    split: DataFrame
    tested: DataFrame
    keys: Keys
    spec: ModelSpec
    test_months: int

    def scores(self) -> DataFrame:
        """Return one row per series with its holdout predictions and error metrics."""
        return holdout_report(self.tested, self.models, self.keys)

    def months(self) -> DataFrame:
        """Return the actual, forecast, bounds and components for each training and test month."""
        predict_kwargs = {"spec": self.spec, "inputs": self.split}
        forecast = predict(self.models, self.keys, self.test_months, **predict_kwargs)
        return fitted_months(self.split, forecast, self.keys)


def train_models(
    spark: SparkSession,
    orders: TableLike,
    model_store: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    test_months: int = TEST_MONTHS,
    warmup_months: int = WARMUP_MONTHS,
) -> TrainingRun:
    """Train one model per series, overwrite the model store, and evaluate on the holdout months.

    Evaluation uses the reloaded models, so the metrics describe what will be published. The
    models are not refitted on the test months; pass ``test_months=0`` to train on all data.
    """
    totals = materialise(
        load_monthly_totals(spark, orders, keys, spec), "monthly-totals"
    )
    split_report = report_split(split_audit(totals, keys, test_months, warmup_months))
    series = fill_gaps(totals, keys, ("y", *spec.measures))
    split = training_split(series, keys, test_months, warmup_months)
    saved = train_on_series(split, model_store, keys, spec)
    forecast = predict(saved.models, keys, test_months, False, spec=spec, inputs=split)
    holdout = holdout_predictions(split, forecast.select(*keys, "ds", "yhat"), keys)
    holdout = materialise(holdout, "test-months")
    errors = report_errors(holdout)
    return TrainingRun(
        *saved, split_report, errors, split, holdout, keys, spec, test_months
    )


def train_on_series(
    series: DataFrame,
    model_store: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
) -> SavedModels:
    """Fit models to gap-free series and overwrite the model store.

    The ``split`` column selects the training rows if present; otherwise all rows are used.
    """
    split = (
        series
        if "split" in series.columns
        else series.withColumn("split", lit("train"))
    )
    save_models(fit_models(split, keys, spec), model_store, keys, spec)
    models = load_models(series.sparkSession, model_store, keys)
    settings = seasonality_settings(models).select(*Seasonality._fields).distinct()
    seasonalities = sorted(Seasonality(*row) for row in settings.collect())
    log.info("The saved models have the seasonalities %s", seasonalities)
    return SavedModels(models, report_fits(models), seasonalities)


def evaluate_pooled_regression(
    spark: SparkSession, orders: TableLike, keys: Keys
) -> PooledRun:
    """Fit one linear model across all series and evaluate its one-step-ahead predictions."""
    predictions = pooled.one_step_predictions(load_series(spark, orders, keys), keys)
    return PooledRun(predictions, report_errors(predictions))


def retrain_stale(
    spark: SparkSession,
    orders: TableLike,
    model_store: TableLike,
    target: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    stale_months: int = STALE_MONTHS,
) -> DataFrame:
    """Refit missing, unusable or stale models, upsert them, and save the result to ``target``.

    ``target`` may be the model store itself. Returns each model's ``action``: ``inserted``,
    ``replaced`` or ``kept``. A series that fails to fit keeps its existing row, if any.
    """
    saved = load_models(spark, model_store, keys)
    if saved_spec(saved).definition != spec.definition:
        raise ValueError(
            "The saved models have other cycles or regressors; train all of them anew"
        )
    split = training_split(load_series(spark, orders, keys, spec), keys)
    stale = _filter_stale_series(
        split, filter_usable_models(saved, spec), keys, stale_months
    )
    refitted = materialise(fit_models(stale, keys, spec), "refitted-models")
    report_fits(refitted)
    merged = materialise(
        _merge_models(saved, refitted.filter("status = 'ok'"), keys), "merged-models"
    )
    save_models(merged, target, keys, spec)
    output_cols = (
        "action",
        "status",
        "n_train",
        "train_start",
        "train_end",
        "train_rmse",
    )
    return merged.select(*keys, *output_cols)


def _filter_stale_series(
    split: DataFrame, usable_models: DataFrame, keys: Keys, stale_months: int
) -> DataFrame:
    train_ends = spread(usable_models.select(*keys, "train_end"), keys)
    training = split.filter("split = 'train'").unionByName(
        train_ends, allowMissingColumns=True
    )
    window = series_window(keys)
    lag_months = months_from(F.max("train_end").over(window), F.max("ds").over(window))
    is_stale = isnotnull("ds") & (lag_months.isNull() | (lag_months >= stale_months))
    return (
        training.withColumn("_stale", is_stale).filter("_stale").select(*split.columns)
    )


def _merge_models(saved: DataFrame, refitted: DataFrame, keys: Keys) -> DataFrame:
    combined = refitted.unionByName(spread(saved, keys), allowMissingColumns=True)
    is_new = isnotnull("train_rmse")
    is_unique = count("*").over(series_window(keys)) == 1
    action = (
        when(is_new & is_unique, "inserted")
        .when(is_new, "replaced")
        .when(is_unique, "kept")
    )
    return combined.withColumn("action", action).filter("action IS NOT NULL")
