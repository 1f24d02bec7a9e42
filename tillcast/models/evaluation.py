"""Evaluate models on held-out months."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from tillcast.functions.aggregates import error_metrics, collect_in_month_order
from tillcast.functions.months import months_from
from tillcast.models.design import training_split
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import FORECAST_COLUMNS, predict
from tillcast.models.spec import DEFAULT_SPEC, ModelSpec
from tillcast.operators.diagnostics import MIN_SEASONAL_MONTHS
from tillcast.operators.features import TEST_MONTHS, WARMUP_MONTHS
from tillcast.operators.keyed import (
    Keys,
    null_safe_join,
    full_outer_join_by_month,
    series_window,
)
from tillcast.operators.series import cast_amounts_to_double, with_extent

# Cutoffs for `backtest_rolling_origins`, in months before the last month of a series.
CUTOFF_MONTHS = (12, 18, 24)
# Candidate prior scales for `tune_changepoint_prior`, from least to most flexible trend.
PRIOR_SCALES = (Decimal("0.005"), Decimal("0.05"), Decimal("0.5"))


def holdout_forecast(
    forecast: DataFrame, split_df: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Filter a forecast to the test period."""
    return null_safe_join(
        forecast, split_df.filter("split = 'test'"), [*keys, "ds"], "left_semi"
    )


def holdout_predictions(
    split_df: DataFrame, forecast: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Return every test month with its actual ``y`` and, where available, its forecast columns."""
    actuals = cast_amounts_to_double(
        split_df.filter("split = 'test'").select(*keys, "ds", "y"), ["y"]
    )
    return full_outer_join_by_month(actuals, forecast, keys).filter("y IS NOT NULL")


def holdout_report(
    predictions: DataFrame, models: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Return one row per series, fitted or not, with its `holdout_predictions` and their errors."""
    rows = predictions.unionByName(
        models.select(*keys, "status", "n_train"), allowMissingColumns=True
    )
    return rows.groupBy(*keys).agg(
        F.max("status").alias("status"),
        F.max("n_train").alias("n_train"),
        count("y").cast("int").alias("n_test"),
        when(count("yhat") > 0, collect_in_month_order(col("yhat"))).alias("test_yhat"),
        *error_metrics(),
    )


def fitted_months(
    split_df: DataFrame, forecast: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Join actuals and forecasts for training and test months, with test errors on every row."""
    joined = full_outer_join_by_month(
        cast_amounts_to_double(split_df, ["y"]), forecast, keys
    )
    matched = joined.filter("y IS NOT NULL AND yhat IS NOT NULL")
    with_test_actuals = matched.withColumn(
        "_test_y", expr("if(split = 'test', y, NULL)")
    )
    metrics = error_metrics("_test_y", over=series_window(keys))
    return with_test_actuals.select(
        *keys, "ds", "split", "y", *FORECAST_COLUMNS, *metrics
    )


def compare_saved_forecasts(
    series: DataFrame,
    models: DataFrame,
    keys: Keys = (),
    test_months: int = TEST_MONTHS,
) -> DataFrame:
    """Join saved models' forecasts for their training and test months to the current actuals."""
    forecast = predict(models, keys, test_months)
    joined = full_outer_join_by_month(forecast, series, keys).filter("yhat IS NOT NULL")
    label = expr(
        "CASE WHEN y IS NULL THEN NULL WHEN is_future THEN 'test' ELSE 'train' END"
    )
    y = col("y").cast("double")
    return joined.select(
        *keys, "ds", "yhat", "yhat_lower", "yhat_upper", y, label.alias("split")
    )


def rescore(
    series: DataFrame,
    models: DataFrame,
    keys: Keys = (),
    test_months: int = TEST_MONTHS,
) -> DataFrame:
    """Compute error metrics for saved models on the post-training months that now have actuals."""
    forecast = predict(models, keys, test_months, with_history=False)
    joined = full_outer_join_by_month(forecast, series, keys).filter("yhat IS NOT NULL")
    return joined.groupBy(*keys).agg(
        count("y").cast("int").alias("n_test"), *error_metrics()
    )


def backtest_rolling_origins(
    series: DataFrame,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    cutoff_months: Sequence[int] = CUTOFF_MONTHS,
    horizon: int = TEST_MONTHS,
) -> DataFrame:
    """Refit each series at several past cutoffs and predict the months that followed.

    The cutoff becomes part of the key, so all refits run in parallel in one job. A cutoff that
    leaves less than two years of training data is skipped.
    """
    cutoffs = array(*(add_months("last_month", -months) for months in cutoff_months))
    n_train = months_from("first_month", "cutoff") + 1 - WARMUP_MONTHS
    folds = (
        with_extent(series, keys)
        .withColumn("cutoff", explode(cutoffs))
        .filter(
            (n_train >= MIN_SEASONAL_MONTHS) & (months_from("cutoff", "ds") <= horizon)
        )
    )
    fold_keys = [*keys, "cutoff"]
    label = (
        when(expr("ds > cutoff"), "test")
        .when(months_from("first_month", "ds") >= WARMUP_MONTHS, "train")
        .otherwise("warmup")
    )
    split_df = folds.withColumn("split", label)
    models = fit_models(split_df, fold_keys, spec)
    forecast = predict(
        models, fold_keys, horizon, with_history=False, keep=["n_train"], spec=spec
    )
    months_ahead = months_from("cutoff", "ds").alias("horizon")
    predictions = holdout_predictions(split_df, forecast, fold_keys)
    return predictions.select(*fold_keys, "ds", "n_train", months_ahead, "y", "yhat")


def tune_changepoint_prior(
    series: DataFrame,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    prior_scales: Sequence[Decimal] = PRIOR_SCALES,
) -> DataFrame:
    """Grid-search prior scales on a validation year, and mark each series' best as ``chosen``.

    Validation uses the year before the test year, which is dropped first to avoid leakage. Series
    with less than two years left for training are skipped. Ties go to the smaller prior scale,
    which gives the less flexible trend.
    """
    min_months = WARMUP_MONTHS + MIN_SEASONAL_MONTHS + 2 * TEST_MONTHS
    tuning_series = with_extent(series, keys).filter(
        (col("n_months") >= min_months)
        & (months_from("ds", "last_month") >= TEST_MONTHS)
    )
    trial_keys = [*keys, "prior_scale"]
    split_df = training_split(tuning_series, keys).withColumn(
        "prior_scale", explode(lit(list(prior_scales)))
    )
    models = fit_models(
        split_df, trial_keys, spec, changepoint_prior_scale=col("prior_scale")
    )
    forecast = predict(
        models,
        trial_keys,
        TEST_MONTHS,
        with_history=False,
        keep=["train_rmse"],
        spec=spec,
    )
    scores = (
        holdout_predictions(split_df, forecast, trial_keys)
        .groupBy(*trial_keys)
        .agg(
            F.max("train_rmse").alias("train_rmse"),
            collect_in_month_order(col("yhat")).alias("validation_yhat"),
            expr("avg(abs(y - yhat)) AS validation_mae"),
        )
    )
    rank = row_number().over(
        series_window(keys).orderBy("validation_mae", "prior_scale")
    )
    return scores.withColumn("chosen", rank == 1)
