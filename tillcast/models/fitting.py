"""Fit one trend and seasonality model per series.

Spark aggregates each series to a single row and repartitions these rows evenly. Only a few
kilobytes per series are sent to Python, where series of similar length are stacked and solved
together.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    isnull,
    lit,
    pandas_udf,
    struct,
    when,
)

from tillcast.functions.months import TIME_STEPS
from tillcast.models import solver
from tillcast.models.design import training_windows
from tillcast.models.spec import DEFAULT_SPEC, MIN_TRAINING_MONTHS, ModelSpec
from tillcast.models.store import MODEL_COLUMNS
from tillcast.operators.keyed import Keys, spread

_FIT_RESULT_COLUMNS = {
    "converged": "boolean",
    "k": "double",
    "m": "double",
    "sigma": "double",
    "delta": "array<double>",
    "beta": "array<double>",
    "objective": "double",
    "train_rmse": "double",
}
# Each series is padded to a multiple of this length, regardless of the others in its stack.
_PADDING_MONTHS = 24
# Months per stack: enough for efficient vectorisation, while keeping arrays at about 10 MB each.
_STACK_MONTHS = 32_768


def fit_models(
    split_df: DataFrame,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    changepoint_prior_scale: Column | None = None,
) -> DataFrame:
    """Fit on the months with ``split = 'train'`` and return the model table with fit metrics.

    Every series gets a row. Its ``status`` is ``ok``, or else ``too_short`` or ``failed`` with null
    parameters, so one bad series does not fail the job. ``objective`` is the minimised negative
    log posterior and ``train_rmse`` the error on the training months. ``changepoint_prior_scale``,
    an expression over the keys, overrides that setting per series.
    """
    if changepoint_prior_scale is None:
        changepoint_prior_scale = lit(spec.changepoint_prior_scale)

    @pandas_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _FIT_RESULT_COLUMNS.items())
    )
    def fit(windows: pd.DataFrame) -> pd.DataFrame:
        return _fit_batch(windows, spec)

    fit_input = struct(
        "n_train",
        "history",
        "y_scale",
        "changepoints",
        TIME_STEPS[spec.step]
        .between(lit(date(1970, 1, 1)), "train_start")
        .alias("first_step"),
        flatten("regressor_values").alias("regressor_values"),
        col("regressors.mean").alias("means"),
        col("regressors.std").alias("deviations"),
        changepoint_prior_scale.cast("double").alias("prior_scale"),
    )
    seasonalities = [
        struct(
            lit(name).alias("name"),
            lit(float(period)).alias("period"),
            lit(order).alias("fourier_order"),
            lit(float(spec.season_prior_scale)).alias("prior_scale"),
            lit("multiplicative").alias("mode"),
        )
        for name, period, order in spec.seasonalities
    ]
    status = (
        when(col("n_train") < MIN_TRAINING_MONTHS, "too_short")
        .when(isnull("objective"), "failed")
        .otherwise("ok")
    )
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it
    # for downstream filters.
    return (
        spread(training_windows(split_df, keys, spec), keys)
        .withColumn("_fit", fit.asNondeterministic()(fit_input))
        .select("*", "_fit.*")
        .withColumn("status", status)
        .withColumn("seasonalities", when(col("status") == "ok", array(seasonalities)))
        .select(*keys, *MODEL_COLUMNS, "objective", "train_rmse")
    )


def _fit_batch(windows: pd.DataFrame, spec: ModelSpec) -> pd.DataFrame:
    results = {}
    trainable = windows[windows["n_train"] >= MIN_TRAINING_MONTHS]
    padded_lengths = -(-trainable["n_train"] // _PADDING_MONTHS) * _PADDING_MONTHS
    for length, bucket in trainable.groupby(padded_lengths):
        stack_size = max(_STACK_MONTHS // length, 1)
        for start in range(0, len(bucket), stack_size):
            results.update(
                _fit_stack(bucket.iloc[start : start + stack_size], length, spec)
            )
    null_result = (None,) * len(_FIT_RESULT_COLUMNS)
    rows = [results.get(label, null_result) for label in windows.index]
    return pd.DataFrame(rows, columns=list(_FIT_RESULT_COLUMNS), dtype=object)


def _fit_stack(
    stack: pd.DataFrame, length: int, spec: ModelSpec
) -> Iterator[tuple[int, tuple]]:
    """Yield the index label and `_FIT_RESULT_COLUMNS` values of each series with a finite fit."""
    try:
        with np.errstate(all="ignore"):
            solution, converged = solver.minimise(_build_problem(stack, length, spec))
    except np.linalg.LinAlgError:
        if len(stack) > 1:
            for i in range(len(stack)):
                yield from _fit_stack(stack.iloc[[i]], length, spec)
        return
    for i, window in enumerate(stack.itertuples()):
        if np.isfinite(solution.objective[i]):
            (k, m), delta, beta = np.split(
                solution.theta[i], [2, 2 + spec.max_changepoints]
            )
            sigma = np.sqrt(solution.variance[i])
            rmse = window.y_scale * np.sqrt(
                (solution.residual[i] ** 2).sum() / window.n_train
            )
            parameters = (k, m, sigma, delta[: len(window.changepoints)], beta)
            yield window.Index, (
                bool(converged[i]),
                *parameters,
                solution.objective[i],
                rmse,
            )


def _build_problem(stack: pd.DataFrame, length: int, spec: ModelSpec) -> solver.Problem:
    """Build design matrices for `tillcast.functions.model_form`, shaped (series, month, column)."""
    n = stack["n_train"].to_numpy("int64")
    steps = stack["first_step"].to_numpy("int64")[:, None] + np.arange(length)
    dates = steps.astype(f"datetime64[{TIME_STEPS[spec.step].unit}]")
    days = dates.astype("datetime64[D]").astype(float)[..., None]
    elapsed = days - days[:, :1]
    t = elapsed / elapsed[np.arange(len(n)), n - 1][:, None]
    changepoints = _pad_lists(stack["changepoints"], spec.max_changepoints, np.inf)
    trend = np.concatenate(
        [t, np.ones_like(t), np.maximum(t - changepoints[:, None], 0)], axis=2
    )
    trend[np.arange(length) >= n[:, None]] = 0

    seasonal_angles = [
        2 * np.pi * days / period * np.arange(1, order + 1)
        for _, period, order in spec.seasonalities
    ]
    angles = np.concatenate(seasonal_angles, axis=2)
    fourier_terms = np.stack([np.sin(angles), np.cos(angles)], axis=3).reshape(
        len(n), length, -1
    )
    regressors = np.zeros((len(n), length, len(spec.regressors)))
    for series_regressors, n_train, flat_values in zip(
        regressors, n, stack["regressor_values"]
    ):
        series_regressors[:n_train] = flat_values.reshape(-1, n_train).T
    means, stds = (
        np.stack(stack[name].values)[:, None] for name in ("means", "deviations")
    )
    effects = np.concatenate([fourier_terms, (regressors - means) / stds], axis=2)

    block_sizes = [
        2,
        spec.max_changepoints,
        fourier_terms.shape[2],
        len(spec.regressors),
    ]
    scales = [
        spec.trend_prior_scale,
        np.inf,
        spec.season_prior_scale,
        spec.regressor_prior_scale,
    ]
    ridge = np.tile(np.repeat(scales, block_sizes) ** -2.0, (len(n), 1))
    lasso = (
        np.repeat([0, 1, 0, 0], block_sizes) / stack["prior_scale"].to_numpy()[:, None]
    )
    y = _pad_lists(stack["history"], length, 0.0) / stack["y_scale"].to_numpy()[:, None]
    return solver.Problem(trend, effects, y, n, ridge, lasso)


def _pad_lists(lists: pd.Series, length: int, fill_value: float) -> np.ndarray:
    padded = np.full((len(lists), length), fill_value)
    for row, values in zip(padded, lists):
        row[: len(values)] = values
    return padded
