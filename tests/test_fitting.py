"""Tests for model fitting and scoring on synthetic time series."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests import by_hand
from tests.building import STORE_KEYS, make_df, month, make_series_df
from tillcast.models import solver
from tillcast.models.design import training_split
from tillcast.models.evaluation import (
    holdout_predictions,
    holdout_report,
    backtest_rolling_origins,
    tune_changepoint_prior,
)
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict
from tillcast.models.spec import ModelSpec
from tillcast.models.store import load_models, save_models, verdict


def make_seasonal_signal(n_months: int, seed: int = 0) -> np.ndarray:
    epoch_days = np.array([(month(i) - date(1970, 1, 1)).days for i in range(n_months)])
    signal = (1000 + 10 * np.arange(1, n_months + 1)) * (
        1 + 0.3 * np.sin(2 * np.pi * epoch_days / 365.25)
    )
    return (signal + np.random.default_rng(seed).normal(0, 10, n_months)).round(2)


EDGE_CASE_SERIES = {
    1: make_seasonal_signal(1),
    2: make_seasonal_signal(21),
    3: make_seasonal_signal(25),
    4: make_seasonal_signal(26),
    5: make_seasonal_signal(36),
    6: np.zeros(48),
    7: np.full(48, 19.99),
    8: -make_seasonal_signal(48),
    9: np.r_[np.zeros(20), 1e13, np.zeros(27)],
    10: make_seasonal_signal(96),
    11: make_seasonal_signal(600),
    None: make_seasonal_signal(96),
}


def fitted(spark, totals, **spec_kwargs):
    return fit_models(
        training_split(make_series_df(spark, totals), STORE_KEYS),
        STORE_KEYS,
        ModelSpec(**spec_kwargs),
    )


@pytest.fixture(scope="module")
def models(spark):
    models_df = fitted(spark, EDGE_CASE_SERIES)
    return spark.createDataFrame(models_df.toArrow())


@pytest.fixture(scope="module")
def by_store(models):
    return {row.store_id: row for row in models.collect()}


def test_every_series_has_model_row_and_short_series_have_null_parameters(
    models, by_store
):
    too_short = {
        store: row.n_train
        for store, row in by_store.items()
        if row.status == "too_short"
    }
    assert too_short == {1: 0, 2: 0, 3: 1}
    assert [
        name for name, value in by_store[3].asDict().items() if value is not None
    ] == [
        "store_id",
        "status",
        "n_train",
    ]
    validation_results = dict(models.select("store_id", verdict()).collect())
    assert {
        validation_results[store]
        for store in EDGE_CASE_SERIES.keys() - too_short.keys()
    } == {"usable"}
    assert by_store[4].changepoints == by_store[4].delta == []


def test_fitted_parameters_are_coordinatewise_optimal(by_store):
    for store, model in by_store.items():
        if model.status == "ok":
            objective = by_hand.make_objective(model, EDGE_CASE_SERIES[store][12:-12])
            params = by_hand.get_parameter_vector(model)
            assert model.converged
            assert objective(params[None])[0] == pytest.approx(
                model.objective, abs=1e-6
            )
            assert by_hand.max_coordinate_improvement(objective, params) < 1e-4


def test_recovers_seasonal_signal(spark, models):
    split_df = training_split(make_series_df(spark, EDGE_CASE_SERIES), STORE_KEYS)
    holdout_df = holdout_predictions(split_df, predict(models, STORE_KEYS), STORE_KEYS)
    report_df = holdout_report(holdout_df, models, STORE_KEYS)
    scores = {row.store_id: row for row in report_df.collect()}
    # Noise alone gives an MAE of 8; a seasonal naive baseline has an MAE of about 120.
    assert scores[10].mae < 20
    assert scores[6].test_yhat == [0.0] * 12
    assert scores[7].test_yhat == pytest.approx([19.99] * 12, rel=1e-2)
    assert scores[2][1:] == ("too_short", 0, 9, None, None, None, None)


def test_detects_slope_change_with_sparse_changepoints(spark):
    totals = 1000 + 5 * np.arange(96) + 40 * np.maximum(np.arange(96) - 45, 0)
    model_df = fitted(spark, {1: totals.tolist()})
    assert 0 < np.count_nonzero(model_df.first().delta) <= 4
    forecast_rows = (
        predict(model_df, STORE_KEYS, 12, with_history=False).orderBy("ds").collect()
    )
    assert by_hand.column_to_array(forecast_rows, "yhat") == pytest.approx(
        totals[-12:], rel=0.05
    )


def test_fit_depends_only_on_own_training_window(spark, configure, by_store):
    configure("spark.sql.shuffle.partitions", "1")
    modified_series = np.r_[
        np.zeros(12), EDGE_CASE_SERIES[10][12:-12], np.full(12, 1e6)
    ]
    other_series = {
        store: make_seasonal_signal(80 + store, store) for store in range(11, 17)
    }
    refitted = (
        fitted(spark, other_series | {10: modified_series})
        .filter("store_id = 10")
        .first()
    )
    assert refitted[1:] == by_store[10][1:] == by_store[None][1:]


def test_fit_failure_does_not_affect_other_series(spark):
    rows = [(store, month(i), 1.0 + i, "train") for store in (1, 2) for i in range(30)]
    rows[5] = (1, month(5), float("inf"), "train")
    split_df = make_df(spark, "store_id bigint, ds date, y double, split string", rows)
    statuses = (
        fit_models(split_df.coalesce(1), STORE_KEYS)
        .select("store_id", "status")
        .collect()
    )
    assert dict(statuses) == {1: "failed", 2: "ok"}


def test_rejects_series_with_gaps(spark):
    split_df = training_split(
        make_series_df(spark, {1: make_seasonal_signal(48)}), STORE_KEYS
    )
    with pytest.raises(PySparkException, match="consecutive"):
        fit_models(split_df.filter("month(ds) != 6"), STORE_KEYS).collect()


def test_forecasts_are_consistent(models, by_store):
    for (store,), rows in by_hand.group_rows_by_key(
        predict(models, STORE_KEYS).collect(), *STORE_KEYS
    ).items():
        model = by_store[store]
        assert [row.is_future for row in rows] == [False] * model.n_train + [True] * 24
        yhat, lower, upper, trend, yearly, extra = np.array([row[3:] for row in rows]).T
        assert yhat == pytest.approx(trend * (1 + yearly + extra))
        assert yhat - lower == pytest.approx(upper - yhat)
        noise_half_width = 1.959964 * model.sigma * model.y_scale
        assert (upper - yhat)[:-24] == pytest.approx(noise_half_width)
        assert all((upper - yhat)[-24:] >= noise_half_width * (1 - 1e-9))
        residuals = EDGE_CASE_SERIES[store][12:-12] - yhat[:-24]
        assert by_hand.rmse(residuals) == pytest.approx(
            model.train_rmse, abs=1e-9 * model.y_scale
        )


def test_zero_horizon_returns_empty_forecast(models):
    assert predict(models, STORE_KEYS, 0, with_history=False).isEmpty()


def test_model_spec_is_applied_and_validated(spark):
    model_df = fitted(
        spark, {1: make_seasonal_signal(96)}, fourier_order=3, max_changepoints=0
    )
    row = model_df.withColumn("verdict", verdict()).first()
    assert (len(row.beta), row.delta, row.verdict) == (9, [], "usable")
    with pytest.raises(ValueError, match="changepoint_prior_scale"):
        ModelSpec(changepoint_prior_scale=0)


def test_extra_regressors_and_cycles_reduce_holdout_error(spark):
    epoch_days = np.array([(month(i) - date(1970, 1, 1)).days for i in range(120)])
    is_sale_month = np.arange(120) % 7 == 0
    totals = make_seasonal_signal(120) * (
        1 + 0.3 * is_sale_month + 0.2 * np.cos(2 * np.pi * epoch_days / 1000)
    )
    split_df = training_split(make_series_df(spark, {1: totals}), STORE_KEYS)

    def compute_holdout_rmse(spec: ModelSpec) -> float:
        forecast_df = predict(
            fit_models(split_df, STORE_KEYS, spec), STORE_KEYS, 12, False, spec=spec
        ).orderBy("ds")
        return by_hand.rmse(
            totals[-12:] - by_hand.column_to_array(forecast_df.collect(), "yhat")
        )

    baseline_spec = ModelSpec(fourier_order=2, regressors={})
    extended_spec = baseline_spec.with_regressors(
        sale="(year(ds) * 12 + month(ds) - 2014 * 12) % 7 = 1"
    )
    assert (
        compute_holdout_rmse(extended_spec.with_cycle("trade", 1000, 1))
        < compute_holdout_rmse(baseline_spec) / 3
    )
    assert (
        fit_models(split_df, STORE_KEYS, extended_spec).select(verdict()).first()[0]
        == "bad_regressors"
    )


def test_save_load_round_trip_preserves_predictions(spark, models, tmp_path):
    assert save_models(models, tmp_path, STORE_KEYS) == len(EDGE_CASE_SERIES)
    reloaded_df = load_models(spark, tmp_path, STORE_KEYS)
    assert set(predict(reloaded_df, STORE_KEYS).collect()) == set(
        predict(models, STORE_KEYS).collect()
    )


def test_load_models_rejects_missing_path_and_schema_mismatch(spark, models, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_models(spark, tmp_path / "absent", STORE_KEYS)
    save_models(models, tmp_path / "by_store", STORE_KEYS)
    with pytest.raises(ValueError, match="store_id is not among the keys"):
        load_models(spark, tmp_path / "by_store")
    invalid_df = models.drop("beta").withColumn("k", models.k.cast("string"))
    invalid_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(ValueError, match="beta is missing; k is string"):
        load_models(spark, tmp_path / "damaged", STORE_KEYS)


def test_solver_objective_is_non_increasing():
    rng = np.random.default_rng(1)
    t = np.tile(np.linspace(0, 1, 40)[None, :, None], (8, 1, 1))
    problem = solver.Problem(
        trend=np.concatenate([t, t**0, np.maximum(t - [0.2, 0.4, 0.6], 0)], axis=2),
        effects=rng.normal(size=(8, 40, 4)),
        y=np.abs(t[..., 0] - 0.4) + rng.normal(0, 0.02, (8, 40)),
        n=np.full(8, 40),
        ridge=np.tile([0.04] * 2 + [0] * 3 + [0.01] * 4, (8, 1)),
        lasso=np.tile([0] * 2 + [2.0] * 3 + [0] * 4, (8, 1)),
    )
    objectives = np.array(
        [solver.minimise(problem, n_steps)[0].objective for n_steps in range(30)]
    )
    assert (np.diff(objectives, axis=0) <= 0).all() and (
        objectives[-1] < objectives[0] - 10
    ).all()
    assert (
        not solver.minimise(problem, 1)[1].any() and solver.minimise(problem)[1].all()
    )


def test_backtest_does_not_leak_data_after_cutoff(spark):
    signal = make_seasonal_signal(66)
    series_df = make_series_df(
        spark, {1: signal, 2: np.r_[signal[:-24], np.zeros(24)], 3: signal[:59]}
    )
    folds = by_hand.group_rows_by_key(
        backtest_rolling_origins(series_df, STORE_KEYS).collect(), "store_id", "cutoff"
    )
    assert {cutoff for store, cutoff in folds if store == 3} == {month(46), month(40)}
    original_yhat, modified_yhat = (
        by_hand.column_to_array(folds[store, month(41)], "yhat") for store in (1, 2)
    )
    assert list(original_yhat) == list(modified_yhat)


def test_tuning_does_not_leak_holdout_data(spark):
    signal = make_seasonal_signal(60)
    series_df = make_series_df(
        spark, {1: signal, None: np.r_[signal[:-12], np.zeros(12)], 3: signal[:59]}
    )
    rows = (
        tune_changepoint_prior(series_df, STORE_KEYS)
        .orderBy("store_id", "prior_scale")
        .collect()
    )
    assert [row.store_id for row in rows] == [None] * 3 + [1] * 3
    assert [row[1:] for row in rows[:3]] == [row[1:] for row in rows[3:]]
