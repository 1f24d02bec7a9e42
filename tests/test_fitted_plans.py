"""Tests for the output shape, optimality and holdout accuracy of the model-fitting plans."""

from decimal import Decimal

import numpy as np
import pytest

from tests import by_hand
from tests.building import STORE_KEYS, month
from tests.by_hand import (
    column_to_array,
    group_rows_by_key,
    histories,
    rmse,
    linear_fit_rmse,
)
from tests.comparing import run_sql
from tillcast.operators.serving import from_serving
from tillcast.plans import forecasts, loading_sql, saved_models_sql, training
from tillcast.plans.steps import model as model_steps
from tillcast.plans.steps import serving as serving_steps


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir) -> str:
    return data_dir if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def is_dense(folder) -> bool:
    """Return whether there are enough order lines for holdout accuracy to be meaningful."""
    return run_sql(folder, "SELECT row_id FROM order_lines").num_rows > 30_000


@pytest.fixture(scope="module")
def stores(folder):
    return histories(folder, *STORE_KEYS)


def check_forecast(rows) -> None:
    yhat, lower, upper = (
        column_to_array(rows, name) for name in ("yhat", "yhat_lower", "yhat_upper")
    )
    assert np.isfinite(
        [
            yhat,
            lower,
            upper,
            column_to_array(rows, "trend"),
            column_to_array(rows, "yearly"),
        ]
    ).all()
    assert (lower <= yhat).all() and (yhat <= upper).all()


def check_serving_table(serving_df, series: dict, keys=()) -> float:
    """Validate monthly actuals and forecasts; return training RMSE relative to a linear fit."""
    assert serving_df.where("(Type = 'Forecast') != (Actual_Sales IS NULL)").isEmpty()
    rows_by_key = group_rows_by_key(from_serving(serving_df).collect(), *keys)
    assert rows_by_key.keys() == series.keys()
    model_error = linear_error = 0.0
    for key, (start, y) in series.items():
        rows, is_fitted = rows_by_key[key], len(y) >= 26
        assert [row.ds for row in rows] == [
            month(i, start) for i in range(len(y) + 12 * is_fitted)
        ]
        assert column_to_array(rows[: len(y)], "y") == pytest.approx(y)
        assert all(row.yhat is None for row in (rows[:12] if is_fitted else rows))
        if is_fitted:
            check_forecast(rows[12:])
            model_error += rmse(y[12:-12] - column_to_array(rows[12:-24], "yhat"))
            linear_error += linear_fit_rmse(y[12:-12])
    return model_error / linear_error


def check_scores(scores, series: dict) -> float:
    """Validate error metrics; return MAE on long series relative to a seasonal naive baseline."""
    assert len(scores) == len(series)
    model_error = naive_error = 0.0
    for row in scores:
        y = series[row[0],][1]
        assert (row.n_train, row.n_test) == (
            max(len(y) - 24, 0),
            min(max(len(y) - 12, 0), 12),
        )
        if row.n_train < 2:
            assert (row.status, row.test_yhat, row.mae) == ("too_short", None, None)
            continue
        errors = y[-12:] - row.test_yhat
        expected = (np.abs(errors).mean(), (errors**2).mean(), rmse(errors))
        assert row.status == "ok" and (row.mae, row.mse, row.rmse) == pytest.approx(
            expected
        )
        if row.n_train >= 48:
            model_error += row.mae
            naive_error += np.abs(y[-12:] - y[-24:-12]).mean()
    return model_error / (naive_error or 1)


def test_company_model(spark, folder, is_dense):
    (_, y), rows = histories(folder)[()], training.train_evaluate_company_model(
        spark, folder
    )
    rows = rows.orderBy("ds").collect()
    assert [row.split for row in rows] == ["train"] * (len(y) - 24) + ["test"] * 12
    check_forecast(rows)
    errors = y[12:] - column_to_array(rows, "yhat")
    assert column_to_array(rows, "rmse") == pytest.approx(rmse(errors[-12:]))
    assert rmse(errors[:-12]) <= 0.85 * linear_fit_rmse(y[12:-12])
    assert (
        np.mean([row.yhat_lower <= row.y <= row.yhat_upper for row in rows[:-12]])
        >= 0.8
    )
    if is_dense:
        assert rows[0].mae < np.abs(y[-12:] - y[12:-12].mean()).mean()


def test_store_models(spark, folder, stores, is_dense):
    scores = training.train_evaluate_store_models(spark, folder).collect()
    relative_error = check_scores(scores, stores)
    assert relative_error <= 1.4 or not is_dense


def test_segment_models(spark, folder):
    segments = histories(folder, "segment")
    check_scores(model_steps.holdout_backtest(spark, folder).collect(), segments)
    serving_df = serving_steps.serving_table(spark, folder)
    assert check_serving_table(serving_df, segments, ["segment"]) <= 0.85
    for model in model_steps.forecast_fit(spark, folder).collect():
        objective = by_hand.make_objective(model, segments[model.segment,][1][12:-12])
        assert (
            by_hand.max_coordinate_improvement(
                objective, by_hand.get_parameter_vector(model)
            )
            < 1e-3
        )


def test_store_parameters_are_locally_optimal(spark, folder, stores):
    models = training.fit_store_models(spark, folder).collect()
    assert {row[:1] for row in models} == {
        key for key, (_, y) in stores.items() if len(y) >= 26
    }
    for model in models:
        start, y = stores[model.store_id,]
        assert (model.train_start, model.train_end) == (
            month(12, start),
            month(len(y) - 13, start),
        )
        assert model.y_scale == pytest.approx(np.abs(y[12:-12]).max() or 1)
        objective = by_hand.make_objective(model, y[12:-12])
        params = by_hand.get_parameter_vector(model)
        assert objective(params[None])[0] == pytest.approx(model.objective, abs=1e-6)
        assert by_hand.max_coordinate_improvement(objective, params) < 1e-3


def test_end_to_end_forecast_from_exports(spark, folder):
    orders_pdf = run_sql(folder, loading_sql.INGEST_ORDER_EXPORTS).to_pandas()
    totals = (
        orders_pdf.groupby(orders_pdf.order_date.dt.to_period("M"))
        .sales.sum()
        .astype(float)
    )
    totals = totals.to_timestamp().asfreq("MS", fill_value=0.0)
    serving_df = forecasts.company_forecast_end_to_end(spark, folder)
    assert (
        check_serving_table(serving_df, {(): (totals.index[0].date(), totals.values)})
        <= 0.95
    )


def test_resumable_store_forecast(spark, folder, stores):
    serving_df = forecasts.resumable_store_forecast(spark, folder)
    assert check_serving_table(serving_df, stores, STORE_KEYS) <= 0.85


def test_only_stale_models_are_retrained(spark, folder, stores):
    query = f"FROM saved_models JOIN ({saved_models_sql.SAVED_MODEL_CHECK}) USING (store_id)"
    saved_models = {row["store_id"]: row for row in run_sql(folder, query).to_pylist()}
    columns = ("status", "n_train", "train_start", "train_end")
    expected = {
        store: ("kept", *map(row.get, columns)) for store, row in saved_models.items()
    }
    for (store,), (start, y) in stores.items():
        existing = saved_models.get(store)
        is_fresh = (
            existing
            and existing["verdict"] == "usable"
            and existing["train_end"] > month(len(y) - 16, start)
        )
        if len(y) >= 26 and not is_fresh:
            train_window = (len(y) - 24, month(12, start), month(len(y) - 13, start))
            expected[store] = (
                "replaced" if existing else "inserted",
                "ok",
                *train_window,
            )

    rows = training.retrain_stale_models(spark, folder).collect()
    assert (
        len(rows) == len(expected) and {row[0]: row[1:-1] for row in rows} == expected
    )
    assert all((row.train_rmse is None) == (row.action == "kept") for row in rows)
    retrained = [row for row in rows if row.action != "kept"]
    linear_error = sum(
        linear_fit_rmse(stores[row.store_id,][1][12:-12]) for row in retrained
    )
    assert column_to_array(retrained, "train_rmse").sum() <= 0.85 * linear_error


def test_region_category_forecast(spark, folder):
    keys = ("sales_region", "category")
    series = {
        key: value
        for key, value in histories(folder, *keys).items()
        if len(value[1]) > 1
    }
    forecast = group_rows_by_key(
        forecasts.region_category_forecast(spark, folder).collect(), *keys
    )
    assert forecast.keys() == series.keys()
    for key, (start, y) in series.items():
        assert [row.ds for row in forecast[key]] == [
            month(i, start) for i in range(len(y) + 24)
        ]
        assert [row.y for row in forecast[key]] == pytest.approx([*y, *[None] * 24])
        check_forecast(forecast[key])
    errors = [
        rmse(y - column_to_array(forecast[key][:-24], "yhat"))
        for key, (_, y) in series.items()
    ]
    assert sum(errors) <= 0.85 * sum(linear_fit_rmse(y) for _, y in series.values())


def test_rolling_origin_backtest(spark, folder, stores, is_dense):
    folds = group_rows_by_key(
        training.rolling_origin_backtest(spark, folder).collect(), *STORE_KEYS, "cutoff"
    )
    model_error = naive_error = 0.0
    for (store,), (start, y) in stores.items():
        for n_observed in (
            len(y) - offset for offset in (12, 18, 24) if len(y) - offset >= 36
        ):
            rows, actual = (
                folds.pop((store, month(n_observed - 1, start))),
                y[n_observed : n_observed + 12],
            )
            assert [row[3:5] for row in rows] == [
                (n_observed - 12, horizon) for horizon in range(1, 13)
            ]
            assert column_to_array(rows, "y") == pytest.approx(actual)
            assert np.isfinite(column_to_array(rows, "yhat")).all()
            if n_observed - 12 >= 48:
                model_error += np.abs(actual - column_to_array(rows, "yhat")).sum()
                naive_error += np.abs(actual - y[n_observed - 12 : n_observed]).sum()
    assert not folds
    assert model_error <= 1.5 * naive_error or not is_dense


def test_tuning_selects_prior_with_lowest_validation_mae(spark, folder, stores):
    rows = (
        training.tune_trend_flexibility(spark, folder).orderBy("prior_scale").collect()
    )
    eligible_series = {store: y for (store,), (_, y) in stores.items() if len(y) >= 60}
    assert len(rows) == 3 * len(eligible_series)
    for store, y in eligible_series.items():
        trials = [row for row in rows if row.store_id == store]
        assert [row.prior_scale for row in trials] == [
            Decimal(5) / 10**n for n in (3, 2, 1)
        ]
        for row in trials:
            errors = y[-24:-12] - row.validation_yhat
            assert row.validation_mae == pytest.approx(np.abs(errors).mean())
            assert (
                row.train_rmse
                <= linear_fit_rmse(y[12:-24]) + np.abs(y[12:-24]).max() / 100
            )
        best_index = np.argmin(column_to_array(trials, "validation_mae"))
        assert [row.chosen for row in trials] == [i == best_index for i in range(3)]
    strong_prior_rmse, _, weak_prior_rmse = (
        column_to_array(rows, "train_rmse").reshape(3, -1).sum(axis=1)
    )
    assert weak_prior_rmse < strong_prior_rmse or len(eligible_series) == 1


def test_reconciliation_matches_least_squares_projection(
    spark, folder, stores, is_dense
):
    company_start, company_sales = histories(folder)[()]
    rows = forecasts.reconciled_forecasts(spark, folder).collect()
    by_month = group_rows_by_key(rows, "ds")
    assert list(by_month) == [
        (month(len(company_sales) + i, company_start),) for i in range(12)
    ]
    for nodes in by_month.values():
        leaves = [node for node in nodes if node.level == "store"]
        assert len(leaves) == len(stores)
        assert (
            len(nodes) == len(leaves) + len({leaf.sales_region for leaf in leaves}) + 1
        )
        depth = {"company": 0, "region": 1, "store": 2}
        membership = [
            [
                node[1:3][: depth[node.level]] == leaf[1:3][: depth[node.level]]
                for leaf in leaves
            ]
            for node in nodes
        ]
        summing_matrix = np.array(membership, dtype=float)
        expected = (
            summing_matrix
            @ np.linalg.lstsq(summing_matrix, column_to_array(nodes, "base_yhat"))[0]
        )
        assert column_to_array(nodes, "reconciled_yhat") == pytest.approx(
            expected, abs=1e-5
        )

    for row in rows:
        if row.level == "store":
            start, y = stores[row.store_id,]
            n_months = sum(
                month(i, company_start) >= start for i in range(len(company_sales))
            )
            assert n_months >= 36 or row.base_yhat == pytest.approx(y.sum() / n_months)
    if is_dense:
        next_year_total = sum(row.base_yhat for row in rows if row.level == "company")
        assert next_year_total == pytest.approx(company_sales[-12:].sum(), rel=0.3)
