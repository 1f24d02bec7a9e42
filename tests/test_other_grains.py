"""Tests for daily, product-level and planned-measure forecasts against NumPy references."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.building import STORE_KEYS, amount, make_df, line, month
from tests.by_hand import column_to_array, group_rows_by_key, rmse, linear_fit_rmse
from tillcast.jobs.forecasting import DAILY_SPEC, forecast_days, forecast_products
from tillcast.jobs.publishing import publish_forecast
from tillcast.jobs.training import train_models
from tillcast.models.spec import ModelSpec
from tillcast.operators.series import monthly_totals
from tillcast.plans import forecasts, inputs
from tillcast.sources.tables import ParquetTable


def collect_by_series(df, key: str) -> list[list]:
    return list(group_rows_by_key(df.collect(), key).values())


def least_squares_refit_error(rows, design_matrix: np.ndarray) -> float:
    """Return the residual sum of squares after refitting the coefficients with the trend fixed."""
    y = column_to_array(rows, "y")
    trend = column_to_array(rows, "trend")
    scaled = design_matrix * trend[:, None]
    return np.sum((y - trend - scaled @ np.linalg.lstsq(scaled, y - trend)[0]) ** 2)


def test_named_seasonalities_are_recovered_saved_and_reported(spark, tmp_path):
    days = np.arange(16_000, 16_800)
    weekly = 0.3 * np.sin(2 * np.pi * days / 7)
    yearly = 0.2 * np.cos(2 * np.pi * days / 365.25)
    sales = (100 + 0.05 * (days - days[0])) * (1 + weekly + yearly)
    rows = [
        (1, date(1970, 1, 1) + timedelta(int(day)), amount(y))
        for day, y in zip(days, sales)
    ]
    short_series = [(2, *row[1:]) for row in (rows[0], rows[728])]
    totals = make_df(
        spark, "store_id bigint, ds date, y decimal(28,4)", rows + short_series
    )

    forecast = forecast_days(totals, tmp_path, STORE_KEYS)
    [predictions] = collect_by_series(forecast.rows, "store_id")
    assert len(predictions) == 800 + 365 and forecast.fits == (1, 0, 0, 0)
    assert column_to_array(predictions[:800], "weekly") == pytest.approx(
        weekly, abs=1e-3
    )
    assert column_to_array(predictions[:800], "yearly") == pytest.approx(
        yearly, abs=1e-3
    )
    saved_model = ParquetTable(str(tmp_path)).read(spark).first()
    assert (
        tuple(seasonality[:3] for seasonality in saved_model.seasonalities)
        == DAILY_SPEC.seasonalities
    )


def test_daily_forecast_by_region(spark, data_dir):
    errors = []
    for rows in collect_by_series(
        forecasts.daily_cycle_forecast(spark, data_dir), "sales_region"
    ):
        assert [row.y is None for row in rows] == [False] * (len(rows) - 365) + [
            True
        ] * 365
        yhat = column_to_array(rows, "yhat")
        weekly = column_to_array(rows, "weekly")
        assert np.allclose(
            yhat,
            column_to_array(rows, "trend")
            * (1 + column_to_array(rows, "yearly") + weekly),
        )
        assert np.allclose(weekly[7:], weekly[:-7])
        assert all(row.yhat_lower < row.yhat < row.yhat_upper for row in rows)

        train_rows = rows[:-365]
        days = np.array([(row.ds - date(1970, 1, 1)).days for row in train_rows])[
            :, None
        ]
        angles = (
            2 * np.pi * days * np.r_[np.arange(1, 11) / 365.25, np.arange(1, 4) / 7]
        )
        residuals = column_to_array(train_rows, "y") - yhat[:-365]
        refit_sse = least_squares_refit_error(
            train_rows, np.hstack([np.sin(angles), np.cos(angles)])
        )
        assert refit_sse > (1 - 5e-4) * np.sum(residuals**2)
        errors.append(
            (rmse(residuals), linear_fit_rmse(column_to_array(train_rows, "y")))
        )
    model_rmse, linear_rmse = np.sum(errors, axis=0)
    assert model_rmse < linear_rmse


def test_forecast_from_planned_orders_and_discounts(spark, data_dir):
    errors = []
    for rows in collect_by_series(
        forecasts.planned_forecast_publish(spark, data_dir), "store_id"
    ):
        assert [row[3:5] for row in rows[-12:]] == [row[3:5] for row in rows[-24:-12]]
        assert [row.y is None for row in rows] == [False] * (len(rows) - 12) + [
            True
        ] * 12
        effects = np.array([row.effects for row in rows])
        trend = column_to_array(rows, "trend")
        factor = 1 + column_to_array(rows, "yearly") + effects.sum(1)
        assert np.allclose(column_to_array(rows, "yhat"), trend * factor)

        dates = [row.ds for row in rows]
        calendar_features = [
            (d.year, d.month, (d.month + 2) // 3, (month(1, d) - d).days) for d in dates
        ]
        regressors = np.hstack([calendar_features, [row[3:5] for row in rows]])
        centred = regressors - regressors[:-24].mean(0)
        weights = (centred * effects).sum(0) / np.maximum((centred**2).sum(0), 1e-30)
        assert np.allclose(effects, centred * weights, atol=1e-9)
        if len(train_rows := rows[:-24]) >= 48:
            residuals = column_to_array(train_rows, "y") - column_to_array(
                train_rows, "yhat"
            )
            sse_values = np.sum(residuals**2), least_squares_refit_error(
                train_rows, centred[:-24]
            )
            errors.append(
                (
                    rmse(residuals),
                    linear_fit_rmse(column_to_array(train_rows, "y")),
                    *sse_values,
                )
            )
    model_rmse, linear_rmse, model_sse, refit_sse = np.sum(errors, axis=0)
    assert model_rmse <= 0.85 * linear_rmse and refit_sse > 0.99 * model_sse


def test_publishing_uses_planned_measures_and_fails_if_missing(spark, tmp_path):
    orders, models, serving = (ParquetTable(str(tmp_path / name)) for name in "abc")
    discounts = np.random.default_rng(1).random(60).round(2).tolist()
    lines = [
        line(i, 1, month(i), 100 + 50 * discount, discount=discount)
        for i, discount in enumerate(discounts)
    ]
    orders.replace(make_df(spark, "order_lines", lines))
    spec = ModelSpec(fourier_order=1, regressors={}).with_measures(
        offer="avg(discount)"
    )
    train_models(spark, orders, models, spec=spec)

    plan = make_df(
        spark, "ds date, offer double", zip(map(month, (59, 60, 61)), (9.0, 0.0, 1.0))
    )
    for invalid_plan in (None, plan.drop("offer")):
        with pytest.raises(ValueError, match="offer"):
            publish_forecast(spark, models, orders, serving, plan=invalid_plan)
    assert publish_forecast(spark, models, orders, serving, plan=plan) == 62
    published = column_to_array(
        serving.read(spark).orderBy("Date").tail(3), "Forecasted_Sales"
    )
    assert published == pytest.approx([100 + 50 * discounts[-1], 100, 150], abs=0.5)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_product_forecast_uses_model_or_intermittent_demand_rate(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    monthly_sales = defaultdict(dict)
    months_by_store = defaultdict(set)
    totals = monthly_totals(
        inputs.order_lines(spark, input_dir), [*STORE_KEYS, "product_id"]
    )
    for store, product, ds, y in totals.collect():
        monthly_sales[store, product][12 * ds.year + ds.month - 1] = float(y)
        months_by_store[store].add(12 * ds.year + ds.month - 1)
    rows = forecasts.store_product_forecast(spark, input_dir).collect()
    errors = [(0, 0)]
    assert len(rows) == len(monthly_sales)
    for row in rows:
        month_range = range(
            min(months_by_store[row.store_id]), max(months_by_store[row.store_id]) + 1
        )
        y = np.array(
            [monthly_sales[row[:2]].get(month_index, 0) for month_index in month_range]
        )
        active_months = np.count_nonzero(y)
        demand_prob = active_months / len(y)
        demand_size = y.sum() / max(active_months, 1)
        for value in y:
            demand_prob = 0.9 * demand_prob + 0.1 * (value != 0)
            demand_size = 0.9 * demand_size + 0.1 * value if value else demand_size
        assert (row.n_months, row.active_months) == (len(y), active_months)
        assert np.isclose(row.rate, demand_prob * demand_size)
        assert row.next_month == month(month_range.stop - 12 * 2014)
        if 36 <= len(y) <= 2 * active_months:
            assert (row.method, np.isfinite(row.yhat).sum()) == ("model", 12)
            errors.append((rmse(y - row.history_yhat), linear_fit_rmse(y)))
        else:
            assert (row.method, row.history_yhat) == ("intermittent", None)
            assert row.yhat == [row.rate] * 12
    model_rmse, linear_rmse = np.sum(errors, axis=0)
    assert model_rmse <= 0.9 * linear_rmse


def test_failed_product_fit_falls_back_to_intermittent_demand_rate(spark, tmp_path):
    orders = ParquetTable(str(tmp_path / "orders"))
    lines = [
        line(i, store, month(i + store), 5 + i % 3)
        for store in (0, 1)
        for i in range(40)
    ]
    orders.replace(make_df(spark, "order_lines", lines))
    spec = ModelSpec().with_regressors(
        unknown_at_first=f"if(ds = '{month(0)}', NULL, 1)"
    )
    forecast = forecast_products(spark, orders, tmp_path / "items", spec=spec)
    assert forecast.fits == (1, 0, 1, 0)
    methods = dict(forecast.rows.select("store_id", "method").collect())
    assert methods == {0: "intermittent", 1: "model"}
