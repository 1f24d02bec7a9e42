"""Tests for monthly series, features and dashboard metrics against hand-computed results."""

from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull

from tests.building import (
    STORE_KEYS,
    amount,
    make_df,
    line,
    make_order_lines,
    month,
    make_series_df,
)
from tests.comparing import assert_same_rows
from tillcast.functions.aggregates import error_metrics
from tillcast.jobs.features import build_features
from tillcast.models.design import training_split
from tillcast.models.evaluation import holdout_predictions
from tillcast.operators import diagnostics, features, measures
from tillcast.operators.series import monthly_series, monthly_totals
from tillcast.operators.serving import from_serving, build_serving_rows
from tillcast.sources.tables import ParquetTable

LINEAR_SERIES = [100 * i for i in range(1, 49)]


@pytest.fixture
def ramp(spark):
    return make_series_df(spark, {1: LINEAR_SERIES}).drop("store_id")


@pytest.fixture
def ramp_forecast(spark):
    """Forecast months 13-60 of the linear series, offset by +30 in odd months and -40 in even ones."""
    rows = [(month(i - 1), 100.0 * i + (30 if i % 2 else -40)) for i in range(13, 61)]
    return make_df(spark, "ds date, yhat double", rows)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2, None]),
            st.none() | st.datetimes(datetime(2019, 1, 1), datetime(2022, 1, 1)),
            st.none() | st.decimals(-(10**13), 10**13, places=4),
        ),
        max_size=30,
    )
)
def test_monthly_series_fills_gaps_and_preserves_totals(spark, records):
    lines = make_df(spark, "order_lines", [line(1, *record) for record in records])
    expected = {}
    for store in (1, 2, None):
        store_sales = [
            (ts, y) for key, ts, y in records if key == store and ts and y is not None
        ]
        if store_sales:
            for period in pd.period_range(
                min(store_sales)[0], max(store_sales)[0], freq="M"
            ):
                period_sales = [
                    y for ts, y in store_sales if pd.Period(ts, "M") == period
                ]
                expected[store, period.start_time.date()] = sum(period_sales)
    rows = monthly_series(lines, STORE_KEYS).collect()
    assert len(rows) == len(expected)
    assert {(row.store_id, row.ds): row.y for row in rows} == expected


def test_totals_stay_exact_beyond_input_decimal_precision(spark):
    max_amount = "99999999999999.9999"
    lines = make_df(
        spark, "order_lines", [line(1, 1, "2020-01-31 23:59:59", max_amount)] * 1000
    )
    assert monthly_series(lines).collect() == [
        (date(2020, 1, 1), amount(max_amount) * 1000)
    ]


def test_features_for_linear_series(ramp):
    rows = features.feature_table(ramp).orderBy("ds").collect()
    assert [row.split for row in rows] == ["train"] * 24 + ["test"] * 12
    calendar = (2015, 1, 1, "January", 1)
    lags = (1200.0, 1000.0, 700.0, 100.0)
    rolling = (1200.0, 100.0, 1050.0, 35_000**0.5)
    assert_same_rows(
        rows[:1], [(date(2015, 1, 1), 1300.0, *calendar, *lags, *rolling, "train")]
    )


def test_features_match_pandas(spark):
    totals = pd.Series([(i * 7919) % 1000 / 4 - 20 for i in range(40)])
    features_df = features.feature_table(
        make_series_df(spark, {None: totals, 1: LINEAR_SERIES}), STORE_KEYS
    )
    actual = features_df.where("store_id IS NULL").orderBy("ds").toPandas()
    for n in features.LAGS:
        assert list(actual[f"lag_{n}_month_sales"]) == list(totals.shift(n)[12:])
    for n in features.WINDOWS:
        for name in ("mean", "std"):
            expected = list(totals.rolling(n).agg(name)[12:])
            assert list(actual[f"rolling_{name}_{n}_month"]) == pytest.approx(expected)


def test_rolling_std_is_exactly_zero_for_constant_totals(spark):
    features_df = features.feature_table(
        make_series_df(spark, {1: [1e9, 3] + [0.1] * 20}), STORE_KEYS
    )
    assert {row.rolling_std_6_month for row in features_df.collect()} == {0.0}


def test_short_series_have_only_test_rows(spark):
    features_df = features.feature_table(
        make_series_df(spark, {1: LINEAR_SERIES[:12], 2: LINEAR_SERIES[:21]}),
        STORE_KEYS,
    )
    assert features_df.groupBy("store_id", "split").count().collect() == [
        (2, "test", 9)
    ]


def test_feature_job_returns_and_logs_train_test_split(spark, tmp_path, caplog):
    orders = ParquetTable(str(tmp_path))
    orders.replace(make_df(spark, "order_lines", make_order_lines({1: LINEAR_SERIES})))
    with caplog.at_level("INFO", "tillcast"):
        result = build_features(spark, orders)
    assert (
        "48 months, 36 after warm-up: 24 for training (2015-01-01 to 2016-12-01)"
        in caplog.text
    )
    assert (result.train().count(), result.test().count()) == (24, 12)
    feature_columns = set(result.train().columns) - {"ds", features.TARGET}
    assert len(feature_columns) == 11 and not feature_columns & {
        "month_name",
        "day_of_month",
    }


def test_feature_job_fails_if_order_table_is_missing_or_invalid(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        build_features(spark, tmp_path / "absent")
    ParquetTable(str(tmp_path)).replace(spark.range(1))
    with pytest.raises(ValueError, match="order_date"):
        build_features(spark, tmp_path)


def test_sparsity_counts_missing_and_net_zero_months_as_zeros(spark):
    sales = {
        1: [0, None, 0, 5, None, -2],
        2: [4, *[None] * 24, 0],
        3: [0],
        None: [1, 7, None, 2],
    }
    lines = make_df(
        spark, "order_lines", [*make_order_lines(sales), line(99, None, month(1), -7)]
    )
    assert_same_rows(
        diagnostics.profile_sparsity(
            monthly_totals(lines, STORE_KEYS), STORE_KEYS
        ).collect(),
        [
            (1, 6, 2, 3, 1.5, False),
            (2, 26, 1, 25, 4.0, True),
            (3, 1, 0, 1, None, False),
            (None, 4, 2, 2, 1.5, False),
        ],
    )
    assert diagnostics.profile_sparsity(monthly_totals(lines)).collect() == [
        (26, 3, 20, 10 / 3, True)
    ]
    assert diagnostics.profile_sparsity(monthly_totals(lines.limit(0))).isEmpty()


def test_error_metrics_for_linear_series(ramp, ramp_forecast):
    metrics_df = holdout_predictions(training_split(ramp), ramp_forecast).agg(
        *error_metrics()
    )
    assert_same_rows(metrics_df.collect(), [(35.0, 1250.0, 1250**0.5)])


def test_serving_table_kpis_for_linear_series(ramp, ramp_forecast):
    serving = build_serving_rows(ramp, ramp_forecast)
    type_counts = serving.groupBy("Type", isnull("Forecasted_Sales")).count().collect()
    assert sorted(type_counts) == [
        ("Actual", False, 36),
        ("Actual", True, 12),
        ("Forecast", False, 12),
    ]

    kpis = measures.compute_kpis(from_serving(serving)).first()
    assert (kpis.total_actual_sales, kpis.total_forecast_sales) == (117_600, 174_960)
    assert (kpis.average_monthly_forecast, kpis.next_month_forecast) == (3645, 4930)
    assert (kpis.headline_variance, kpis.aligned_variance) == (-57_360, 180)
    assert kpis.yoy_growth_forecast == pytest.approx(65_340 / 51_000 - 1)
    december = (
        measures.calendar_month_shares(from_serving(serving))
        .where("month = 12")
        .first()
    )
    assert (december.month_name, december.share) == (
        "December",
        pytest.approx(12_000 / 117_600),
    )
