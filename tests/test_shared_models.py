"""Tests for models trained across all series: pooled regression and clustering."""

import numpy as np
import pytest

from tests.building import STORE_KEYS, month, make_series_df
from tests.by_hand import column_to_array, group_rows_by_key, histories
from tests.comparing import assert_same_rows
from tillcast.models import clustering, pooled
from tillcast.plans import forecasts


def make_noisy_seasonal_series(n_months: int, seed: int, peak: int = 11) -> list[float]:
    seasonal_factors = 1 + 0.8 * (np.arange(n_months) % 12 == peak)
    return (
        np.random.default_rng(seed)
        .gamma(30, 10 * (seed + 1) * seasonal_factors)
        .round(2)
        .tolist()
    )


def reference_regression(series: dict) -> list[tuple]:
    train, test = [], []
    for (store,), (start_month, y) in series.items():
        for i in range(12, len(y)):
            ds, windows = month(i, start_month), (y[i - 3 : i], y[i - 6 : i])
            x = [
                1,
                ds.year,
                ds.month,
                (ds.month + 2) // 3,
                *(y[i - n] for n in (1, 3, 6, 12)),
            ]
            x += [
                value
                for window in windows
                for value in (window.mean(), window.std(ddof=1))
            ]
            (test if i >= len(y) - 12 else train).append((store, ds, float(y[i]), x))
    weights = np.linalg.lstsq([row[3] for row in train], [row[2] for row in train])[0]
    return [(*row[:3], float(row[3] @ weights)) for row in test]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_pooled_regression_matches_ordinary_least_squares(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    predictions = forecasts.pooled_feature_regression(spark, input_dir).collect()
    assert_same_rows(
        predictions,
        reference_regression(histories(input_dir, *STORE_KEYS)),
        tolerance=1e-7,
    )


def test_pooled_regression_handles_collinear_features(spark):
    series = make_series_df(spark, {1: [10 * i for i in range(60)]})
    rows = pooled.one_step_predictions(series, STORE_KEYS).collect()
    assert len(rows) == 12 and column_to_array(rows, "yhat") == pytest.approx(
        column_to_array(rows, "y")
    )


def test_pooled_regression_returns_no_rows_without_training_data(spark):
    assert (
        pooled.one_step_predictions(
            make_series_df(spark, {1: range(24)}), STORE_KEYS
        ).collect()
        == []
    )


def test_year_ahead_model_beats_seasonal_naive_baseline(spark, data_dir):
    start_month, company_sales = histories(data_dir)[()]
    cutoff = month(len(company_sales) - 13, start_month)
    predictions = group_rows_by_key(
        forecasts.pooled_multistep_forecast(spark, data_dir).collect(), *STORE_KEYS
    )
    model_error = naive_error = 0.0
    for key, (start_month, y) in histories(data_dir, *STORE_KEYS).items():
        n_train = sum(month(i, start_month) <= cutoff for i in range(len(y)))
        if 24 <= n_train < len(y):
            rows = predictions.pop(key)
            assert [row.horizon for row in rows] == list(range(1, len(y) - n_train + 1))
            assert column_to_array(rows, "y") == pytest.approx(y[n_train:])
            model_error += np.abs(y[n_train:] - column_to_array(rows, "yhat")).sum()
            naive_error += np.abs(y[n_train:] - y[n_train - 12 : -12]).sum()
    assert not predictions
    assert model_error <= 0.95 * naive_error


def test_year_ahead_model_does_not_leak_data_after_cutoff(spark, configure):
    totals = {
        store or None: make_noisy_seasonal_series(60 - store, store)
        for store in range(8)
    } | {9: [0] * 60}
    perturbed_totals = {
        store: y[:48] + [-1e6] * (len(y) - 48) for store, y in totals.items()
    }
    before = (
        pooled.year_ahead_predictions(make_series_df(spark, totals), STORE_KEYS)
        .drop("y")
        .collect()
    )
    configure("spark.sql.shuffle.partitions", "3")
    after = (
        pooled.year_ahead_predictions(
            make_series_df(spark, perturbed_totals), STORE_KEYS
        )
        .drop("y")
        .collect()
    )
    assert before and set(before) == set(after)


def test_seasonal_clustering_of_sample_stores(spark, data_dir):
    expected = {}
    for (store,), (start_month, y) in histories(data_dir, *STORE_KEYS).items():
        month_indices = (start_month.month - 1 + np.arange(len(y))) % 12
        if (y > 0).sum() >= 24:
            means = np.array(
                [y[month_indices == month_index].mean() for month_index in range(12)]
            )
            if means.sum() > 0:
                expected[store] = (means / means.sum()).tolist()
    rows = forecasts.seasonal_profile_clusters(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected.items())

    profiles = column_to_array(rows, "profile")
    labels = column_to_array(rows, "cluster_id").astype(int) - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.85 * len(
        rows
    ) * profiles.var(axis=0).sum()


def test_clustering_recovers_synthetic_seasonal_peaks_in_calendar_order(spark):
    totals = {
        store: make_noisy_seasonal_series(120, store, peak=store % 4 * 3)
        for store in range(16)
    }
    profiles = clustering.seasonal_profiles(make_series_df(spark, totals), STORE_KEYS)
    clusters = dict(clustering.cluster_profiles(profiles).drop("profile").collect())
    assert clusters == {store: store % 4 + 1 for store in totals}


def test_net_zero_series_has_no_seasonal_profile(spark):
    series = make_series_df(spark, {1: [0.1, 0.2, -0.3] * 16})
    assert clustering.seasonal_profiles(series, STORE_KEYS).collect() == []


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_is_limited_by_distinct_profiles(spark, distinct):
    totals = {
        store: make_noisy_seasonal_series(24, min(store, distinct - 1))
        for store in range(40)
    }
    profiles = clustering.seasonal_profiles(
        make_series_df(spark, totals | {None: [0] * 30}), STORE_KEYS
    )
    rows = clustering.cluster_profiles(profiles).collect()
    assert len(rows) == 40 and {row.cluster_id for row in rows} == set(
        range(1, distinct + 1)
    )
