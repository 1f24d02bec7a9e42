"""Tests for annual-total prediction intervals, using simulated errors and a full covariance matrix."""

import numpy as np
import pytest

from tests.building import make_df, make_forecast_row, month, make_series_df
from tests.comparing import assert_same_rows
from tillcast.operators import intervals
from tillcast.plans.issued import annual_total_intervals

Z_SCORE_95 = 1.959964


def simulate_forecast_history(
    spark, stores: int, years: int, deviations: tuple[float, ...]
):
    """Return simulated actuals and yearly forecast runs with mean 1000 and standard deviation 10."""
    rng = np.random.default_rng(5)
    shapes = [(1, years, 1), (stores, years, 1), (1, years, 12), (stores, years, 12)]
    errors = sum(
        rng.normal(0, 10 * scale, shape) for scale, shape in zip(deviations, shapes)
    )
    series_df = make_series_df(
        spark, dict(enumerate((1000 + errors).reshape(stores, -1)))
    )
    runs = [
        make_forecast_row(store, month(i - i % 12), month(i), 1000.0, 10 * Z_SCORE_95)
        for store in range(stores)
        for i in range(12 * years)
    ]
    return series_df, runs


def test_recovers_variance_components(spark):
    series_df, runs = simulate_forecast_history(
        spark, stores=12, years=150, deviations=(0.5, 1.0, 0.7, 1.5)
    )
    components = intervals.estimate_variance_components(
        series_df, make_df(spark, "forecast_runs", runs)
    )
    assert components == pytest.approx((0.25, 1.0, 0.49, 2.25), abs=0.1)


def test_total_intervals_match_full_covariance_matrix(spark):
    series_df, past_rows = simulate_forecast_history(
        spark, stores=5, years=4, deviations=(0.5, 1.0, 0.7, 1.5)
    )
    store_months = [
        (store, i, 5.0 + store + i % 4) for store in range(5) for i in range(48, 60)
    ]
    future_rows = [
        make_forecast_row(store, month(48), month(i), 100 * sd, Z_SCORE_95 * sd)
        for store, i, sd in store_months
    ]
    beyond_horizon_row = make_forecast_row(0, month(48), month(60), 1e9, None)
    runs_df = make_df(
        spark, "forecast_runs", [*past_rows, *future_rows, beyond_horizon_row]
    )
    regions = {0: "North", 1: "North", 2: "South", 3: None}
    stores_df = make_df(spark, "store_id bigint, sales_region string", regions.items())

    components = intervals.estimate_variance_components(series_df, runs_df)
    expected = []
    for level, region in [
        ("company", None),
        *(("region", name) for name in set(regions.values())),
    ]:
        group_rows = [
            row
            for row in store_months
            if level == "company" or regions.get(row[0]) == region
        ]
        store, ds, sd = np.array(group_rows).T
        component_masks = [
            1,
            store[:, None] == store,
            ds[:, None] == ds,
            np.eye(len(group_rows)),
        ]
        total_sd = float(
            np.sqrt(sd @ sum(map(np.multiply, components, component_masks)) @ sd)
        )
        total = float(100 * sd.sum())
        group_stats = (len(set(store)), 0, 0.0)
        bounds = (total - Z_SCORE_95 * total_sd, total + Z_SCORE_95 * total_sd)
        expected.append(
            (
                level,
                region,
                month(48),
                month(59),
                *group_stats,
                total,
                total_sd,
                *bounds,
            )
        )
    assert_same_rows(
        intervals.forecast_next_year_totals(series_df, runs_df, stores_df).collect(),
        expected,
    )


def test_assumes_independent_errors_without_history_and_imputes_missing_intervals(
    spark,
):
    half_widths = [3 * Z_SCORE_95, None, 5 * Z_SCORE_95]
    runs = [
        make_forecast_row(1, month(2), month(2 + i), 10.0, half_width)
        for i, half_width in enumerate(half_widths)
    ]
    runs = make_df(
        spark,
        "forecast_runs",
        [*runs, make_forecast_row(2, month(2), month(2), -7.0, None)],
    )
    series_df = make_series_df(spark, {3: [0, 0]})
    stores_df = make_df(spark, "stores", [])
    totals_df = intervals.forecast_next_year_totals(series_df, runs, stores_df)
    company = totals_df.filter("level = 'company'").first()
    assert (company.total_forecast, company.total_sd**2) == pytest.approx(
        (23, 9 + 16 + 25 + 49)
    )


def test_every_active_store_contributes_twelve_months(spark):
    without_run = [10] * 12 + [13] * 12
    stale = [50] * 12 + [54] * 12
    closed = [99] * 15
    series_df = make_series_df(
        spark, {1: without_run, 2: stale, 3: closed, 4: [0] * 22 + [6, 8]}
    )
    runs = [make_forecast_row(2, month(15), month(i), 100.0, 0) for i in range(24, 27)]
    store_regions = [(1, "no run"), (2, "stale"), (3, "closed"), (4, "young")]
    totals_df = intervals.forecast_next_year_totals(
        series_df.filter("y > 0"),
        make_df(spark, "forecast_runs", runs),
        make_df(spark, "store_id bigint, sales_region string", store_regions),
    )
    select_exprs = ["sales_region", "filled_months", "filled_share", "total_forecast"]
    select_exprs.append("pow(total_sd, 2)")
    expected = [
        ("no run", 12, 1.0, 12 * 13.0, 12 * 3.0**2),
        ("stale", 9, 9 * 54 / (300 + 9 * 54), 300 + 9 * 54.0, 3 * 100.0**2 + 9 * 4**2),
        ("young", 12, 1.0, 12 * 7.0, 12 * 2.0),
    ]
    assert_same_rows(
        totals_df.filter("level = 'region'").selectExpr(*select_exprs).collect(),
        expected,
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_region_totals_sum_to_company_and_stddev_is_subadditive(spark, request, tables):
    rows = (
        annual_total_intervals(spark, request.getfixturevalue(tables))
        .orderBy("level")
        .collect()
    )
    company, *regions = rows
    assert company.total_forecast == pytest.approx(
        sum(row.total_forecast for row in regions)
    )
    region_sds = np.array([row.total_sd for row in regions])
    assert (
        np.linalg.norm(region_sds) * (1 - 1e-9) <= company.total_sd < region_sds.sum()
    )
    assert all(row.total_lower < row.total_forecast < row.total_upper for row in rows)
