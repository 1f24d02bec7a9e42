"""Prediction intervals calibrated on the historical errors of issued forecasts."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    grouping,
    grouping_id,
    inline,
    lag,
    lit,
    max_by,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from tillcast.functions.aggregates import sum_where
from tillcast.functions.model_form import interval_z_score
from tillcast.functions.months import months_from
from tillcast.operators.accuracy import join_forecasts_to_actuals
from tillcast.operators.dimensions import with_region
from tillcast.operators.keyed import (
    Keys,
    ordered_series_window,
    full_outer_join_by_month,
    series_window,
)
from tillcast.operators.measures import sales_variance
from tillcast.operators.ordering import exact_quantile
from tillcast.operators.runs import half_width, horizon, get_latest_run
from tillcast.operators.series import (
    cast_amounts_to_double,
    expand_months,
    fill_gaps,
    with_extent,
)
from tillcast.sources.scratch import materialise

# Nominal coverage of the prediction intervals in issued runs.
ISSUED_INTERVAL_WIDTH = Fraction(95, 100)
# A store is active if it has order lines within this many of the company's most recent months.
TRADING_MONTHS = 3
_STORE_KEYS = ("store_id",)


def calibrate_intervals(
    series: DataFrame,
    runs: DataFrame,
    keys: Keys,
    coverage: Fraction = ISSUED_INTERVAL_WIDTH,
) -> DataFrame:
    """Rescale the latest run's future intervals by factors that achieve ``coverage`` on past runs.

    Each horizon's ``factor`` is an exact quantile of past absolute errors, measured in half-widths
    and pooled over all series. Horizons with no error history are not rescaled.
    """
    series = materialise(series, "series")
    score = (F.abs(sales_variance()) / half_width()).alias("factor")
    scores = join_forecasts_to_actuals(series, runs, keys).select("horizon", score)
    factors = exact_quantile(scores, ["horizon"], "factor", coverage)

    latest = get_latest_run(runs, keys).withColumn("horizon", horizon())
    with_intervals = latest.filter(half_width().isNotNull() & expr("horizon >= 1"))
    future = full_outer_join_by_month(with_intervals, series, keys).filter("y IS NULL")
    yhat = col("yhat")
    margin = col("factor") * half_width()
    return (
        future.join(factors, "horizon", "left")
        .fillna({"factor": 1.0})
        .select(
            *keys,
            "ds",
            "horizon",
            "yhat",
            "factor",
            (yhat - margin).alias("calibrated_lower"),
            (yhat + margin).alias("calibrated_upper"),
        )
    )


class VarianceComponents(NamedTuple):
    """Common, store, month and residual error variance, relative to a month's predicted variance."""

    everyone: float
    same_store: float
    same_month: float
    own: float


def estimate_variance_components(
    series: DataFrame, runs: DataFrame
) -> VarianceComponents:
    """Estimate the covariance of forecast errors across stores and months from past runs.

    The mean pairwise product of errors in a group is derived from its sum and sum of squares, which
    avoids a self-join. Runs are grouped into one vintage per calendar quarter of issue. With no
    history, errors are assumed to be independent, with the variance implied by their intervals.
    """
    errors = (
        join_forecasts_to_actuals(series, runs, ["store_id"])
        .filter(half_width().isNotNull())
        .groupBy(trunc("issued_on", "quarter").alias("vintage"), "store_id", "ds")
        .agg(
            max_by(sales_variance(), "issued_on").alias("error"),
            max_by(_implied_stddev(), "issued_on").alias("sd"),
        )
    )
    grouping_sets = [
        ["vintage", *columns]
        for columns in (["store_id", "ds"], ["store_id"], ["ds"], [])
    ]
    sums = errors.groupingSets(grouping_sets, "vintage", "store_id", "ds").agg(
        grouping_id().alias("kind"),
        F.sum("error").alias("error"),
        F.sum("sd").alias("sd"),
    )
    sums_of_squares = (
        sums.groupBy("kind")
        .agg(F.sum(F.pow("error", 2)), F.sum(F.pow("sd", 2)))
        .collect()
    )
    if not sums_of_squares:
        return VarianceComponents(0.0, 0.0, 0.0, 1.0)
    # Sorting by grouping id gives the order of ``grouping_sets``.
    store_month, store, month, vintage = (
        np.array(row[1:]) for row in sorted(sums_of_squares)
    )

    def estimate_covariance(products: np.ndarray) -> float:
        observed, implied = products
        return float(observed / implied) if implied > 1e-9 * store_month[1] else 0.0

    common_var = max(estimate_covariance(vintage - store - month + store_month), 0.0)
    store_var = max(estimate_covariance(store - store_month) - common_var, 0.0)
    month_var = max(estimate_covariance(month - store_month) - common_var, 0.0)
    residual_var = max(
        estimate_covariance(store_month) - common_var - store_var - month_var, 0.0
    )
    return VarianceComponents(common_var, store_var, month_var, residual_var)


def forecast_next_year_totals(
    series: DataFrame, runs: DataFrame, stores: DataFrame, coverage: float = 0.95
) -> DataFrame:
    """Forecast region and company totals, with intervals, for the 12 months after the last actual.

    Summing monthly bounds would assume perfectly correlated errors, and summing variances would
    assume independence; `estimate_variance_components` gives an estimate between the two.

    Every store that is active, or whose latest run overlaps the year, contributes all twelve
    months. ``filled_months`` counts those without an issued forecast, and ``filled_share`` is their
    share of the total; see `_fallback_forecasts`. An issued forecast with no interval uses its
    store's mean standard deviation, falling back to the absolute forecast value.
    """
    series = materialise(series, "series")
    components = estimate_variance_components(series, runs)
    last_month = lit(series.agg(F.max("ds")).first()[0]).cast("date")
    implied_stddev = _implied_stddev()
    stddev = coalesce(
        implied_stddev,
        avg(implied_stddev).over(series_window(_STORE_KEYS)),
        F.abs("yhat"),
    )
    issued = (
        get_latest_run(runs, _STORE_KEYS)
        .select(*_STORE_KEYS, "ds", "yhat", stddev.alias("sd"))
        .filter(months_from(last_month, "ds").between(1, 12))
    )
    forecasts = full_outer_join_by_month(
        issued, _fallback_forecasts(series, last_month), _STORE_KEYS
    ).selectExpr(
        *_STORE_KEYS,
        "ds",
        "yhat IS NOT NULL AS is_issued",
        "coalesce(yhat, stand_in) AS yhat",
        "coalesce(sd, stand_in_sd) AS sd",
    )
    levels = array(
        struct(lit("region").alias("level"), col("sales_region")),
        struct(lit("company").alias("level"), lit(None).alias("sales_region")),
    )
    level_keys = ["level", "sales_region"]
    level_forecasts = with_region(forecasts, stores).select(
        inline(levels), *forecasts.columns
    )
    by_store_or_month = [[*level_keys, "store_id"], [*level_keys, "ds"]]
    subtotals = level_forecasts.groupingSets(
        by_store_or_month, *level_keys, "store_id", "ds"
    ).agg(
        (grouping("ds") == 1).alias("by_store"),
        count_if("is_issued").alias("issued_months"),
        expr("sum(if(is_issued, 0, yhat)) AS filled"),
        F.sum("yhat").alias("yhat"),
        F.sum("sd").alias("sd"),
        F.sum(F.pow("sd", 2)).alias("own"),
    )
    by_store = col("by_store")
    group_component = when(by_store, components.same_store).otherwise(
        components.same_month
    )
    variance = (
        components.everyone * F.pow(sum_where(by_store, "sd"), 2)
        + F.sum(group_component * F.pow("sd", 2))
        + components.own * sum_where(by_store, "own")
    )
    totals = subtotals.groupBy(*level_keys).agg(
        add_months(last_month, 1).alias("first_month"),
        add_months(last_month, 12).alias("last_month"),
        count_if(by_store).alias("n_stores"),
        F.sum(when(by_store, 12 - col("issued_months"))).alias("filled_months"),
        try_divide(F.sum("filled"), F.sum("yhat")).alias("filled_share"),
        sum_where(by_store, "yhat").alias("total_forecast"),
        sqrt(variance).alias("total_sd"),
    )
    estimate = col("total_forecast")
    margin = interval_z_score(coverage) * col("total_sd")
    return totals.withColumns(
        {"total_lower": estimate - margin, "total_upper": estimate + margin}
    )


def _fallback_forecasts(series: DataFrame, last_month: Column) -> DataFrame:
    """Build 12 months of seasonal naive forecasts per active store, for use where none was issued.

    Each month uses the same month of last year, or the store's mean if it was not yet open. The
    standard deviation is last year's seasonal naive RMSE, falling back to the standard deviation of
    monthly sales and then to their absolute mean. Inactive stores get no fallback forecast.
    """
    with_date_range = with_extent(cast_amounts_to_double(series, ["y"]), _STORE_KEYS)
    active = with_date_range.filter(
        months_from("last_month", last_month) < TRADING_MONTHS
    )
    monthly = fill_gaps(
        active.select(*_STORE_KEYS, "ds", "y"), _STORE_KEYS, through=last_month
    )
    with_yoy = monthly.withColumn(
        "change", col("y") - lag("y", 12).over(ordered_series_window(_STORE_KEYS))
    )
    store_stats = (
        with_yoy.filter(months_from("ds", last_month) < 12)
        .groupBy(*_STORE_KEYS)
        .agg(
            expr("map_from_entries(collect_list(struct(month(ds), y))) AS last_year"),
            expr("avg(y) AS mean"),
            expr(
                "coalesce(sqrt(avg(change * change)), stddev(y), abs(avg(y))) AS stand_in_sd"
            ),
        )
    )
    next_year = expand_months(
        store_stats, add_months(last_month, 1), add_months(last_month, 12)
    )
    fallback_expr = "coalesce(last_year[month(ds)], mean) AS stand_in"
    return next_year.selectExpr(*_STORE_KEYS, "ds", fallback_expr, "stand_in_sd")


def _implied_stddev() -> Column:
    return half_width() / interval_z_score(float(ISSUED_INTERVAL_WIDTH))
