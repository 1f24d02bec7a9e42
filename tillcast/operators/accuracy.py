"""Evaluate issued forecasts against actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    row_number,
    try_divide,
    when,
)

from tillcast.functions.aggregates import error_metrics, total
from tillcast.functions.months import month_number, month_start
from tillcast.operators.features import lagged
from tillcast.operators.keyed import (
    Keys,
    null_safe_join,
    ordered_series_window,
    full_outer_join_by_month,
)
from tillcast.operators.measures import sales_variance, with_last_actual
from tillcast.operators.runs import (
    has_interval,
    horizon,
    get_latest_run,
    get_effective_forecasts,
)
from tillcast.operators.series import cast_amounts_to_double


def join_forecasts_to_actuals(
    series: DataFrame, runs: DataFrame, keys: Keys
) -> DataFrame:
    """Return forecasts issued before their target month, with ``horizon`` and the actual ``y``."""
    forecasts = runs.withColumn("horizon", horizon()).filter("horizon >= 1")
    return null_safe_join(forecasts, series, [*keys, "ds"])


def horizon_accuracy(series: DataFrame, runs: DataFrame, keys: Keys) -> DataFrame:
    """Compute error, bias and interval coverage by horizon, across all series and runs."""
    error = sales_variance()
    in_interval = col("y").cast("double").between(col("yhat_lower"), col("yhat_upper"))
    accuracy = (
        join_forecasts_to_actuals(series, runs, keys)
        .groupBy("horizon")
        .agg(
            count("*").alias("n_forecasts"),
            *error_metrics(),
            avg(-error).alias("bias"),
            try_divide(F.sum(F.abs(error)), total(F.abs("y"))).alias("wape"),
            count_if(has_interval()).alias("n_banded"),
            avg(when(has_interval(), in_interval.cast("int"))).alias("coverage"),
        )
    )
    return accuracy.drop("mse")


def compute_forecast_skill(series: DataFrame, runs: DataFrame, keys: Keys) -> DataFrame:
    """Compare effective forecasts to a seasonal naive baseline; ``relative_mae`` < 1 beats it."""
    history = series.withColumn("year_ago", lagged(keys, 12))
    joined = full_outer_join_by_month(
        history, get_effective_forecasts(runs, keys), keys
    )
    errors = (
        joined.filter("yhat IS NOT NULL AND year_ago IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_months"),
            avg(F.abs(sales_variance())).alias("model_mae"),
            avg(F.abs(col("y") - col("year_ago"))).alias("naive_mae"),
        )
    )
    return errors.withColumn("relative_mae", try_divide("model_mae", "naive_mae"))


def find_interval_breaches(series: DataFrame, runs: DataFrame, keys: Keys) -> DataFrame:
    """Return months whose sales fell outside the effective prediction interval, and by how much."""
    joined = full_outer_join_by_month(
        cast_amounts_to_double(series), get_effective_forecasts(runs, keys), keys
    )
    return joined.filter(
        has_interval() & expr("y < yhat_lower OR y > yhat_upper")
    ).select(
        *keys,
        "ds",
        "issued_on",
        "y",
        "yhat",
        expr("if(y < yhat_lower, 'below', 'above') AS direction"),
        expr("if(y < yhat_lower, yhat_lower - y, y - yhat_upper) AS excess"),
    )


def find_shortfall_streaks(
    comparison: DataFrame, keys: Keys = (), min_months: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months with sales below forecast."""
    shortfalls = with_last_actual(comparison, keys).filter(sales_variance() < 0)
    # Gaps and islands: month number minus row number is constant within a streak.
    streak_id = month_number("ds") - row_number().over(ordered_series_window(keys))
    streaks = (
        shortfalls.withColumn("_streak", streak_id)
        .groupBy(*keys, "_streak")
        .agg(
            F.min("ds").alias("first_month"),
            F.max("ds").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.sum(-sales_variance()).alias("shortfall"),
            (F.max("ds") == F.max("last_actual_month")).alias("ongoing"),
        )
    )
    return streaks.filter(col("n_months") >= min_months).drop("_streak")


def monthly_targets(runs: DataFrame, keys: Keys) -> DataFrame:
    """Return the forecasts of each series' latest run, from its issue month onwards."""
    return get_latest_run(runs, keys).filter(horizon() >= 1).select(*keys, "ds", "yhat")


def pacing(
    daily: DataFrame, targets: DataFrame, keys: Keys, keep_unsold: bool = False
) -> DataFrame:
    """Compare month-to-date sales with `monthly_targets` and find the day each was reached.

    With ``keep_unsold``, months without daily rows are included, with null ``sales_to_date``.
    """
    month_keys = [*keys, "ds"]
    join_type = "left" if keep_unsold else "inner"
    mtd_sales = (
        F.sum("sales")
        .over(Window.partitionBy(*month_keys).orderBy("day"))
        .cast("double")
    )
    joined = null_safe_join(
        targets, daily.withColumn("ds", month_start("day")), month_keys, join_type
    )
    total_sales = total("sales")
    target = F.max("yhat")
    return (
        joined.withColumn("running", mtd_sales)
        .groupBy(*month_keys)
        .agg(
            total_sales.alias("sales_to_date"),
            target.alias("yhat"),
            when(target > 0, total_sales / target).alias("attainment"),
            expr("min(if(running >= yhat, day, NULL)) AS reached_on"),
        )
    )
