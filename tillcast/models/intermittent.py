"""Forecast store-product series, most of which have intermittent demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, map_from_entries, size, struct, when

from tillcast.functions.aggregates import collect_in_month_order
from tillcast.functions.months import months_from
from tillcast.operators.keyed import Keys, null_safe_join, spread
from tillcast.operators.series import expand_months
from tillcast.sources.scratch import materialise

# Exponential smoothing weight of the latest month, for both demand probability and demand size.
SMOOTHING = 0.1
# Minimum months for a series to be modelled as regular; at least half its months must have sales.
MIN_REGULAR_MONTHS = 36


def estimate_demand_rates(totals: DataFrame, keys: Keys, span_keys: Keys) -> DataFrame:
    """Return each series' monthly ``sales``, smoothed demand ``rate`` and ``is_regular`` flag.

    A series covers the date range of all series sharing its ``span_keys``, such as a product's
    store. Its rate is the monthly demand probability times the nonzero demand size (TSB method:
    Teunter, Syntetos and Babai, 2011). Zero-demand months only decay the probability, so no rows
    are generated for them.
    """
    sale = when(col("y") != 0, struct("ds", col("y").cast("double").alias("y")))
    series = totals.groupBy(*keys).agg(
        F.min("ds").alias("first"),
        F.max("ds").alias("last"),
        collect_in_month_order(sale).alias("sales"),
    )
    series = materialise(series, "sparse-series")
    spans = series.groupBy(*span_keys).agg(
        F.min("first").alias("first_month"), F.max("last").alias("last_month")
    )
    decay = f"{1 - SMOOTHING}D"
    alpha = f"{SMOOTHING}D"
    demand_probability = (
        f"aggregate(sales.ds, active_months / n_months * pow({decay}, n_months),"
        f" (p, ds) -> p + {alpha} * pow({decay}, months_between(last_month, ds)))"
    )
    mean_size = (
        "aggregate(sales.y, 0D, (total, y) -> total + y) / greatest(active_months, 1)"
    )
    demand_size = (
        f"aggregate(sales.y, {mean_size}, (z, y) -> {decay} * z + {alpha} * y)"
    )
    return (
        null_safe_join(
            series.drop("first", "last"), materialise(spans, "spans"), span_keys
        )
        .withColumn("n_months", months_from("first_month", "last_month") + 1)
        .withColumn("active_months", size("sales"))
        .selectExpr(
            "*",
            f"{demand_probability} * {demand_size} AS rate",
            f"n_months BETWEEN {MIN_REGULAR_MONTHS} AND 2 * active_months AS is_regular",
        )
    )


def select_regular_series(rates: DataFrame, keys: Keys) -> DataFrame:
    """Expand the regular series from `estimate_demand_rates` into zero-filled training months."""
    regular = spread(rates.filter("is_regular"), keys)
    regular = regular.withColumn("sales", map_from_entries("sales"))
    months = expand_months(regular, "first_month", "last_month")
    return months.selectExpr(
        *keys, "ds", "coalesce(sales[ds], 0) AS y", "'train' AS split"
    )


def combine_methods(
    rates: DataFrame, forecast: DataFrame, keys: Keys, months_ahead: int
) -> DataFrame:
    """Return one row per series with its model forecast, falling back to its flat demand rate."""
    model_forecasts = forecast.groupBy(*keys).agg(
        collect_in_month_order(expr("if(is_future, yhat, NULL)")).alias("yhat"),
        collect_in_month_order(expr("if(is_future, NULL, yhat)")).alias("history_yhat"),
    )
    return null_safe_join(rates, model_forecasts, keys, "left").selectExpr(
        *keys,
        *("n_months", "active_months", "rate"),
        "if(yhat IS NULL, 'intermittent', 'model') AS method",
        "add_months(last_month, 1) AS next_month",
        f"coalesce(yhat, array_repeat(rate, {months_ahead:d})) AS yhat",
        "history_yhat",
    )
