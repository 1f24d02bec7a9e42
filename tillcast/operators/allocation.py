"""Allocate a series' forecast, or its forecast error, across the parts of the series.

``totals`` holds monthly totals grouped by the series keys and one additional column, ``part_col``,
such as the product category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lit

from tillcast.functions.aggregates import sum_where
from tillcast.operators.keyed import Keys, null_safe_join, series_window
from tillcast.operators.measures import compare_to_forecast, rank_variances
from tillcast.operators.series import fill_gaps, roll_up


def largest_variance_by_part(
    totals: DataFrame, forecast: DataFrame, keys: Keys, part_col: str
) -> DataFrame:
    """Break down each series' largest monthly forecast variance by part.

    A part's expected sales are the forecast times its all-time sales share, so contributions sum to
    the variance. Series without positive total sales have no shares and are excluded.
    """
    series = fill_gaps(roll_up(totals, keys), keys)
    ranked = rank_variances(compare_to_forecast(series, forecast, keys), keys)
    worst_months = ranked.filter("variance_rank = 1").select(
        *keys, "ds", "forecast_sales"
    )
    worst_month_sales = sum_where(expr("_month = ds"), "y")
    part_totals = (
        null_safe_join(totals.withColumnRenamed("ds", "_month"), worst_months, keys)
        .groupBy(*keys, part_col, "ds")
        .agg(
            coalesce(worst_month_sales, lit(0.0)).alias("actual_sales"),
            F.max("forecast_sales").alias("yhat"),
            F.sum("y").alias("y"),
        )
    )
    return _with_share(part_totals, keys).select(
        *keys,
        part_col,
        "ds",
        "actual_sales",
        expr("yhat * share AS expected_sales"),
        expr("actual_sales - yhat * share AS contribution"),
    )


def allocate_forecast(
    totals: DataFrame,
    forecast: DataFrame,
    keys: Keys,
    part_col: str,
    recent_months: int = 12,
) -> DataFrame:
    """Allocate future months' forecasts pro rata across parts with positive recent sales."""
    recent_totals = (
        totals.withColumn("last_month", F.max("ds").over(series_window(keys)))
        .filter(col("ds") > add_months("last_month", -recent_months))
        .groupBy(*keys, part_col, "last_month")
        .agg(F.sum("y").alias("y"))
    )
    shares = _with_share(recent_totals.filter("y > 0"), keys)
    future = null_safe_join(shares, forecast.select(*keys, "ds", "yhat"), keys).filter(
        "ds > last_month"
    )
    return future.select(
        *keys, part_col, "ds", "share", expr("yhat * share AS allocated_sales")
    )


def _with_share(df: DataFrame, keys: Keys) -> DataFrame:
    with_total = df.withColumn("_whole", F.sum("y").over(series_window(keys))).filter(
        "_whole > 0"
    )
    return with_total.withColumn("share", expr("double(y) / double(_whole)"))
