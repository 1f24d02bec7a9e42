"""KPIs and chart data for the dashboard.

They are computed from a *comparison*: one row per series and month, with the actual ``y``, the
forecast ``yhat``, or both. `compare_to_forecast` builds one from a series and a forecast, and
`tillcast.operators.serving.from_serving` builds one from a published table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    min_by,
    row_number,
    try_divide,
    when,
    year,
)

from tillcast.functions.aggregates import total, sum_where
from tillcast.functions.months import month_name, months_from
from tillcast.operators.dimensions import with_region
from tillcast.operators.keyed import Keys, full_outer_join_by_month, series_window
from tillcast.operators.serving import row_type


def compare_to_forecast(
    series: DataFrame, forecast: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Full outer join actuals to a single forecast by series and month."""
    return full_outer_join_by_month(series, forecast, keys)


def sales_variance() -> Column:
    """Return actual minus forecast (negative for a shortfall), or null if either is missing."""
    return _actual() - col("yhat")


def with_last_actual(comparison: DataFrame, keys: Keys = ()) -> DataFrame:
    """Add ``last_actual_month``, which is null for a series with no actuals."""
    last_actual = F.max(when(isnotnull("y"), col("ds"))).over(series_window(keys))
    return comparison.withColumn("last_actual_month", last_actual)


def compute_kpis(comparison: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return one row per series with all scalar KPIs; select the ones you need.

    Totals and the average cover all forecast months, past ones included. ``headline_variance``
    subtracts the two totals although they span different months, as the dashboard does, while
    ``aligned_variance`` uses only overlapping months. Growth compares the twelve forecast months
    after the last actual with the twelve months up to and including it.
    """
    months_ahead = months_from("last_actual_month", "ds")
    next_year = sum_where(months_ahead.between(1, 12), "yhat")
    last_year = sum_where(months_ahead > -12, "y")
    future_month = when(
        isnotnull("yhat") & (months_ahead.isNull() | (months_ahead > 0)), col("ds")
    )
    kpis = {
        "total_actual_sales": total("y"),
        "total_forecast_sales": F.sum("yhat"),
        "forecast_months": count("yhat").cast("int"),
        "average_monthly_forecast": avg("yhat"),
        "last_actual_month": F.max("last_actual_month"),
        "next_month": F.min(future_month),
        "next_month_forecast": min_by("yhat", future_month),
        "yoy_growth_forecast": try_divide(next_year, last_year) - 1,
        "headline_variance": total("y") - F.sum("yhat"),
        "shared_months": count(sales_variance()).cast("int"),
        "aligned_variance": F.sum(sales_variance()),
    }
    aggregates = [kpi.alias(name) for name, kpi in kpis.items()]
    return with_last_actual(comparison, keys).groupBy(*keys).agg(*aggregates)


def coalesce_actual_and_forecast(comparison: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return one amount per month: the actual if available, otherwise the forecast."""
    amount = coalesce(_actual(), "yhat")
    return comparison.select(
        *keys, "ds", row_type().alias("row_type"), amount.alias("amount")
    )


def actual_vs_forecast(comparison: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return monthly actual and forecast sales, flagging months where the forecast is higher."""
    forecast_higher = (col("yhat") > _actual()).alias("forecast_higher")
    return comparison.select(
        *keys, "ds", *_actual_and_forecast_columns(), forecast_higher
    )


def rank_variances(comparison: DataFrame, keys: Keys = ()) -> DataFrame:
    """Rank overlapping months by descending absolute variance, breaking ties by earliest month."""
    # Round to the precision of amounts so that floating-point noise does not break ties.
    abs_variance = F.round(F.abs("sales_variance"), 4)
    rank = row_number().over(series_window(keys).orderBy(abs_variance.desc(), "ds"))
    variance = sales_variance().alias("sales_variance")
    with_variance = comparison.select(
        *keys, "ds", *_actual_and_forecast_columns(), variance
    )
    return with_variance.filter("sales_variance IS NOT NULL").withColumn(
        "variance_rank", rank
    )


def year_grid(comparison: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pivot months into columns ``m01`` to ``m12``, with one row per series, ``measure`` and year."""
    wide = comparison.select(
        *keys, "ds", _actual().alias("actual"), expr("yhat AS forecast")
    )
    long = wide.unpivot([*keys, "ds"], ["actual", "forecast"], "measure", "amount")
    month_columns = [
        expr(f"max(amount) FILTER (WHERE month = {month}) AS m{month:02d}")
        for month in range(1, 13)
    ]
    non_null = long.filter("amount IS NOT NULL").withColumn("month", F.month("ds"))
    return non_null.groupBy(*keys, "measure", year("ds").alias("year")).agg(
        *month_columns
    )


def calendar_month_shares(
    series: DataFrame, keys: Keys = (), amount_column: str = "y"
) -> DataFrame:
    """Return each calendar month's total and share across years; null share if the series sums to 0."""
    month_totals = (
        series.filter(isnotnull(amount_column))
        .groupBy(*keys, F.month("ds").alias("month"))
        .agg(
            month_name(F.min("ds")).alias("month_name"),
            F.sum(amount_column).alias("_sum"),
        )
    )
    month_sales = col("_sum").cast("double")
    share = try_divide(
        month_sales, F.sum("_sum").over(series_window(keys)).cast("double")
    )
    return month_totals.select(
        *keys,
        "month",
        "month_name",
        month_sales.alias("total_sales"),
        share.alias("share"),
    )


def regional_totals(comparison: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up a store-level comparison to monthly region and company totals."""
    grouped = with_region(comparison, stores).groupingSets(
        [["sales_region", "ds"], ["ds"]], "sales_region", "ds"
    )
    totals = grouped.agg(
        when(grouping("sales_region") == 1, "company")
        .otherwise("region")
        .alias("level"),
        total("y").alias("actual_sales"),
        F.sum("yhat").alias("forecast_sales"),
        F.sum(sales_variance()).alias("aligned_variance"),
        count("y").alias("actual_stores"),
        count("yhat").alias("forecast_stores"),
    )
    return totals.select("level", *totals.drop("level").columns)


def _actual() -> Column:
    return col("y").cast("double")


def _actual_and_forecast_columns() -> list[Column]:
    return [_actual().alias("actual_sales"), col("yhat").alias("forecast_sales")]
