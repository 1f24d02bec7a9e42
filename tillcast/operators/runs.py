"""Operators on forecast runs. A *run* is one series' forecast issued on a given date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    rank,
    row_number,
    sqrt,
    when,
)

from tillcast.functions.model_form import interval_z_score
from tillcast.functions.months import months_from
from tillcast.operators.keyed import Keys

RUN_VALUES = ("yhat", "yhat_lower", "yhat_upper", "trend", "yearly")
# A ratio to the trend is meaningless when the trend rounds to zero cents.
_MIN_TREND = 0.005


def horizon() -> Column:
    """Return the forecast horizon: 1 for the issue month, 2 for the next, <= 0 for past months."""
    return months_from("issued_on", "ds") + 1


def has_interval() -> Column:
    """Return whether both prediction interval bounds are non-null."""
    return expr("yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL")


def half_width() -> Column:
    """Return the prediction interval's half-width, or null if it is not positive."""
    return expr("if(yhat_upper > yhat_lower, (yhat_upper - yhat_lower) / 2, NULL)")


def get_latest_run(runs: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest run per series. Missing months are not backfilled from older runs."""
    return _filter_latest(runs, keys)


def get_effective_forecasts(runs: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest forecast as of month end for each series and month."""
    return _filter_latest(runs.filter(horizon() >= 1), [*keys, "ds"])


def aggregate_forecasts(
    forecasts: DataFrame, input_interval_width: float = 0.95
) -> DataFrame:
    """Sum forecasts across series by month, with yearly seasonality and an 80% interval.

    ``yearly`` remains a fraction of the trend. Errors are assumed independent across series, and
    input intervals are assumed to have ``input_interval_width`` coverage. A series without bounds
    has its variance imputed with the mean variance of the others.
    """
    stddev = expr("yhat_upper - yhat_lower") / (
        2 * interval_z_score(input_interval_width)
    )
    trend = F.sum("trend")
    monthly_df = forecasts.groupBy("ds").agg(
        count("*").alias("n_stores"),
        count(stddev).alias("n_banded"),
        F.sum("yhat").alias("yhat"),
        trend.alias("trend"),
        when(F.abs(trend) >= _MIN_TREND, expr("sum(trend * yearly)") / trend).alias(
            "yearly"
        ),
        sqrt(count("*") * avg(stddev * stddev)).alias("sd"),
    )
    yhat = col("yhat")
    margin = interval_z_score(0.8) * col("sd")
    return monthly_df.withColumns(
        {"lower_80": yhat - margin, "upper_80": yhat + margin}
    )


def build_revision_history(runs: DataFrame, keys: Keys) -> DataFrame:
    """Return each month's forecast versions with validity ranges and changes between versions."""
    window = Window.partitionBy(*keys, "ds").orderBy("issued_on")
    yhat = col("yhat")
    lower = lag("yhat_lower").over(window)
    upper = lag("yhat_upper").over(window)
    out_of_bounds = when(
        lower.isNotNull() & upper.isNotNull(), (yhat < lower) | (yhat > upper)
    )
    return runs.select(
        *keys,
        "ds",
        row_number().over(window).alias("version"),
        col("issued_on").alias("valid_from"),
        lead("issued_on").over(window).alias("valid_to"),
        yhat,
        (yhat - lag(yhat).over(window)).alias("revision"),
        out_of_bounds.alias("left_previous_band"),
    )


def merge_runs(current_df: DataFrame | None, runs: DataFrame, keys: Keys) -> DataFrame:
    """Upsert runs into a table of the latest forecast per series and month.

    The merge uses only min and max aggregates, so it is idempotent and order-independent.
    """
    df = runs.withColumn("first_issued_on", col("issued_on"))
    df = df.select(*keys, "ds", "issued_on", "first_issued_on", *RUN_VALUES)
    if current_df is not None:
        df = df.unionByName(current_df)
    return df.groupBy(*keys, "ds").agg(
        F.max("issued_on").alias("issued_on"),
        F.min("first_issued_on").alias("first_issued_on"),
        *(max_by(name, "issued_on").alias(name) for name in RUN_VALUES),
    )


def _filter_latest(runs: DataFrame, keys: Keys) -> DataFrame:
    """Keep the rows with the latest ``issued_on`` per key.

    Spark also applies the rank filter before the shuffle, which prunes older runs early.
    """
    recency_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("issued_on")))
    return runs.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
