"""Exploratory diagnostics for monthly series: growth, seasonality, autocorrelation and sparsity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    first,
    lead,
    row_number,
    stddev_pop,
    try_divide,
    when,
    year,
)

from tillcast.functions.months import month_number
from tillcast.operators.features import (
    LAGS,
    TEST_MONTHS,
    WARMUP_MONTHS,
    lagged,
    rolling_mean,
)
from tillcast.operators.keyed import Keys, ordered_series_window, spread, series_window
from tillcast.operators.series import with_extent

# Minimum series length that leaves the two training months needed to fit a trend.
MIN_MODEL_MONTHS = WARMUP_MONTHS + 2 + TEST_MONTHS
# Separating yearly seasonality from trend requires at least two full years.
MIN_SEASONAL_MONTHS = 24


def compute_growth_metrics(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute year-over-year growth, a three-month rolling mean and the year-to-date total."""
    y = col("y").cast("double")
    year_ago = lagged(keys, 12)
    ytd_window = Window.partitionBy(*keys, year("ds")).orderBy("ds")
    return series.select(
        *keys,
        "ds",
        y.alias("y"),
        year_ago.alias("year_ago"),
        (try_divide(y, year_ago) - 1).alias("yoy_growth"),
        rolling_mean(keys, 3).alias("mean_3_month"),
        F.sum("y").over(ytd_window).cast("double").alias("year_to_date"),
    )


def decompose(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Apply classical multiplicative decomposition: ``y = trend * seasonal_index * remainder``.

    The trend is the centred 2x12 moving average. A series' seasonal index is null unless every
    calendar month has a positive trend at least once.
    """
    ordered_window = ordered_series_window(keys)
    full_window = series_window(keys)
    endpoint_sum = F.lag("y", 6).over(ordered_window) + lead("y", 6).over(
        ordered_window
    )
    weighted_sum = 2 * F.sum("y").over(ordered_window.rowsBetween(-5, 5)) + endpoint_sum
    y = col("y")
    trend = col("trend")
    index = col("seasonal_index")
    with_trend = (
        with_extent(series, keys)
        .filter(col("n_months") >= MIN_SEASONAL_MONTHS)
        .withColumns({"trend": weighted_sum.cast("double") / 24, "y": y.cast("double")})
    )
    ratio = avg(when(trend > 0, y / trend)).over(
        Window.partitionBy(*keys, F.month("ds"))
    )
    # The first twelve months contain each calendar month's ratio exactly once.
    first_year_ratio = when(col("ds") < add_months("first_month", 12), col("_ratio"))
    mean_ratio = avg(first_year_ratio).over(full_window)
    has_index = (count(first_year_ratio).over(full_window) == 12) & (mean_ratio > 0)
    return (
        with_trend.withColumn("_ratio", ratio)
        .withColumn("seasonal_index", when(has_index, col("_ratio") / mean_ratio))
        .withColumn("remainder", when((trend > 0) & (index > 0), y / (trend * index)))
        .select(*keys, "ds", "y", "trend", "seasonal_index", "remainder")
    )


def autocorrelations(
    series: DataFrame, keys: Keys = (), lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute Pearson autocorrelation per lag; null if under 3 pairs or either side is constant."""
    lag_cols = {str(lag): lagged(keys, lag) for lag in lags}
    pairs = series.withColumns(lag_cols).unpivot(
        [*keys, "y"], list(lag_cols), "lag_months", "then"
    )
    y_lag = col("then")
    y = when(y_lag.isNotNull(), col("y").cast("double"))
    n_pairs = count(y_lag).cast("int")
    is_defined = (n_pairs >= 3) & (F.min(y) < F.max(y)) & (F.min(y_lag) < F.max(y_lag))
    correlation = try_divide(covar_pop(y, y_lag), stddev_pop(y) * stddev_pop(y_lag))
    return pairs.groupBy(*keys, col("lag_months").cast("int").alias("lag_months")).agg(
        n_pairs.alias("n_pairs"), when(is_defined, correlation).alias("correlation")
    )


def profile_sparsity(totals: DataFrame, keys: Keys = ()) -> DataFrame:
    """Profile the length and sparsity of each series.

    Runs of zeros are measured as distances between observed months. This avoids gap-filling sparse
    series, whose missing months far outnumber the observed ones.

    Sparse data has nearly as many series as rows, so a groupBy would hold most of a task's rows in
    hash tables in addition to the sort. Windows reuse that sort to aggregate one series at a time.
    """
    ordered_window = ordered_series_window(keys)
    full_window = series_window(keys)
    month = month_number("ds")
    is_active = col("y") != 0
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    last_active = coalesce(
        F.max(when(is_active, month)).over(preceding_window),
        first(month).over(ordered_window) - 1,
    )
    zero_runs = spread(totals, keys).withColumns(
        {
            "_zero_run": month - last_active - is_active.cast("int"),
            "_seq": row_number().over(ordered_window),
        }
    )
    n_active = count_if(is_active).over(full_window)
    metrics = {
        "active_months": n_active.cast("int"),
        "longest_zero_run": F.max("_zero_run").over(full_window),
        "mean_active_sales": try_divide(
            F.sum("y").over(full_window).cast("double"), n_active
        ),
    }
    long_enough = (col("n_months") >= MIN_MODEL_MONTHS).alias("long_enough")
    summaries = with_extent(zero_runs.withColumns(metrics), keys).filter("_seq = 1")
    return summaries.select(*keys, "n_months", *metrics, long_enough)
