"""Calendar, lag and rolling features for monthly series, with a time-based train/test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    least,
    lit,
    row_number,
    stddev_samp,
    when,
)

from tillcast.functions.aggregates import sum_amounts
from tillcast.functions.months import (
    CALENDAR_REGRESSORS,
    calendar_fields,
    iso_date,
    months_from,
)
from tillcast.operators.keyed import Keys, ordered_series_window
from tillcast.operators.series import (
    cast_amounts_to_double,
    monthly_series,
    series_extent,
)

# Lags and rolling windows of the feature table, in months.
LAGS = (1, 3, 6, 12)
WINDOWS = (3, 6)
# A series' first months are only used to compute lags; its last months are held out for testing.
WARMUP_MONTHS = 12
TEST_MONTHS = 12
TARGET = "total_monthly_sales"


def lagged(keys: Keys, months: int) -> Column:
    """Return ``y`` lagged by ``months`` in a gap-free series, or null before the series starts."""
    return lag("y", months).over(ordered_series_window(keys)).cast("double")


def rolling_mean(keys: Keys, months: int, ending: int = 0) -> Column:
    """Average ``y`` over ``months`` ending ``ending`` months ago; null until the window is full."""
    frame = ordered_series_window(keys).rowsBetween(1 - months - ending, -ending)
    return when(
        _has_full_window(keys, months + ending),
        F.sum("y").over(frame).cast("double") / months,
    )


def rolling_std(keys: Keys, months: int, ending: int = 0) -> Column:
    """Return the sample standard deviation of ``y`` over the same window as `rolling_mean`."""
    frame = ordered_series_window(keys).rowsBetween(1 - months - ending, -ending)
    stddev = stddev_samp(col("y").cast("double")).over(frame)
    return when(_has_full_window(keys, months + ending), stddev)


def lag_features(keys: Keys, lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Return the lag feature columns, keyed by name."""
    return {f"lag_{months}_month_sales": lagged(keys, months) for months in lags}


def rolling_features(
    keys: Keys, windows: Sequence[int] = WINDOWS, ending: int = 0
) -> dict[str, Column]:
    """Return the rolling feature columns, keyed by name.

    By default each window includes the current month, which leaks the target. Pass ``ending=1``
    for features that are safe to use for prediction.
    """
    return {
        f"rolling_{name}_{months}_month": statistic(keys, months, ending)
        for months in windows
        for name, statistic in (("mean", rolling_mean), ("std", rolling_std))
    }


def feature_names(features: DataFrame) -> list[str]:
    """Return the model input column names, excluding keys, the target and descriptive fields."""
    return [
        name
        for name in features.columns
        if name in CALENDAR_REGRESSORS or name.startswith(("lag_", "rolling_"))
    ]


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop the first months of each series, where at least one feature is still null."""
    return features.dropna(subset=feature_names(features))


def split_label(
    keys: Keys, test_months: int = TEST_MONTHS, warmup_months: int = 0
) -> Column:
    """Label each month as ``warmup``, ``train`` or ``test``.

    Warm-up months come first. The last ``test_months`` of the rest, or all if there are fewer,
    are the test set.
    """
    window_spec = ordered_series_window(keys)
    return (
        when(row_number().over(window_spec) <= warmup_months, "warmup")
        .when(lead("ds", test_months).over(window_spec).isNull(), "test")
        .otherwise("train")
    )


def feature_table(
    series: DataFrame,
    keys: Keys = (),
    test_months: int = TEST_MONTHS,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    windows_ending: int = 0,
) -> DataFrame:
    """Build the target, features and split label, keeping only months with no missing features."""
    columns = {
        TARGET: col("y").cast("double"),
        **calendar_fields("ds"),
        **lag_features(keys, lags),
        **rolling_features(keys, windows, windows_ending),
        "split": split_label(keys, test_months),
    }
    return drop_warmup(series.withColumns(columns).select(*keys, "ds", *columns))


def features_and_target(features: DataFrame, keys: Keys = ()) -> DataFrame:
    """Select the keys, month, split label, model inputs and target from a feature table."""
    return features.select(*keys, "ds", "split", *feature_names(features), TARGET)


def split_audit(
    totals: DataFrame,
    keys: Keys = (),
    test_months: int = TEST_MONTHS,
    warmup_months: int = WARMUP_MONTHS,
) -> DataFrame:
    """Report each series' date range, dropped warm-up months, and training and test periods."""
    n_months = col("n_months")
    n_dropped = least(n_months, lit(warmup_months))
    n_test = least(n_months - n_dropped, lit(test_months))

    def build_period_columns(name: str, offset: Column, length: Column) -> list[Column]:
        bounds = {"start": offset, "end": offset + length - 1}
        dates = [
            when(length > 0, iso_date(add_months("first_month", month_offset))).alias(
                f"{name}_{bound}"
            )
            for bound, month_offset in bounds.items()
        ]
        return [length.alias(f"n_{name}"), *dates]

    return series_extent(totals, keys).select(
        *keys,
        *(iso_date(col(name)).alias(name) for name in ("first_month", "last_month")),
        n_months,
        n_dropped.alias("n_dropped"),
        *build_period_columns("train", n_dropped, n_months - n_dropped - n_test),
        *build_period_columns("test", n_months - n_test, n_test),
    )


def point_in_time_features(
    order_lines: DataFrame, keys: Keys = (), lags: Sequence[int] = LAGS, window: int = 3
) -> DataFrame:
    """Compute lags and a trailing mean from order lines loaded by the end of each month's first day.

    A single pass computes each month's as-of total for every later month that references it, which
    avoids joining order lines to months.
    """
    offsets = sorted({*lags, *range(1, window + 1)})
    as_of_totals = {
        f"_after_{n}": sum_amounts(f"if(_delay <= {n}, sales, 0)") for n in offsets
    }
    # Months from the order month to the first month start at which the line is available.
    delay = months_from("order_date", date_sub("loaded_at", 1)) + 1
    window_spec = ordered_series_window(keys)
    as_of_lags = {
        n: coalesce(lag(f"_after_{n}", n).over(window_spec), lit(0)) for n in offsets
    }
    trailing_sum = sum(as_of_lags[n] for n in range(1, window + 1))
    features = monthly_series(
        order_lines.withColumn("_delay", delay), keys, **as_of_totals
    ).select(
        *keys,
        "ds",
        "y",
        *(as_of_lags[n].alias(f"known_lag_{n}") for n in lags),
        (trailing_sum.cast("double") / window).alias(f"known_mean_{window}"),
        _has_full_window(keys, offsets[-1] + 1).alias("_complete"),
    )
    return cast_amounts_to_double(features.filter("_complete").drop("_complete"))


def _has_full_window(keys: Keys, months: int) -> Column:
    return row_number().over(ordered_series_window(keys)) >= months
