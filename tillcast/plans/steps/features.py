"""Individual feature engineering steps, from order lines to training and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.months import calendar_fields, iso_date
from tillcast.operators import features, series
from tillcast.plans import BY_STORE, inputs


def monthly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per store and month, omitting months without order lines."""
    return series.cast_amounts_to_double(inputs.get_store_totals(spark, data_dir))


def monthly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly totals, zero-filling gaps between its first and last month."""
    return series.cast_amounts_to_double(inputs.get_store_series(spark, data_dir))


def to_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide series in model input format: month ``ds`` and total ``y``."""
    return series.cast_amounts_to_double(
        series.monthly_series(inputs.order_lines(spark, data_dir))
    )


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month, last month and length of each store's series."""
    return series.series_extent(inputs.get_store_totals(spark, data_dir), BY_STORE)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's first 15 months with lag features, enough to populate every lag."""
    return series.first_months(lag_features(spark, data_dir), BY_STORE, 15)


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five months of each store's series."""
    return series.last_months(monthly_gap_fill(spark, data_dir), BY_STORE)


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ISO date string used in reports to each store's monthly series."""
    return monthly_gap_fill(spark, data_dir).withColumn("iso_date", iso_date(col("ds")))


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year to each store's monthly series."""
    return _with_calendar_field(spark, data_dir, "year")


def calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month number to each store's monthly series."""
    return _with_calendar_field(spark, data_dir, "month")


def calendar_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the quarter to each store's monthly series."""
    return _with_calendar_field(spark, data_dir, "quarter")


def calendar_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the English month name to each store's monthly series."""
    return _with_calendar_field(spark, data_dir, "month_name")


def calendar_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day of month to each store's series (always 1, as ``ds`` is the month start)."""
    return _with_calendar_field(spark, data_dir, "day_of_month")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sales lagged by 1, 3, 6 and 12 months to each store's monthly series."""
    return monthly_gap_fill(spark, data_dir).withColumns(
        features.lag_features(BY_STORE)
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's trailing 3- and 6-month means."""
    return _select_rolling_features(
        spark, data_dir, "rolling_mean_3_month", "rolling_mean_6_month"
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's trailing 3- and 6-month sample standard deviations."""
    return _select_rolling_features(
        spark, data_dir, "rolling_std_3_month", "rolling_std_6_month"
    )


def drop_warmup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each store's warm-up rows, which have at least one null lag feature."""
    return features.drop_warmup(lag_features(spark, data_dir))


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's rows before and after dropping the warm-up period."""
    audit = features.split_audit(inputs.get_store_totals(spark, data_dir), BY_STORE)
    counts = ("n_months AS n_before", "n_months - n_dropped AS n_after", "n_dropped")
    return audit.selectExpr(*BY_STORE, *counts)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each store's months as warm-up, training or test."""
    return series.cast_amounts_to_double(
        inputs.get_store_training_split(spark, data_dir)
    )


def feature_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 11 features and the target for each store's training and test months."""
    features_df = features.feature_table(
        inputs.get_store_series(spark, data_dir), BY_STORE
    )
    return features.features_and_target(features_df, BY_STORE)


def _with_calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return monthly_gap_fill(spark, data_dir).withColumn(
        name, calendar_fields("ds")[name]
    )


def _select_rolling_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    rolling_df = inputs.get_store_series(spark, data_dir).withColumns(
        features.rolling_features(BY_STORE)
    )
    return rolling_df.select(*BY_STORE, "ds", *names)
