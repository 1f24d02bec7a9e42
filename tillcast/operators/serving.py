"""Build the actual-versus-forecast serving table for the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tillcast.functions.aggregates import TOTAL_TYPE
from tillcast.operators.keyed import Keys, full_outer_join_by_month
from tillcast.operators.series import cast_amounts_to_double

# Maps internal column names to dashboard column names, in table order.
SERVING_NAMES = {
    "ds": "Date",
    "yhat": "Forecasted_Sales",
    "yhat_lower": "Forecast_Lower_Bound",
    "yhat_upper": "Forecast_Upper_Bound",
    "trend": "Forecast_Trend",
    "yearly": "Forecast_Yearly_Seasonality",
    "y": "Actual_Sales",
}


def row_type() -> Column:
    """Label a row ``Actual`` if ``y`` is non-null (even if zero-filled), otherwise ``Forecast``."""
    return when(isnull("y"), "Forecast").otherwise("Actual")


def select_serving_columns(df: DataFrame, keys: Keys = ()) -> DataFrame:
    """Select the keys and any dashboard columns present in the input."""
    return df.select(*keys, *(name for name in SERVING_NAMES if name in df.columns))


def with_serving_names(df: DataFrame) -> DataFrame:
    """Rename series and forecast columns to their dashboard names."""
    return df.withColumnsRenamed(SERVING_NAMES)


def build_serving_rows(
    series: DataFrame, forecast: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Full outer join actuals and forecasts into one labelled row per series and month."""
    actuals = cast_amounts_to_double(series.select(*keys, "ds", "y"))
    joined_df = full_outer_join_by_month(
        select_serving_columns(forecast, keys), actuals, keys
    )
    return with_serving_names(joined_df.withColumn("Type", row_type()))


def from_serving(serving_df: DataFrame) -> DataFrame:
    """Convert a serving table to the `tillcast.operators.measures` schema, with decimal actuals."""
    renamed_df = serving_df.withColumnsRenamed(
        {alias: name for name, alias in SERVING_NAMES.items()}
    )
    return renamed_df.drop("Type").withColumn("y", col("y").cast(TOTAL_TYPE))
