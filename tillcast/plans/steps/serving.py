"""Individual serving steps, from saved models to the serving table and its KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.design import training_split
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict
from tillcast.operators import measures, serving
from tillcast.operators.runs import get_latest_run
from tillcast.operators.series import cast_amounts_to_double, monthly_series
from tillcast.plans import BY_SEGMENT, BY_STORE, inputs


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the serving columns from the saved models' forecasts."""
    forecast = predict(inputs.saved_models(spark, data_dir), BY_STORE)
    return serving.select_serving_columns(forecast, BY_STORE)


def rename_for_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the serving columns to their dashboard names."""
    return serving.with_serving_names(select_columns(spark, data_dir))


def actual_forecast_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join actuals and saved model predictions by store and month."""
    return cast_amounts_to_double(_join_actuals_and_forecast(spark, data_dir))


def label_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each published month as an actual or a forecast for the dashboard."""
    label = serving.row_type().alias("Type")
    return _join_actuals_and_forecast(spark, data_dir).select(*BY_STORE, "ds", label)


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models and build serving rows per customer segment without persisting intermediates."""
    series = monthly_series(inputs.order_lines(spark, data_dir), BY_SEGMENT)
    models = fit_models(training_split(series, BY_SEGMENT), BY_SEGMENT)
    return serving.build_serving_rows(series, predict(models, BY_SEGMENT), BY_SEGMENT)


def serving_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a serving table from each store's latest forecast run and read it back."""
    forecast = get_latest_run(inputs.forecast_runs(spark, data_dir), BY_STORE)
    table = inputs.create_scratch_table(spark, "serving")
    table.replace(
        serving.build_serving_rows(
            inputs.get_store_series(spark, data_dir), forecast, BY_STORE
        )
    )
    return table.read(spark)


def trend_and_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's trend and yearly seasonality by month, for the components chart."""
    chart_columns = ("Date", "Forecast_Trend", "Forecast_Yearly_Seasonality")
    return rename_for_serving(spark, data_dir).select(*BY_STORE, *chart_columns)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly forecast and prediction interval, for the uncertainty chart."""
    chart_columns = (
        "Date",
        "Forecasted_Sales",
        "Forecast_Lower_Bound",
        "Forecast_Upper_Bound",
    )
    return rename_for_serving(spark, data_dir).select(*BY_STORE, *chart_columns)


def total_actual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each store's published actuals."""
    return _select_kpis(spark, data_dir, "total_actual_sales")


def total_forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each store's published forecast, including historical months."""
    return _select_kpis(spark, data_dir, "total_forecast_sales")


def average_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean of each store's published forecast."""
    return _select_kpis(spark, data_dir, "average_monthly_forecast")


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's published forecast for the first month after its actuals."""
    return _select_kpis(spark, data_dir, "next_month", "next_month_forecast")


def yoy_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's forecast year-over-year growth from its last year of actuals."""
    return _select_kpis(spark, data_dir, "yoy_growth_forecast")


def _join_actuals_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast = select_columns(spark, data_dir).select(*BY_STORE, "ds", "yhat")
    return measures.compare_to_forecast(
        inputs.get_store_series(spark, data_dir), forecast, BY_STORE
    )


def _select_kpis(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    kpis_df = measures.compute_kpis(
        _join_actuals_and_forecast(spark, data_dir), BY_STORE
    )
    return kpis_df.select(*BY_STORE, *names)
