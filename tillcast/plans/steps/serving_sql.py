"""DuckDB SQL equivalents of the serving steps that do not require fitting."""

from tillcast.plans.inputs_sql import (
    RUNS_CTES,
    SERVING_FORECAST_COLUMNS,
    STORE_SERIES_CTES,
    build_comparison_ctes,
    predictions,
)

_COMPARISON_CTES = (
    f"WITH {STORE_SERIES_CTES}, {predictions(24)}, {build_comparison_ctes('predicted')}"
)

SELECT_COLUMNS = f"""{_COMPARISON_CTES}
SELECT store_id, ds, yhat, yhat_lower, yhat_upper, trend, yearly FROM predicted
"""

RENAME_FOR_SERVING = (
    f"{_COMPARISON_CTES} SELECT store_id, {SERVING_FORECAST_COLUMNS} FROM predicted"
)

ACTUAL_FORECAST_OUTER_JOIN = (
    f"{_COMPARISON_CTES} SELECT store_id, ds, y, yhat FROM compared"
)

LABEL_ACTUAL_FORECAST = f"""{_COMPARISON_CTES}
SELECT store_id, ds, if(y IS NULL, 'Forecast', 'Actual') AS "Type" FROM compared
"""

SERVING_TABLE_SINK = f"""
WITH {STORE_SERIES_CTES}, {RUNS_CTES}
SELECT store_id, {SERVING_FORECAST_COLUMNS}, y AS Actual_Sales,
    if(y IS NULL, 'Forecast', 'Actual') AS "Type"
FROM series FULL JOIN latest USING (store_id, ds)
"""

TREND_AND_SEASONALITY = f"""
SELECT store_id, "Date", Forecast_Trend, Forecast_Yearly_Seasonality FROM ({RENAME_FOR_SERVING})
"""

FORECAST_BAND = f"""
SELECT * EXCLUDE (Forecast_Trend, Forecast_Yearly_Seasonality) FROM ({RENAME_FOR_SERVING})
"""

TOTAL_ACTUAL_SALES = (
    f"{_COMPARISON_CTES} SELECT store_id, total_actual_sales FROM figures"
)
TOTAL_FORECAST_SALES = (
    f"{_COMPARISON_CTES} SELECT store_id, total_forecast_sales FROM figures"
)
AVERAGE_MONTHLY_FORECAST = (
    f"{_COMPARISON_CTES} SELECT store_id, average_monthly_forecast FROM figures"
)
NEXT_MONTH_FORECAST = (
    f"{_COMPARISON_CTES} SELECT store_id, next_month, next_month_forecast FROM figures"
)
YOY_GROWTH_FORECAST = (
    f"{_COMPARISON_CTES} SELECT store_id, yoy_growth_forecast FROM figures"
)
