"""DuckDB SQL equivalents of the model steps that do not require fitting."""

from tillcast.plans.inputs_sql import (
    ERROR_METRICS,
    MODELS_CTES,
    STORE_SERIES_CTES,
    predictions,
)
from tillcast.plans.series_sql import CALENDAR_COLUMNS


def _build_prediction_query(columns: str) -> str:
    return f"WITH {predictions(24)} SELECT store_id, ds, {columns} FROM predicted"


FUTURE_FRAME = _build_prediction_query(f"is_future, {CALENDAR_COLUMNS}")
STANDARDIZED_REGRESSORS = _build_prediction_query("year_z, month_z, quarter_z")
FOURIER_SEASONALITY = _build_prediction_query(
    "flatten([[sin(j * a), cos(j * a)] FOR j IN generate_series(1, harmonics)]) AS fourier"
)
FORECAST_PREDICT = _build_prediction_query("yhat")
FORECAST_INTERVALS = _build_prediction_query("yhat_lower, yhat_upper")
FORECAST_COMPONENTS = _build_prediction_query("trend, yearly, extra")

MODEL_LOAD = "SELECT * FROM saved_models"
MODEL_SAVE = f"WITH {MODELS_CTES} SELECT * FROM usable"
MODEL_SUMMARY = (
    "SELECT store_id, unnest(seasonalities, recursive := true) FROM saved_models"
)

_HOLDOUT_CTES = f"WITH {STORE_SERIES_CTES}, {predictions(24)}, tested AS (FROM series WHERE split = 'test')"

HOLDOUT_SEMI_JOIN = f"""{_HOLDOUT_CTES}
SELECT store_id, ds, yhat FROM predicted SEMI JOIN tested USING (store_id, ds)
"""

EVALUATION_LEFT_JOIN = f"""{_HOLDOUT_CTES}
SELECT store_id, ds, y, yhat FROM tested LEFT JOIN predicted USING (store_id, ds)
"""

_ERROR_METRICS_QUERY = (
    f"SELECT store_id, {ERROR_METRICS} FROM ({EVALUATION_LEFT_JOIN}) GROUP BY store_id"
)

FORECAST_MAE = f"SELECT store_id, mae FROM ({_ERROR_METRICS_QUERY})"
FORECAST_MSE = f"SELECT store_id, mse FROM ({_ERROR_METRICS_QUERY})"
FORECAST_RMSE = f"SELECT store_id, rmse FROM ({_ERROR_METRICS_QUERY})"
