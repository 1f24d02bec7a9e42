"""DuckDB SQL equivalents of the saved model plans."""

from tillcast.plans.inputs_sql import (
    ERROR_METRICS,
    MODELS_CTES,
    SERVING_FORECAST_COLUMNS,
    STORE_SERIES_CTES,
    predictions,
)

PUBLISH_SERVING_TABLE = f"""
WITH {STORE_SERIES_CTES}, {predictions(24)}
SELECT store_id, {SERVING_FORECAST_COLUMNS}, y AS Actual_Sales,
    if(y IS NULL, 'Forecast', 'Actual') AS "Type"
FROM series FULL JOIN predicted USING (store_id, ds)
"""

SAVED_MODEL_CHECK = f"""
WITH {MODELS_CTES}
SELECT store_id, coalesce(verdict, 'missing') AS verdict
FROM stores FULL JOIN checked USING (store_id)
"""

SAVED_MODEL_SUMMARY = f"""
WITH {predictions(12)},
swings AS (
    SELECT store_id, max(yearly) - min(yearly) AS yearly_swing
    FROM predicted WHERE is_future GROUP BY store_id
)
SELECT store_id, unnest(seasonalities[1]), len(changepoints)::INT AS n_changepoints,
    len([d FOR d IN delta IF d != 0])::INT AS active_changepoints,
    y_scale * (k + coalesce(list_sum(delta), 0)) / (train_end - train_start) AS daily_slope,
    yearly_swing
FROM usable JOIN swings USING (store_id)
"""

SAVED_MODEL_HOLDOUT_ERRORS = f"""
WITH {STORE_SERIES_CTES}, {predictions(12)}
SELECT store_id, count(y)::INT AS n_test, {ERROR_METRICS}
FROM predicted LEFT JOIN series USING (store_id, ds) WHERE is_future GROUP BY store_id
"""

FORECAST_OVERLAY = f"""
WITH {STORE_SERIES_CTES}, {predictions(12)}
SELECT store_id, ds, yhat, yhat_lower, yhat_upper, y,
    if(y IS NULL, NULL, if(is_future, 'test', 'train')) AS split
FROM predicted LEFT JOIN series USING (store_id, ds)
"""

FORECAST_DEEP_DIVE = f"""
WITH {predictions(24)}
SELECT store_id, ds, is_future, trend, yearly, extra, yhat, yhat - 1.281552 * sd AS lower_80,
    yhat + 1.281552 * sd AS upper_80
FROM predicted
"""
