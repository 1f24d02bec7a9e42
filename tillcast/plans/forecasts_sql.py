"""DuckDB reference queries for the forecast plans that need no model fitting."""

from tillcast.plans.inputs_sql import (
    ERROR_METRICS,
    STORE_WINDOW,
    STORE_SERIES_CTES,
    predictions,
)

_HISTORIES_CTE = """
histories AS (
    SELECT store_id, last_month, n_months AS n, list(y ORDER BY ds) AS ys
    FROM series WHERE n_months >= 24 GROUP BY ALL
)"""

BASELINE_BACKTEST = f"""
WITH {STORE_SERIES_CTES}, {_HISTORIES_CTE},
tested AS (SELECT *, unnest(generate_series(n - 11, n)) AS i FROM histories),
rivals AS (
    SELECT store_id, ys[i] AS y, unnest(['seasonal_naive', 'last_value', 'mean_3']) AS method,
        unnest([ys[i - 12], ys[n - 12], list_avg(ys[n - 14:n - 12])]) AS yhat
    FROM tested
)
SELECT store_id, method, {ERROR_METRICS} FROM rivals GROUP BY ALL
"""

SMOOTHING_FORECAST = f"""
WITH RECURSIVE {STORE_SERIES_CTES}, {_HISTORIES_CTE},
started AS (SELECT *, list_avg(ys[1:12]) AS level FROM histories),
states AS (
    SELECT *, (list_avg(ys[13:24]) - level) / 12 AS slope, [y - level FOR y IN ys[1:12]] AS s,
        13 AS i
    FROM started
    UNION ALL
    SELECT store_id, last_month, n, ys, 0.2 * (ys[i] - s[i - 12]) + 0.8 * (level + slope) AS risen,
        0.05 * (risen - level) + 0.95 * slope,
        list_append(s, 0.3 * (ys[i] - level - slope) + 0.7 * s[i - 12]), i + 1
    FROM states WHERE i <= n
),
ahead AS (SELECT *, unnest(generate_series(1, 12))::INT AS horizon FROM states WHERE i > n)
SELECT store_id, horizon, (last_month + to_months(horizon))::DATE AS ds,
    level + horizon * slope + s[n + horizon - 12] AS yhat
FROM ahead
"""

SHORT_SERIES_FALLBACK = f"""
WITH {STORE_SERIES_CTES},
company_months AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds FROM totals
),
weights AS (
    SELECT month(ds) AS month, coalesce(sum(amount), 0)::DOUBLE / count(DISTINCT ds) AS weight
    FROM company_months LEFT JOIN totals USING (ds) GROUP BY ALL
),
levels AS (
    SELECT store_id, n_months, last_month,
        sum(amount)::DOUBLE / if(sum(weight) > 0, sum(weight), NULL) AS level
    FROM series JOIN weights ON month = month(ds) WHERE n_months < 26 GROUP BY ALL
),
ahead AS (
    SELECT *, (last_month + to_months(unnest(generate_series(1, 12))::INT))::DATE AS ds FROM levels
)
SELECT store_id, ds, n_months, level * coalesce(weight, 0) AS yhat
FROM ahead LEFT JOIN weights ON month = month(ds)
"""

CHAMPION_FORECAST = f"""
WITH {STORE_SERIES_CTES}, {predictions(120)},
last_year AS (
    SELECT *, lag(y, 12) OVER w AS naive FROM series WHERE n_months >= 24 {STORE_WINDOW}
    QUALIFY place > n_months - 12
),
tried AS (
    SELECT store_id, (ds + INTERVAL 1 YEAR)::DATE AS ds, y AS naive,
        avg(abs(y - last_year.naive)) FILTER (is_future) OVER whole
            - avg(abs(y - yhat)) FILTER (is_future) OVER whole > 0.0001 AS model_wins
    FROM last_year LEFT JOIN predicted USING (store_id, ds) WINDOW whole AS (PARTITION BY store_id)
)
SELECT store_id, ds, if(model_wins, 'model', 'seasonal_naive') AS method,
    if(model_wins, yhat, naive) AS yhat
FROM tried LEFT JOIN predicted USING (store_id, ds)
"""
