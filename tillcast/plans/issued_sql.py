"""DuckDB SQL equivalents of the issued forecast plans."""

from tillcast.plans.dashboard_sql import COMPARISON_CTES
from tillcast.plans.inputs_sql import STORE_WINDOW

FORECAST_REVISIONS = """
SELECT store_id, ds, row_number() OVER w::INT AS version, issued_on AS valid_from,
    lead(issued_on) OVER w AS valid_to, yhat, yhat - lag(yhat) OVER w AS revision,
    if(lag(yhat_lower + yhat_upper) OVER w IS NULL, NULL,
        yhat NOT BETWEEN lag(yhat_lower) OVER w AND lag(yhat_upper) OVER w) AS left_previous_band
FROM forecast_runs WINDOW w AS (PARTITION BY store_id, ds ORDER BY issued_on)
"""

MERGE_FORECAST_RUNS = """
SELECT store_id, ds, issued_on, min(issued_on) OVER w AS first_issued_on, yhat, yhat_lower,
    yhat_upper, trend, yearly
FROM forecast_runs WINDOW w AS (PARTITION BY store_id, ds)
QUALIFY issued_on = max(issued_on) OVER w
"""

ACCURACY_BY_HORIZON = f"""{COMPARISON_CTES}
SELECT horizon, count(*) AS n_forecasts, avg(abs(yhat - y)) AS mae,
    sqrt(avg((yhat - y) ^ 2)) AS rmse, avg(yhat - y) AS bias,
    sum(abs(yhat - y)) / nullif(sum(abs(y)), 0) AS wape, count(yhat_lower + yhat_upper) AS n_banded,
    count(*) FILTER (y BETWEEN yhat_lower AND yhat_upper) / nullif(n_banded, 0) AS coverage
FROM runs JOIN series USING (store_id, ds) WHERE horizon >= 1 GROUP BY horizon
"""

FORECAST_SKILL_BY_STORE = f"""{COMPARISON_CTES},
lagged AS (SELECT *, lag(y, 12) OVER w AS year_ago FROM series {STORE_WINDOW})
SELECT store_id, count(*)::INT AS n_months, avg(abs(y - yhat)) AS model_mae,
    avg(abs(y - year_ago)) AS naive_mae, model_mae / nullif(naive_mae, 0) AS relative_mae
FROM lagged JOIN standing USING (store_id, ds) WHERE place > 12 GROUP BY store_id
"""

BAND_BREACHES = f"""{COMPARISON_CTES}
SELECT store_id, ds, issued_on, y, yhat, if(y < yhat_lower, 'below', 'above') AS direction,
    abs(y - if(y < yhat_lower, yhat_lower, yhat_upper)) AS excess
FROM series JOIN standing USING (store_id, ds)
WHERE yhat_lower + yhat_upper IS NOT NULL AND y NOT BETWEEN yhat_lower AND yhat_upper
"""

OVERFORECAST_STREAKS = f"""{COMPARISON_CTES},
broken AS (
    SELECT *, count_if((yhat > y) IS NOT TRUE) OVER w AS breaks FROM compared {STORE_WINDOW}
)
SELECT store_id, min(ds) AS first_month, max(ds) AS last_month, count(*)::INT AS n_months,
    sum(yhat - y) AS shortfall, bool_or(ds = broken.last_month) AS ongoing
FROM broken WHERE yhat > y GROUP BY store_id, breaks HAVING count(*) >= 3
"""

VARIANCE_ROOT_CAUSE = f"""{COMPARISON_CTES},
worst AS (
    SELECT store_id, ds, yhat FROM series JOIN latest USING (store_id, ds)
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY round(abs(y - yhat), 4) DESC, ds) = 1
),
selling AS (SELECT store_id, sum(sales) AS whole FROM lines GROUP BY store_id HAVING whole > 0)
SELECT store_id, category, worst.ds, sum(if(lines.ds = worst.ds, sales, 0))::DOUBLE AS actual_sales,
    yhat * sum(sales)::DOUBLE / whole::DOUBLE AS expected_sales,
    actual_sales - expected_sales AS contribution
FROM lines JOIN worst USING (store_id) JOIN selling USING (store_id)
GROUP BY store_id, category, worst.ds, yhat, whole
"""

FORECAST_CATEGORY_ALLOCATION = f"""{COMPARISON_CTES},
kept AS (
    SELECT store_id, category, last_month, sum(sales)::DOUBLE AS sold
    FROM lines JOIN spans USING (store_id) WHERE ds > last_month - INTERVAL 1 YEAR
    GROUP BY ALL HAVING sold > 0
),
shares AS (SELECT *, sold / sum(sold) OVER (PARTITION BY store_id) AS share FROM kept)
SELECT store_id, category, ds, share, yhat * share AS allocated_sales
FROM shares JOIN latest USING (store_id) WHERE ds > last_month
"""

CALIBRATED_FORECAST_BANDS = f"""{COMPARISON_CTES},
banded AS (
    SELECT *, (yhat_upper - yhat_lower) / 2 AS half_width FROM runs
    WHERE half_width > 0 AND horizon >= 1
),
factors AS (
    SELECT horizon, list_sort(list(abs(y - yhat) / half_width))[(19 * count(*) + 19) // 20] AS found
    FROM banded JOIN series USING (store_id, ds) GROUP BY horizon
)
SELECT store_id, ds, horizon, yhat, coalesce(found, 1) AS factor,
    yhat - factor * half_width AS calibrated_lower, yhat + factor * half_width AS calibrated_upper
FROM banded SEMI JOIN latest USING (store_id, issued_on) ANTI JOIN series USING (store_id, ds)
    LEFT JOIN factors USING (horizon)
"""
