"""DuckDB reference queries for the dashboard plans."""

from tillcast.plans.inputs_sql import (
    KPI_AGGREGATES,
    RUNS_CTES,
    STORE_SERIES_CTES,
    build_comparison_ctes,
    build_series_ctes,
)

COMPARISON_CTES = (
    f"WITH {STORE_SERIES_CTES}, {RUNS_CTES}, {build_comparison_ctes('latest')}"
)

COMPANY_DASHBOARD_REFRESH = f"""
WITH {build_series_ctes()}, {RUNS_CTES},
forecast AS (SELECT ds, sum(yhat) AS yhat FROM latest GROUP BY ds),
compared AS (
    SELECT ds, amount, y, yhat, max(last_month) OVER () AS last_month
    FROM series FULL JOIN forecast USING (ds)
)
SELECT total_actual_sales, total_forecast_sales, average_monthly_forecast, headline_variance,
    if(last_actual_month IS NULL, NULL, next_month_forecast) AS next_month_forecast,
    yoy_growth_forecast
FROM (SELECT {KPI_AGGREGATES} FROM compared)
"""

COMPANY_FORECAST_PAGE = f"""
WITH {RUNS_CTES}
SELECT *, yhat - 1.281552 * sd AS lower_80, yhat + 1.281552 * sd AS upper_80
FROM (
    SELECT ds, count(*) AS n_stores, count(yhat_upper - yhat_lower) AS n_banded,
        sum(yhat) AS yhat, sum(trend) AS trend,
        if(abs(sum(trend)) < 0.005, NULL, sum(trend * yearly) / sum(trend)) AS yearly,
        sqrt(count(*) * avg(((yhat_upper - yhat_lower) / (2 * 1.959964)) ^ 2)) AS sd
    FROM latest GROUP BY ds
)
"""

EXECUTIVE_SUMMARY = f"""{COMPARISON_CTES}
SELECT store_id, total_actual_sales, total_forecast_sales, last_actual_month, yoy_growth_forecast
FROM figures
"""

FORECAST_OUTLOOK = f"""{COMPARISON_CTES}
SELECT store_id, forecast_months, average_monthly_forecast, next_month, next_month_forecast
FROM figures SEMI JOIN latest USING (store_id)
"""

SALES_FORECAST_VARIANCE = f"""{COMPARISON_CTES}
SELECT store_id, headline_variance, shared_months, aligned_variance FROM figures
"""

MONTHLY_SALES_PERFORMANCE = f"""{COMPARISON_CTES}
SELECT store_id, ds, if(y IS NULL, 'Forecast', 'Actual') AS row_type, coalesce(y, yhat) AS amount
FROM compared
"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"sum(y) FILTER (month(ds) = {month}) AS m{month:02d}" for month in range(1, 13)
)

MONTHLY_SALES_BY_YEAR = f"""{COMPARISON_CTES},
measured AS (
    SELECT store_id, 'actual' AS measure, ds, y FROM series
    UNION ALL SELECT store_id, 'forecast', ds, yhat FROM latest
)
SELECT store_id, measure, year(ds)::INT AS year, {_MONTH_PIVOT_COLUMNS} FROM measured GROUP BY ALL
"""

MONTH_OF_YEAR_SHARE = f"""
WITH {STORE_SERIES_CTES}
SELECT store_id, month(ds)::INT AS month, monthname(ds) AS month_name,
    sum(amount)::DOUBLE AS total_sales,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY store_id), 0)::DOUBLE AS share
FROM series GROUP BY 1, 2, 3
"""

MONTHLY_ACTUAL_VS_FORECAST = f"""{COMPARISON_CTES}
SELECT store_id, ds, y AS actual_sales, yhat AS forecast_sales, yhat > y AS forecast_higher
FROM compared
"""

MONTHLY_VARIANCE_SUMMARY = f"""{COMPARISON_CTES}
SELECT store_id, ds, y AS actual_sales, yhat AS forecast_sales, y - yhat AS sales_variance,
    row_number() OVER (PARTITION BY store_id ORDER BY round(abs(y - yhat), 4) DESC, ds)::INT
        AS variance_rank
FROM series JOIN latest USING (store_id, ds)
"""

_ROLLUP_AGGREGATES = """sum(amount)::DOUBLE AS actual_sales, sum(yhat) AS forecast_sales,
    sum(y - yhat) AS aligned_variance, count(y) AS actual_stores, count(yhat) AS forecast_stores"""

REGION_ROLLUP = f"""{COMPARISON_CTES}
SELECT 'region' AS level, sales_region, ds, {_ROLLUP_AGGREGATES}
FROM compared LEFT JOIN stores USING (store_id) GROUP BY sales_region, ds
UNION ALL SELECT 'company', NULL, ds, {_ROLLUP_AGGREGATES} FROM compared GROUP BY ds
"""
