"""DuckDB SQL queries that reproduce the final results of the streaming plans."""

from tillcast.plans.inputs_sql import (
    EXPORTS_CTES,
    FEED_CTES,
    STORE_WINDOW,
    RUNS_CTES,
    STORE_SERIES_CTES,
)

STREAM_INGEST_EXPORTS = f"""
WITH {EXPORTS_CTES}
SELECT value['store_no'] AS store_no, date_trunc('month', order_date)::DATE AS ds,
    count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
    sum(coalesce(amount, 0))::DOUBLE AS total_sales
FROM records WHERE order_date IS NOT NULL GROUP BY ALL
"""

STREAM_CLEAN_FEED = f"""
WITH {FEED_CTES}
SELECT DISTINCT delivery_id, sent_at, row_id, store_id, product_id, ordered_at AS order_date,
    coalesce(amount, 0) AS sales, amount IS NULL AS amount_filled
FROM messages WHERE ordered_at IS NOT NULL
"""

STREAM_CORRECTED_TOTALS = f"""
WITH {FEED_CTES}
SELECT store_id, ds, count(*) AS n_lines, sum(sales)::DOUBLE AS total_sales
FROM winners GROUP BY ALL
"""

STREAM_FORECAST_PACING = f"""
WITH {FEED_CTES}, {RUNS_CTES},
running AS (
    SELECT *, sum(sales) OVER (PARTITION BY store_id, ds ORDER BY order_date::DATE) AS by_then
    FROM winners
)
SELECT store_id, ds, sum(sales)::DOUBLE AS sales_to_date, yhat,
    sales_to_date / if(yhat > 0, yhat, NULL) AS attainment,
    min(order_date::DATE) FILTER (by_then::DOUBLE >= yhat) AS reached_on
FROM running JOIN latest USING (store_id, ds) WHERE horizon >= 1 GROUP BY store_id, ds, yhat
"""

STREAM_FEED_QUALITY = f"""
WITH {FEED_CTES}
SELECT sent_at::DATE AS sent_day, count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries,
    count(DISTINCT delivery_id) FILTER (ordered_at IS NULL) AS bad_dates,
    count(DISTINCT delivery_id) FILTER (ordered_at IS NOT NULL AND amount IS NULL) AS bad_amounts,
    count(DISTINCT delivery_id) FILTER (ordered_at < date_trunc('month', sent_at)) AS back_dated
FROM messages GROUP BY ALL
"""

STREAM_MONTHLY_FEATURES = f"""
WITH {STORE_SERIES_CTES}
SELECT store_id, ds, y, lag(y, 1) OVER w AS lag_1_month_sales,
    lag(y, 12) OVER w AS lag_12_month_sales,
    (y + lag(y, 1) OVER w + lag(y, 2) OVER w) / 3 AS rolling_mean_3_month
FROM series {STORE_WINDOW}
"""
