"""Shared CTEs and parsing expressions for the plans' DuckDB reference queries."""

LINES_CTE = """
lines AS (
    SELECT order_lines.*, category, sales_region, date_trunc('month', order_date)::DATE AS ds
    FROM order_lines LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
    WHERE order_date IS NOT NULL AND sales IS NOT NULL
)"""


def build_series_ctes(*keys: str) -> str:
    """Build the CTEs for the gap-filled monthly ``series``.

    Columns include the decimal ``amount``, ``y``, the 1-based month index ``place`` and ``split``.
    """
    columns = "".join(f"{key}, " for key in keys)
    join_conditions = "".join(
        f" AND totals.{key} IS NOT DISTINCT FROM spine.{key}" for key in keys
    )
    return f"""{LINES_CTE},
totals AS (SELECT {columns}ds, sum(sales) AS amount, count(*) AS n_lines FROM lines GROUP BY ALL),
spans AS (
    SELECT {columns}min(ds) AS first_month, max(ds) AS last_month,
        (date_diff('month', min(ds), max(ds)) + 1)::INT AS n_months
    FROM totals GROUP BY ALL
),
places AS (SELECT *, unnest(generate_series(1, n_months))::INT AS place FROM spans),
spine AS (SELECT *, (first_month + to_months(place - 1))::DATE AS ds FROM places),
series AS (
    SELECT spine.*, coalesce(amount, 0) AS amount, coalesce(totals.amount, 0)::DOUBLE AS y,
        coalesce(n_lines, 0) AS n_lines,
        CASE WHEN place <= 12 THEN 'warmup' WHEN place > n_months - 12 THEN 'test' ELSE 'train' END
            AS split
    FROM spine LEFT JOIN totals ON totals.ds = spine.ds{join_conditions}
)"""


STORE_SERIES_CTES = build_series_ctes("store_id")
STORE_WINDOW = "WINDOW w AS (PARTITION BY store_id ORDER BY ds)"
ERROR_METRICS = """avg(abs(y - yhat)) AS mae, avg((y - yhat) ^ 2) AS mse,
    sqrt(avg((y - yhat) ^ 2)) AS rmse"""

RUNS_CTES = """
runs AS (SELECT *, (date_diff('month', issued_on, ds) + 1)::INT AS horizon FROM forecast_runs),
latest AS (SELECT * FROM runs QUALIFY issued_on = max(issued_on) OVER (PARTITION BY store_id)),
standing AS (
    SELECT * FROM runs WHERE horizon >= 1
    QUALIFY issued_on = max(issued_on) OVER (PARTITION BY store_id, ds)
)"""

MODELS_CTES = """
checked AS (
    SELECT *, CASE
        WHEN status != 'ok' THEN 'not_fitted'
        WHEN converged IS NULL OR n_train IS NULL OR train_end - train_start IS NULL
            OR y_scale + k + m + sigma IS NULL
            OR coalesce(list_count(changepoints) < len(changepoints), true)
            OR coalesce(list_count(delta) < len(delta), true)
            OR coalesce(list_count(beta) < len(beta), true)
            OR coalesce(list_count([
                s.name || s.period || s.fourier_order || s.prior_scale || s.mode
                FOR s IN seasonalities]) < len(seasonalities), true)
            OR coalesce(
                list_count([r.name || r.mean || r.std FOR r IN regressors]) < len(regressors), true)
            THEN 'null_parameter'
        WHEN train_end <= train_start THEN 'bad_period'
        WHEN len(seasonalities) != 1 OR seasonalities[1].period <= 0
            OR seasonalities[1].fourier_order <= 0 THEN 'bad_seasonality'
        WHEN [r.name FOR r IN regressors] != ['year', 'month', 'quarter']
            OR list_min([r.std FOR r IN regressors]) <= 0 THEN 'bad_regressors'
        WHEN len(delta) != len(changepoints)
            OR len(beta) != 2 * seasonalities[1].fourier_order + 3 THEN 'bad_length'
        ELSE 'usable' END AS verdict
    FROM saved_models
),
usable AS (SELECT * EXCLUDE (verdict) FROM checked WHERE verdict = 'usable')"""


def predictions(months_ahead: int) -> str:
    """Build the CTEs for ``predicted``: monthly components, ``yhat`` and ``sd`` per valid model."""
    return f"""{MODELS_CTES},
frame AS (
    SELECT *, seasonalities[1].fourier_order AS harmonics, unnest(generate_series(
        train_start, train_end + INTERVAL {months_ahead} MONTH, INTERVAL 1 MONTH))::DATE AS ds
    FROM usable
),
timed AS (
    SELECT *, ds > train_end AS is_future, (ds - train_start) / (train_end - train_start) AS t,
        2 * pi() * (ds - DATE '1970-01-01') / seasonalities[1].period AS a,
        (year(ds) - regressors[1].mean) / regressors[1].std AS year_z,
        (month(ds) - regressors[2].mean) / regressors[2].std AS month_z,
        (quarter(ds) - regressors[3].mean) / regressors[3].std AS quarter_z
    FROM frame
),
components AS (
    SELECT *,
        y_scale * (k * t + m + coalesce(list_sum([
            delta[j] * greatest(t - changepoints[j], 0) FOR j IN generate_series(1, len(delta))
        ]), 0)) AS trend,
        list_sum([
            beta[2 * j - 1] * sin(j * a) + beta[2 * j] * cos(j * a)
            FOR j IN generate_series(1, harmonics)
        ]) AS yearly,
        beta[-3] * year_z + beta[-2] * month_z + beta[-1] * quarter_z AS extra,
        coalesce(list_avg([abs(d) FOR d IN delta]), 0) AS mean_change
    FROM timed
),
predicted AS (
    SELECT *, trend * (1 + yearly + extra) AS yhat,
        abs(y_scale) * sqrt(sigma ^ 2 + (1 + yearly + extra) ^ 2 * (2 / 3) * len(delta)
            * mean_change ^ 2 * greatest(t - 1, 0) ^ 3) AS sd,
        yhat - 1.959964 * sd AS yhat_lower, yhat + 1.959964 * sd AS yhat_upper
    FROM components
)"""


def build_comparison_ctes(forecast_table: str) -> str:
    """Build the ``compared`` (actuals joined to forecasts) and ``figures`` (store KPIs) CTEs."""
    return f"""
compared AS (
    SELECT store_id, ds, amount, y, yhat,
        max(last_month) OVER (PARTITION BY store_id) AS last_month
    FROM series FULL JOIN {forecast_table} USING (store_id, ds)
),
figures AS (SELECT store_id, {KPI_AGGREGATES} FROM compared GROUP BY store_id)"""


KPI_AGGREGATES = """
    sum(amount)::DOUBLE AS total_actual_sales, sum(yhat) AS total_forecast_sales,
    count(yhat)::INT AS forecast_months, avg(yhat) AS average_monthly_forecast,
    max(last_month) AS last_actual_month,
    min(ds) FILTER (yhat IS NOT NULL AND coalesce(ds > last_month, true)) AS next_month,
    arg_min(yhat, ds) FILTER (coalesce(ds > last_month, true)) AS next_month_forecast,
    sum(yhat) FILTER (ds > last_month AND ds <= last_month + INTERVAL 1 YEAR)
        / nullif(sum(amount) FILTER (ds > last_month - INTERVAL 1 YEAR), 0)::DOUBLE - 1
        AS yoy_growth_forecast,
    sum(amount)::DOUBLE - sum(yhat) AS headline_variance,
    count(y - yhat)::INT AS shared_months, sum(y - yhat) AS aligned_variance"""

SERVING_FORECAST_COLUMNS = """ds AS "Date", yhat AS Forecasted_Sales, yhat_lower AS Forecast_Lower_Bound,
    yhat_upper AS Forecast_Upper_Bound, trend AS Forecast_Trend,
    yearly AS Forecast_Yearly_Seasonality"""

NULL_MARKERS = "('', 'NA', 'N/A', 'NULL', 'NaN')"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses the string expression as a timestamp, or null if invalid."""
    pattern = r"\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?"
    formats = ["%m/%d/%Y", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]
    parsed = f"try_strptime(trim({expr}, ' '), {formats})"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}')
        AND year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END"""


def parse_amount_sql(expr: str) -> str:
    """Return SQL that parses the string expression as a decimal amount, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}')
        THEN TRY_CAST(trim({expr}, ' ') AS DECIMAL(18, 4)) END"""


FEED_CTES = f"""
messages AS (
    SELECT *, {parse_date_sql("order_date")} AS ordered_at, {parse_amount_sql("sales")} AS amount
    FROM order_feed
),
winners AS (
    SELECT row_id, store_id, product_id, ordered_at AS order_date, coalesce(amount, 0) AS sales,
        date_trunc('month', ordered_at)::DATE AS ds
    FROM messages WHERE ordered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, delivery_id DESC) = 1
)"""

EXPORTS_CTES = rf"""
texts AS (
    SELECT file_id, array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(csv_bytes), '..')], '') AS text
    FROM order_exports
),
files AS (
    SELECT file_id, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS written FROM texts
),
numbered AS (
    SELECT file_id, unnest(written) AS record, generate_subscripts(written, 1) AS number FROM files
),
split_up AS (
    SELECT file_id, number, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM numbered
),
headers AS (
    SELECT file_id, file_name, coalesce(fields, []) AS written_names,
        [replace(regexp_replace(lower(name), '[ -]', '_', 'g'), '.', '')
            FOR name IN coalesce(fields, [])] AS normalised_names,
        list_contains(written_names, 'Order Date') AS has_order_date,
        list_contains(written_names, 'Sales') AS has_sales,
        list_unique(normalised_names) < len(normalised_names) AS has_collision,
        has_order_date AND has_sales AND NOT has_collision AS loadable
    FROM order_exports LEFT JOIN (FROM split_up WHERE number = 1) USING (file_id)
),
raw_records AS (
    SELECT file_id, map(normalised_names, list_resize(
        [if(field IN {NULL_MARKERS}, NULL, field) FOR field IN fields], len(normalised_names))) AS value
    FROM split_up JOIN headers USING (file_id) WHERE loadable AND number > 1
),
records AS (
    SELECT *, {parse_date_sql("value['order_date']")} AS order_date,
        {parse_amount_sql("value['sales']")} AS amount
    FROM raw_records
)"""
