"""DuckDB SQL equivalents of the series plans."""

from tillcast.plans.inputs_sql import STORE_WINDOW, STORE_SERIES_CTES, build_series_ctes

CALENDAR_COLUMNS = (
    "year(ds)::INT AS year, month(ds)::INT AS month, quarter(ds)::INT AS quarter"
)
LAG_COLUMNS = ", ".join(
    f"lag(y, {n}) OVER w AS lag_{n}_month_sales" for n in (1, 3, 6, 12)
)
ROLLING_COLUMNS = ", ".join(
    f"if(place >= {n}, {statistic}(y) OVER (w ROWS {n - 1} PRECEDING), NULL)"
    f" AS rolling_{name}_{n}_month"
    for n in (3, 6)
    for name, statistic in (("mean", "avg"), ("std", "stddev_samp"))
)
_FEATURE_COLUMNS = f"""ds, y AS total_monthly_sales, {CALENDAR_COLUMNS}, monthname(ds) AS month_name,
    day(ds)::INT AS day_of_month, {LAG_COLUMNS}, {ROLLING_COLUMNS}, split"""

BUILD_COMPANY_FEATURES = f"""
WITH {build_series_ctes()}
FROM (SELECT {_FEATURE_COLUMNS} FROM series WINDOW w AS (ORDER BY ds)) WHERE split != 'warmup'
"""

BUILD_STORE_FEATURES = f"""
WITH {STORE_SERIES_CTES}
FROM (SELECT store_id, {_FEATURE_COLUMNS} FROM series {STORE_WINDOW}) WHERE split != 'warmup'
"""

POINT_IN_TIME_FEATURES = f"""
WITH {STORE_SERIES_CTES},
known AS (
    SELECT s.store_id, s.ds, y, date_diff('month', l.ds, s.ds) AS back, sales
    FROM series s LEFT JOIN lines l ON l.store_id IS NOT DISTINCT FROM s.store_id
        AND l.ds >= s.ds - INTERVAL 1 YEAR AND l.loaded_at < s.ds + INTERVAL 1 DAY
    WHERE place > 12
)
SELECT store_id, ds, y, sum(if(back = 1, sales, 0))::DOUBLE AS known_lag_1,
    sum(if(back = 3, sales, 0))::DOUBLE AS known_lag_3,
    sum(if(back = 6, sales, 0))::DOUBLE AS known_lag_6,
    sum(if(back = 12, sales, 0))::DOUBLE AS known_lag_12,
    sum(if(back BETWEEN 1 AND 3, sales, 0))::DOUBLE / 3 AS known_mean_3
FROM known GROUP BY ALL
"""

STORE_PRODUCT_MONTHLY_SERIES = f"""
WITH {build_series_ctes("store_id", "product_id")}
SELECT store_id, product_id, ds, y, n_lines FROM series
"""

INCREMENTAL_MONTHLY_REFRESH = f"""
WITH {STORE_SERIES_CTES},
earlier AS (
    SELECT store_id, ds, sum(sales) AS amount FROM lines WHERE loaded_at < '2025-06-01' GROUP BY ALL
),
before AS (
    SELECT s.store_id, s.ds, s.amount, if(
        s.ds BETWEEN min(e.ds) OVER whole AND max(e.ds) OVER whole, coalesce(e.amount, 0), NULL
    ) AS previous
    FROM series s LEFT JOIN earlier e ON e.store_id IS NOT DISTINCT FROM s.store_id AND e.ds = s.ds
    WINDOW whole AS (PARTITION BY s.store_id)
)
SELECT store_id, ds, amount::DOUBLE AS y, previous::DOUBLE AS previous_y,
    if(previous IS NULL, 'inserted', if(previous = amount, 'unchanged', 'updated')) AS outcome
FROM before
"""

SERIES_HEAD_TAIL = f"""
WITH {STORE_SERIES_CTES}
SELECT store_id, 'head' AS side, place AS seq, ds, y FROM series WHERE place <= 5
UNION ALL
SELECT store_id, 'tail', place - greatest(n_months - 5, 0), ds, y
FROM series WHERE place > n_months - 5
"""

SERIES_SPLIT_AUDIT = f"""
WITH {STORE_SERIES_CTES},
named AS (SELECT store_id, split, strftime(ds, '%Y-%m-%d') AS ds FROM series)
SELECT store_id, min(ds) AS first_month, max(ds) AS last_month, count(*)::INT AS n_months,
    count_if(split = 'warmup')::INT AS n_dropped, count_if(split = 'train')::INT AS n_train,
    min(ds) FILTER (split = 'train') AS train_start, max(ds) FILTER (split = 'train') AS train_end,
    count_if(split = 'test')::INT AS n_test,
    min(ds) FILTER (split = 'test') AS test_start, max(ds) FILTER (split = 'test') AS test_end
FROM named GROUP BY store_id
"""

SERIES_SPARSITY = f"""
WITH {build_series_ctes("store_id", "product_id")},
counted AS (
    SELECT *, count_if(amount != 0) OVER (PARTITION BY store_id, product_id ORDER BY ds) AS seen
    FROM series
),
runs AS (
    SELECT *, count_if(amount = 0) OVER (PARTITION BY store_id, product_id, seen) AS zeros
    FROM counted
)
SELECT store_id, product_id, n_months, count_if(amount != 0)::INT AS active_months,
    max(zeros)::INT AS longest_zero_run, avg(y) FILTER (amount != 0) AS mean_active_sales,
    n_months >= 26 AS long_enough
FROM runs GROUP BY ALL
"""

SEGMENT_CATEGORY_GROWTH = f"""
WITH {build_series_ctes("segment", "category")}
SELECT segment, category, ds, y, lag(y, 12) OVER w AS year_ago,
    y / nullif(lag(y, 12) OVER w, 0) - 1 AS yoy_growth,
    (y + lag(y, 1) OVER w + lag(y, 2) OVER w) / 3 AS mean_3_month,
    sum(y) OVER (PARTITION BY segment, category, year(ds) ORDER BY ds) AS year_to_date
FROM series WINDOW w AS (PARTITION BY segment, category ORDER BY ds)
"""

SEASONAL_DECOMPOSITION = f"""
WITH {STORE_SERIES_CTES},
trended AS (
    SELECT store_id, ds, y, if(place BETWEEN 7 AND n_months - 6, (
        sum(amount) OVER (w ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
        + sum(amount) OVER (w ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)
    )::DOUBLE / 24, NULL) AS trend
    FROM series WHERE n_months >= 24 {STORE_WINDOW}
),
ratios AS (
    SELECT store_id, month(ds) AS month, avg(y / if(trend > 0, trend, NULL)) AS ratio
    FROM trended GROUP BY ALL
),
indexed AS (
    SELECT *, if(count(ratio) OVER w = 12 AND avg(ratio) OVER w > 0,
        ratio / nullif(avg(ratio) OVER w, 0), NULL) AS seasonal_index
    FROM ratios WINDOW w AS (PARTITION BY store_id)
)
SELECT t.*, seasonal_index,
    if(trend > 0 AND seasonal_index > 0, y / (trend * seasonal_index), NULL) AS remainder
FROM trended t JOIN indexed i ON i.store_id IS NOT DISTINCT FROM t.store_id AND month = month(ds)
"""

LAG_CORRELATIONS = f"""
WITH {STORE_SERIES_CTES},
each_lag AS (SELECT *, unnest([1, 3, 6, 12]) AS lag_months FROM series),
pairs AS (
    SELECT a.store_id, lag_months, if(b.y IS NULL, NULL, a.y) AS later, b.y AS earlier
    FROM each_lag a LEFT JOIN series b
        ON b.store_id IS NOT DISTINCT FROM a.store_id AND b.place = a.place - lag_months
)
SELECT store_id, lag_months, count(earlier)::INT AS n_pairs,
    if(count(earlier) >= 3 AND count(DISTINCT earlier) > 1 AND count(DISTINCT later) > 1,
        corr(later, earlier), NULL) AS correlation
FROM pairs GROUP BY ALL
"""
