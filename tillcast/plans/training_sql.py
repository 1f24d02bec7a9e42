"""DuckDB SQL equivalents of the training plans that do not require fitting."""

from tillcast.plans.inputs_sql import STORE_SERIES_CTES
from tillcast.plans.series_sql import CALENDAR_COLUMNS

TREND_BASIS = f"""
WITH {STORE_SERIES_CTES},
training AS (
    SELECT store_id, ds, 4 * (n_months - 24) // 5 - 1 AS last_row,
        (ds - min(ds) OVER w) / (max(ds) OVER w - min(ds) OVER w) AS t,
        y / if(max(abs(y)) OVER w = 0, 1, max(abs(y)) OVER w) AS y_scaled
    FROM series WHERE split = 'train' AND n_months >= 26 WINDOW w AS (PARTITION BY store_id)
),
times AS (
    SELECT store_id AS owner, list(t ORDER BY ds) AS times, least(25, max(last_row)) AS bends
    FROM training GROUP BY store_id
)
SELECT store_id, ds, t, y_scaled, [
    greatest(t - times[round_even(j * last_row / bends, 0)::INT + 1], 0)
    FOR j IN generate_series(1, bends)
] AS hinges
FROM training JOIN times ON owner IS NOT DISTINCT FROM store_id
"""

FOURIER_TERMS = """flatten([
    [sin(j * (2 * pi() * (ds - DATE '1970-01-01') / 365.25)),
        cos(j * (2 * pi() * (ds - DATE '1970-01-01') / 365.25))]
    FOR j IN generate_series(1, 10)])"""

_STANDARDISED_COLUMNS = ", ".join(
    f"""round(({name} - avg({name}) FILTER (NOT is_future) OVER w)
        / coalesce(nullif(stddev_samp({name}) FILTER (NOT is_future) OVER w, 0), 1), 10)
        AS {name}_z""" for name in ("year", "month", "quarter")
)

FUTURE_FRAME_REGRESSORS = f"""
WITH {STORE_SERIES_CTES},
shifted AS (
    SELECT store_id, (ds + INTERVAL 1 YEAR)::DATE AS ds, place > n_months - 24 AS is_future
    FROM series WHERE n_months >= 26
),
frame AS (SELECT *, {CALENDAR_COLUMNS} FROM shifted)
SELECT *, {_STANDARDISED_COLUMNS}, [round(wave, 10) FOR wave IN {FOURIER_TERMS}] AS fourier
FROM frame WINDOW w AS (PARTITION BY store_id)
"""
