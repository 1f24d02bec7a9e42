"""DuckDB SQL equivalents of the feature engineering steps."""

from tillcast.plans.inputs_sql import STORE_WINDOW, STORE_SERIES_CTES, build_series_ctes
from tillcast.plans.series_sql import CALENDAR_COLUMNS, LAG_COLUMNS, ROLLING_COLUMNS


def _build_series_query(columns: str) -> str:
    return f"WITH {STORE_SERIES_CTES} SELECT store_id, ds, {columns} FROM series {STORE_WINDOW}"


MONTHLY_SUM = (
    f"WITH {STORE_SERIES_CTES} SELECT store_id, ds, amount::DOUBLE AS y FROM totals"
)
MONTHLY_GAP_FILL = _build_series_query("y")
TO_SERIES_FRAME = f"WITH {build_series_ctes()} SELECT ds, y FROM series"
SERIES_EXTENT = f"WITH {STORE_SERIES_CTES} SELECT * FROM spans"
FIRST_ROWS = (
    f"FROM ({_build_series_query(f'y, {LAG_COLUMNS}, place AS seq')}) WHERE seq <= 15"
)
LAST_ROWS = f"FROM ({_build_series_query('y, place - greatest(n_months - 5, 0) AS seq')}) WHERE seq >= 1"
FORMAT_ISO_DATE = _build_series_query("y, strftime(ds, '%Y-%m-%d') AS iso_date")
CALENDAR_YEAR = _build_series_query("y, year(ds)::INT AS year")
CALENDAR_MONTH = _build_series_query("y, month(ds)::INT AS month")
CALENDAR_QUARTER = _build_series_query("y, quarter(ds)::INT AS quarter")
CALENDAR_MONTH_NAME = _build_series_query("y, monthname(ds) AS month_name")
CALENDAR_DAY_OF_MONTH = _build_series_query("y, day(ds)::INT AS day_of_month")
LAG_FEATURES = _build_series_query(f"y, {LAG_COLUMNS}")
ROLLING_MEAN = f"SELECT store_id, ds, COLUMNS('rolling_mean') FROM ({_build_series_query(ROLLING_COLUMNS)})"
ROLLING_STD = f"SELECT store_id, ds, COLUMNS('rolling_std') FROM ({_build_series_query(ROLLING_COLUMNS)})"
DROP_WARMUP_ROWS = f"{LAG_FEATURES} QUALIFY place > 12"
CHRONOLOGICAL_SPLIT = _build_series_query("y, split")

DROPPED_ROW_AUDIT = f"""
WITH {STORE_SERIES_CTES}
SELECT store_id, count(*)::INT AS n_before, count_if(place > 12)::INT AS n_after,
    count_if(place <= 12)::INT AS n_dropped
FROM series GROUP BY store_id
"""

FEATURE_TARGET_SPLIT = f"""
{_build_series_query(f"split, {CALENDAR_COLUMNS}, {LAG_COLUMNS}, {ROLLING_COLUMNS}, y AS total_monthly_sales")} QUALIFY place > 12
"""
