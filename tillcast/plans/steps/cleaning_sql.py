"""DuckDB SQL equivalents of the cleaning steps."""

from tillcast.plans.inputs_sql import EXPORTS_CTES, FEED_CTES
from tillcast.plans.loading_sql import build_profile_query

REQUIRE_COLUMNS = f"""
WITH {EXPORTS_CTES}
SELECT file_id, file_name,
    CASE WHEN written_names = [] THEN 'the file is empty'
        WHEN NOT has_order_date THEN 'no column is named ''Order Date'''
        WHEN NOT has_sales THEN 'no column is named ''Sales'''
        ELSE 'two column names are equal once normalised' END AS reason
FROM headers WHERE NOT loadable
"""

NORMALIZE_COLUMN_NAMES = f"""
WITH {EXPORTS_CTES},
names AS (
    SELECT unnest(written_names) AS written, unnest(normalised_names) AS normalised FROM headers
)
SELECT written, normalised, count(*) AS n_headers FROM names GROUP BY ALL
"""

PARSE_DATES = f"WITH {FEED_CTES} SELECT delivery_id, order_date, ordered_at AS parsed FROM messages"

PARSE_AMOUNTS = (
    f"WITH {FEED_CTES} SELECT delivery_id, sales, amount AS parsed FROM messages"
)

NULL_COUNTS = f"""
WITH {EXPORTS_CTES}
SELECT count(*) AS n_records, count(*) - count(order_date) AS bad_dates,
    count(order_date) FILTER (amount IS NULL) AS bad_amounts
FROM records
"""

DROP_INVALID_DATES = f"""
WITH {EXPORTS_CTES} SELECT file_id, order_date, amount AS sales FROM records WHERE order_date IS NOT NULL
"""

FILL_MISSING_AMOUNTS = f"""
WITH {EXPORTS_CTES} SELECT file_id, order_date, coalesce(amount, 0) AS sales FROM records
"""

_PARSED_FEED = f"""
WITH {FEED_CTES}
SELECT * EXCLUDE (ordered_at, amount) REPLACE (ordered_at AS order_date, amount AS sales)
FROM messages
"""

CLEAN_TABLE_SINK = f"""
SELECT * REPLACE (coalesce(sales, 0) AS sales) FROM ({_PARSED_FEED}) WHERE order_date IS NOT NULL
"""

VERIFY_ROW_COUNT = f"""
WITH {EXPORTS_CTES}
SELECT count(order_date) AS rows_written, count(order_date) AS rows_stored FROM records
"""

TABLE_PROFILE = build_profile_query(_PARSED_FEED)

TABLE_SCAN = "SELECT order_date, sales FROM order_lines"

FILTER_NOT_NULL = (
    "SELECT * FROM order_lines WHERE order_date IS NOT NULL AND sales IS NOT NULL"
)

SORT_BY_DATE = f"SELECT order_date, sales FROM ({FILTER_NOT_NULL}) ORDER BY order_date"
