"""DuckDB SQL equivalents of the loading plans."""

from tillcast.plans.inputs_sql import (
    EXPORTS_CTES,
    FEED_CTES,
    LINES_CTE,
    NULL_MARKERS,
    parse_amount_sql,
)

INGEST_ORDER_EXPORTS = f"""
WITH {EXPORTS_CTES}
SELECT file_id, value['row_id'] AS row_id, order_date, value['store_no'] AS store_no,
    value['sub_category'] AS sub_category, value['product_name'] AS product_name,
    coalesce(amount, 0) AS sales, value['note'] AS note
FROM records WHERE order_date IS NOT NULL
"""

EXPORT_HEADER_CHECK = (
    f"WITH {EXPORTS_CTES} SELECT * EXCLUDE (file_name, written_names) FROM headers"
)

EXPORT_COLUMN_PROFILE = f"""
WITH {EXPORTS_CTES},
names AS (SELECT file_id, unnest(normalised_names) AS column_name FROM headers WHERE loadable),
cells AS (
    SELECT file_id, column_name, value IS NOT NULL AS is_record, value[column_name] AS cell
    FROM names LEFT JOIN raw_records USING (file_id)
)
SELECT column_name, count(DISTINCT file_id) AS n_files, count(*) FILTER (is_record) AS n_records,
    count(cell) AS n_present,
    CASE count(cell)
        WHEN 0 THEN 'empty'
        WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'integer'
        WHEN count({parse_amount_sql("cell")}) THEN 'number'
        ELSE 'text' END AS inferred_type
FROM cells GROUP BY column_name
"""

EXPORT_LOAD_AUDIT = f"""
WITH {EXPORTS_CTES}
SELECT file_id, count(value) AS n_records, count(value) - count(order_date) AS bad_dates,
    count(order_date) FILTER (amount IS NULL) AS bad_amounts, count(order_date) AS stored_rows,
    coalesce(sum(amount) FILTER (order_date IS NOT NULL), 0)::DOUBLE AS stored_sales
FROM headers LEFT JOIN records USING (file_id) WHERE loadable GROUP BY file_id
"""

FEED_QUARANTINE = f"""
WITH {FEED_CTES}
SELECT DISTINCT delivery_id, row_id,
    CASE WHEN coalesce(order_date, '') IN {NULL_MARKERS} THEN 'missing_date'
        WHEN ordered_at IS NULL THEN 'invalid_date'
        WHEN coalesce(sales, '') IN {NULL_MARKERS} THEN 'missing_amount'
        ELSE 'invalid_amount' END AS reason,
    if(ordered_at IS NULL, order_date, sales) AS raw_value,
    if(ordered_at IS NULL, 'dropped', 'zero_filled') AS outcome
FROM messages WHERE ordered_at IS NULL OR amount IS NULL
"""

UPSERT_ORDER_LINES = f"""
WITH {FEED_CTES}
SELECT row_id, store_id, product_id, order_date, sales, 'kept' AS origin
FROM order_lines ANTI JOIN winners USING (row_id)
UNION ALL
SELECT * EXCLUDE (ds), if(row_id IN (SELECT row_id FROM order_lines), 'updated', 'inserted')
FROM winners
"""


def _parse_integer_sql(column_name: str, sql_type: str) -> str:
    trimmed = f"trim(value['{column_name}'], ' ')"
    return f"if(regexp_full_match({trimmed}, '[+-]?[0-9]+'), TRY_CAST({trimmed} AS {sql_type}), NULL)"


LOAD_CORRECT_REFRESH = f"""
WITH {EXPORTS_CTES}, {FEED_CTES},
loaded AS (
    SELECT row_id, store_id, order_date, sales, quantity, discount FROM order_lines
    UNION ALL
    SELECT {_parse_integer_sql("row_id", "BIGINT")}, {_parse_integer_sql("store_no", "BIGINT")}, order_date,
        coalesce(amount, 0), {_parse_integer_sql("quantity", "INT")},
        if({parse_amount_sql("value['discount']")} IS NULL, NULL, TRY_CAST(value['discount'] AS DOUBLE))
    FROM records WHERE order_date IS NOT NULL
),
totals AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS ds, count(*) AS n_lines,
        sum(sales) AS y, sum(quantity) AS units, avg(discount) AS mean_discount
    FROM (FROM loaded ANTI JOIN winners USING (row_id) UNION ALL BY NAME FROM winners)
    WHERE order_date IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2
),
spine AS (
    SELECT store_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
    FROM totals GROUP BY store_id
)
SELECT spine.*, coalesce(n_lines, 0) AS n_lines, coalesce(y, 0)::DOUBLE AS y,
    coalesce(units, 0)::BIGINT AS units, mean_discount
FROM spine LEFT JOIN totals
    ON totals.ds = spine.ds AND totals.store_id IS NOT DISTINCT FROM spine.store_id
"""

DATABASE_LOAD_AND_SCAN = f"""
WITH {LINES_CTE}
SELECT ds, count(*) AS n_lines, sum(sales)::DOUBLE AS total_sales, min(order_date) AS first_order,
    max(order_date) AS last_order
FROM lines GROUP BY ds
"""

DATE_ORDERED_EXTRACT = f"""
WITH {LINES_CTE}
SELECT row_number() OVER (ORDER BY order_date, row_id, sales) AS seq, row_id, order_date, sales
FROM lines
"""


def build_profile_query(query: str) -> str:
    """Build a SQL statement that profiles the columns returned by ``query``."""
    return f"""
WITH described AS (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE {query})),
counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query}))
    ON COLUMNS(*) INTO NAME column_name VALUE n_non_null
)
SELECT column_name, ordinal::INT AS ordinal,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM ({query})) AS n_rows, n_non_null
FROM described JOIN counted USING (column_name)
"""


STORED_TABLE_PROFILE = build_profile_query("SELECT * FROM order_lines")

REPEATED_LINE_AUDIT = f"""
WITH {LINES_CTE},
marked AS (
    SELECT *, 1 < row_number() OVER (
        PARTITION BY row_id ORDER BY loaded_at, order_date, sales, store_id NULLS LAST) AS repeated
    FROM lines
)
SELECT store_id, ds, count(*) FILTER (repeated) AS repeat_lines,
    sum(if(repeated, sales, 0))::DOUBLE AS repeat_sales, sum(sales)::DOUBLE AS total_sales,
    sum(if(repeated, 0, sales))::DOUBLE AS original_sales
FROM marked GROUP BY store_id, ds HAVING bool_or(repeated)
"""

LATE_LINE_RESTATEMENTS = f"""
WITH {LINES_CTE},
marked AS (SELECT *, loaded_at >= ds + INTERVAL 1 MONTH + INTERVAL 1 DAY AS late FROM lines)
SELECT store_id, ds, sum(if(late, 0, sales))::DOUBLE AS sales_at_close,
    count(*) FILTER (late) AS late_lines, sum(if(late, sales, 0))::DOUBLE AS late_sales,
    sum(sales)::DOUBLE AS final_sales, max(loaded_at) AS last_loaded_at
FROM marked GROUP BY store_id, ds HAVING bool_or(late)
"""
