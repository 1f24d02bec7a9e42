"""Tests that compare sketch-based estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import run_sql
from tillcast.operators.sketches import AMOUNT_QUANTILES, estimate_regional_customers
from tillcast.plans import series
from tillcast.plans.inputs_sql import LINES_CTE

EXACT_CUSTOMERS_SQL = """
WITH visits AS (
    SELECT sales_region, date_trunc('month', order_date)::DATE AS ds, customer_id
    FROM order_lines LEFT JOIN stores USING (store_id)
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT DISTINCT sales_region, ds, count(*) OVER this_month AS n_lines,
    count(DISTINCT customer_id) OVER this_month AS month_customers,
    count(DISTINCT customer_id) OVER (
        PARTITION BY sales_region ORDER BY ds RANGE INTERVAL 11 MONTH PRECEDING) AS year_customers
FROM visits WINDOW this_month AS (PARTITION BY sales_region, ds)
"""
SORTED_AMOUNTS_SQL = f"""
WITH {LINES_CTE}
SELECT category, year(order_date), list(sales::DOUBLE ORDER BY sales) FROM lines GROUP BY ALL
"""


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_keyed_rows(folder: str, query: str) -> dict:
    rows = [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_customer_estimates_are_within_tolerance(spark, folder):
    exact = query_keyed_rows(folder, EXACT_CUSTOMERS_SQL)
    rows = series.approx_monthly_customers(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        n_lines, *customer_counts = exact[row[:2]]
        assert row.n_lines == n_lines
        assert list(row[3:]) == pytest.approx(customer_counts, rel=0.04, abs=2)


def test_estimates_ignore_duplicates_and_row_order(spark):
    lines = spark.range(30_000, numPartitions=1).selectExpr(
        "1L AS store_id",
        "id AS customer_id",
        "TIMESTAMP_NTZ '2020-01-05' AS order_date",
    )
    stores = make_df(spark, "stores", [])
    baseline = estimate_regional_customers(lines, stores).first()
    with_duplicates = estimate_regional_customers(
        lines.union(lines).orderBy(F.hash("customer_id")), stores
    ).first()
    assert (
        baseline[3:] == with_duplicates[3:] == pytest.approx((30_000, 30_000), rel=0.03)
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = query_keyed_rows(folder, SORTED_AMOUNTS_SQL)
    rows = series.approx_amount_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        (amounts,) = exact[row[:2]]
        assert row.n_lines == len(amounts)
        for name, quantile in AMOUNT_QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.002 * row.n_lines + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_lines
                <= max_rank + tolerance
            )


def test_estimates_do_not_depend_on_whether_stores_are_broadcast(
    spark, data_dir, monkeypatch
):
    broadcast_rows = series.approx_monthly_customers(spark, data_dir).collect()
    monkeypatch.setattr("tillcast.operators.sketches.MAX_BROADCAST_STORES", 0)
    assert set(series.approx_monthly_customers(spark, data_dir).collect()) == set(
        broadcast_rows
    )
