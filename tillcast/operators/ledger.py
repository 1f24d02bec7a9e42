"""Incremental monthly aggregates with exact retractions, so corrections need no full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tillcast.functions.aggregates import TOTAL_TYPE
from tillcast.operators.keyed import Keys, null_safe_join, spread
from tillcast.operators.series import fill_gaps, monthly_totals

# Discounts are summed as decimals, since doubles would not cancel exactly.
_DISCOUNT_TYPE = "decimal(38,15)"
_SUM_COLUMNS = {
    "n_lines": "bigint",
    "y": TOTAL_TYPE,
    "units": "bigint",
    "n_discounts": "bigint",
    "discount_total": _DISCOUNT_TYPE,
}


def apply_changes(
    monthly: DataFrame | None, changes: DataFrame, keys: Keys
) -> DataFrame:
    """Return gap-free monthly sums after applying additions (``sign`` 1) and retractions (-1).

    A series spans its first to last month with order lines, so it can shrink or disappear. Series
    without changes pass through as they are. The quantity and discount columns are optional.
    """
    missing_columns = {
        name: lit(None)
        for name in ("quantity", "discount")
        if name not in changes.columns
    }
    signed = changes.withColumns(
        {"sales": expr("if(sign > 0, sales, -sales)"), **missing_columns}
    )
    deltas = monthly_totals(
        signed.withColumn("discount", col("discount").try_cast(_DISCOUNT_TYPE)),
        keys,
        n_lines=F.sum("sign"),
        units=expr("sum(sign * try_cast(quantity AS bigint))"),
        n_discounts=expr("sum(if(discount IS NULL, 0, sign))"),
        discount_total=expr("sum(if(sign > 0, discount, -discount))"),
    )
    if monthly is None:
        return _aggregate_monthly_sums(deltas, keys)
    if not keys:
        return _aggregate_monthly_sums(monthly.unionByName(deltas), keys)
    changed_keys = deltas.select(*keys).distinct()
    affected, unaffected = (
        null_safe_join(monthly, changed_keys, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return unaffected.unionByName(
        _aggregate_monthly_sums(affected.unionByName(deltas), keys)
    )


def compute_monthly_metrics(monthly: DataFrame, keys: Keys) -> DataFrame:
    """Derive line count, sales, units and mean discount from the output of `apply_changes`."""
    mean_discount = "try_divide(double(discount_total), n_discounts) AS mean_discount"
    return monthly.selectExpr(
        *keys, "ds", "n_lines", "double(y) AS y", "units", mean_discount
    )


def _aggregate_monthly_sums(sums: DataFrame, keys: Keys) -> DataFrame:
    totals = [
        zeroifnull(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in _SUM_COLUMNS.items()
    ]
    monthly = spread(sums, keys).groupBy(*keys, "ds").agg(*totals)
    return fill_gaps(monthly.filter("n_lines > 0"), keys, zero=list(_SUM_COLUMNS))
