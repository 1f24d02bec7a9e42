"""Aggregate expressions shared by reports and model evaluation."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillcast.functions.parsing import AMOUNT_TYPE

TOTAL_TYPE = "decimal(28,4)"


def sum_amounts(amount_sql: str) -> Column:
    """Sum a SQL expression exactly to four decimal places, even over very large inputs.

    Whole units and ten-thousandths are summed as two integers. This cannot overflow in practice
    and avoids the per-row BigDecimal arithmetic of a high-precision decimal sum.
    """
    scaled_sql = f"bigint(CAST({amount_sql} AS {AMOUNT_TYPE}) * 10000)"
    return expr(
        f"CAST(sum({scaled_sql} DIV 10000) + sum({scaled_sql} % 10000) * 0.0001 AS {TOTAL_TYPE})"
    )


def total(amount: Column | str) -> Column:
    """Sum amounts, casting only the result to double so that decimals are added exactly."""
    return F.sum(amount).cast("double")


def sum_where(condition: Column, amount_col: str) -> Column:
    """Return the `total` of the rows matching a condition, or null if none match."""
    return total(when(condition, col(amount_col)))


def mean_amount(amount: Column | str) -> Column:
    """Return the mean amount at full double precision, which a decimal ``avg`` would lose."""
    return try_divide(total(amount), count(amount))


def collect_in_month_order(value: Column) -> Column:
    """Collect non-null values into an array ordered by ``ds``, bounded by the series' month count."""
    entry = when(value.isNotNull(), struct("ds", value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def error_metrics(
    actual_col: str = "y", predicted_col: str = "yhat", over: WindowSpec | None = None
) -> list[Column]:
    """Return ``mae``, ``mse`` and ``rmse`` per group or window, skipping rows missing either value."""
    error = col(actual_col).cast("double") - col(predicted_col)
    mae = avg(F.abs(error))
    mse = avg(error * error)
    if over is not None:
        mae, mse = mae.over(over), mse.over(over)
    return [mae.alias("mae"), mse.alias("mse"), sqrt(mse).alias("rmse")]
