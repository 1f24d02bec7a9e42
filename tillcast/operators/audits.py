"""Data quality audits for the order table: column profiles, duplicates and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from tillcast.functions.aggregates import sum_amounts
from tillcast.functions.months import month_start
from tillcast.functions.parsing import column_named
from tillcast.operators.keyed import Keys
from tillcast.operators.series import (
    cast_amounts_to_double,
    filter_complete_lines,
    monthly_totals,
)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and non-null count, in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(index + 1).alias("ordinal"),
            lit(dtype).alias("data_type"),
            count("*").alias("n_rows"),
            count(column_named(name)).alias("n_non_null"),
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def audit_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Report the count and sales of duplicate ``row_id`` lines per affected store and month.

    The earliest loaded copy is the original. Originals are found by aggregation and duplicates by
    subtraction, so heavily duplicated lines are partially aggregated before the shuffle.
    """
    sort_key = struct(
        "loaded_at",
        "order_date",
        "sales",
        isnull("store_id").alias("storeless"),
        "store_id",
    )
    earliest = (
        filter_complete_lines(lines)
        .groupBy("row_id")
        .agg(F.min(sort_key).alias("first"))
    )
    columns = ["store_id", "order_date", "sales"]
    originals = earliest.select("first.*").select(*columns, lit(True).alias("original"))
    combined = lines.select(*columns, lit(False).alias("original")).union(originals)
    totals = monthly_totals(
        combined,
        ["store_id"],
        repeat_lines=expr("sum(if(original, -1, 1))"),
        total_sales=sum_amounts("if(original, 0, sales)"),
        original_sales=sum_amounts("if(original, sales, 0)"),
    )
    audit = totals.filter("repeat_lines > 0").select(
        "store_id",
        "ds",
        "repeat_lines",
        expr("total_sales - original_sales AS repeat_sales"),
        "total_sales",
        "original_sales",
    )
    return cast_amounts_to_double(audit)


def find_restatements(
    lines: DataFrame, keys: Keys = (), grace_days: int = 1
) -> DataFrame:
    """Find monthly totals with lines loaded after close, ``grace_days`` into the next month."""
    close_date = date_add(add_months(month_start("order_date"), 1), grace_days)
    is_late = col("loaded_at").cast("date") >= close_date
    totals = monthly_totals(
        lines.withColumn("_late", is_late),
        keys,
        late_lines=count_if("_late"),
        late_sales=sum_amounts("if(_late, sales, 0)"),
        last_loaded_at=F.max("loaded_at"),
    )
    restated = totals.filter("late_lines > 0").select(
        *keys,
        "ds",
        expr("y - late_sales AS sales_at_close"),
        "late_lines",
        "late_sales",
        col("y").alias("final_sales"),
        "last_loaded_at",
    )
    return cast_amounts_to_double(restated)
