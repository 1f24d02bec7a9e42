"""Aggregate order lines into monthly time series.

Only `monthly_totals` and `daily_totals` process order lines. Partial aggregation before the
shuffle avoids skew, even if one store has a third of all lines. All downstream steps operate on
one row per series and month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillcast.functions.aggregates import TOTAL_TYPE, sum_amounts
from tillcast.functions.months import TIME_STEPS, month_start, months_from
from tillcast.operators.keyed import Keys, ordered_series_window, spread, series_window


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Keep order lines with a non-null order date and sales amount."""
    return lines.filter("order_date IS NOT NULL AND sales IS NOT NULL")


def monthly_totals(lines: DataFrame, keys: Keys = (), **measures: Column) -> DataFrame:
    """Aggregate total sales ``y`` and any extra measures per series and non-empty month."""
    grouped = filter_complete_lines(lines).groupBy(
        *keys, month_start("order_date").alias("ds")
    )
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return grouped.agg(sum_amounts("sales").alias("y"), *agg_exprs)


def daily_totals(lines: DataFrame, keys: Keys = ()) -> DataFrame:
    """Aggregate total sales ``y`` per series and non-empty day ``ds``."""
    grouped = filter_complete_lines(lines).groupBy(
        *keys, col("order_date").cast("date").alias("ds")
    )
    return grouped.agg(sum_amounts("sales").alias("y"))


def roll_up(totals: DataFrame, keys: Keys = ()) -> DataFrame:
    """Aggregate totals to one row per ``keys`` and ``ds``."""
    return totals.groupBy(*keys, "ds").agg(F.sum("y").cast(TOTAL_TYPE).alias("y"))


def fill_gaps(
    totals: DataFrame,
    keys: Keys = (),
    zero: Keys = ("y",),
    through: Column | None = None,
    step: str = "month",
) -> DataFrame:
    """Fill missing months or days from each series' first period to its last, or to ``through``.

    In added rows, the columns listed in ``zero`` are 0 and all other measures are null.
    """
    add_fn_name, diff_fn, _ = TIME_STEPS[step]
    end_exclusive = call_function(
        add_fn_name, "ds" if through is None else through, lit(1)
    )
    next_ds = coalesce(lead("ds").over(ordered_series_window(keys)), end_exclusive)
    spans_df = spread(totals, keys).withColumn("_next", next_ds)
    offsets = sequence(lit(0), diff_fn("ds", "_next") - 1)
    is_observed = col("_offset") == 0
    measures = [
        when(is_observed, col(name)).otherwise(0 if name in zero else None).alias(name)
        for name in totals.columns
        if name not in (*keys, "ds")
    ]
    exploded_df = spans_df.withColumn("_offset", explode(offsets))
    return exploded_df.select(
        *keys, expr(f"{add_fn_name}(ds, _offset) AS ds"), *measures
    )


def monthly_series(lines: DataFrame, keys: Keys = (), **measures: Column) -> DataFrame:
    """Build monthly series of ``y`` and any extra measures, zero-filling missing months."""
    return fill_gaps(
        monthly_totals(lines, keys, **measures), keys, zero=("y", *measures)
    )


def expand_months(
    df: DataFrame, start: Column | str, end: Column | str, step: str = "month"
) -> DataFrame:
    """Explode each row into one per month or day ``ds`` from ``start`` to ``end``, inclusive.

    Rows with an empty range are dropped.
    """
    add_fn_name, diff_fn, _ = TIME_STEPS[step]
    max_offset = diff_fn(start, end)
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset))
    exploded_df = df.withColumn("_offset", explode(offsets))
    return exploded_df.withColumn(
        "ds", call_function(add_fn_name, start, "_offset")
    ).drop("_offset")


def repeat_last_year(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Build a naive plan: shift each series' last 12 months forward a year and drop sales."""
    shifted_df = last_months(series, keys, 12).withColumn("ds", add_months("ds", 12))
    return shifted_df.drop("y", "seq")


def extend_with_plan(series: DataFrame, plan: DataFrame, keys: Keys = ()) -> DataFrame:
    """Append the plan months that follow each series' last actual, with a null ``y``."""
    combined_df = series.unionByName(plan, allowMissingColumns=True)
    last_ds = F.max(expr("if(y IS NULL, NULL, ds)")).over(series_window(keys))
    return (
        combined_df.withColumn("_last", last_ds)
        .filter("y IS NOT NULL OR ds > _last")
        .drop("_last")
    )


def series_extent(totals: DataFrame, keys: Keys = (), **measures: Column) -> DataFrame:
    """Return ``first_month``, ``last_month`` and ``n_months`` per series; input may have gaps."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    bounds = totals.groupBy(*keys).agg(
        F.min("ds").alias("first_month"), F.max("ds").alias("last_month"), *agg_exprs
    )
    return _with_length(bounds.filter("first_month IS NOT NULL"))


def with_extent(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Add the `series_extent` columns to every row of each series."""
    window = series_window(keys)
    bounds = {
        "first_month": F.min("ds").over(window),
        "last_month": F.max("ds").over(window),
    }
    return _with_length(series.withColumns(bounds))


def first_months(series: DataFrame, keys: Keys = (), count: int = 5) -> DataFrame:
    """Return the first ``count`` months of each series, with a 1-based row number ``seq``."""
    numbered_df = series.withColumn(
        "seq", row_number().over(ordered_series_window(keys))
    )
    return numbered_df.filter(col("seq") <= count)


def last_months(series: DataFrame, keys: Keys = (), count: int = 5) -> DataFrame:
    """Return the last ``count`` months of each series, with a 1-based ``seq`` in date order."""
    row_number_desc = row_number().over(series_window(keys).orderBy(desc("ds")))
    tail = series.withColumn("seq", row_number_desc).filter(col("seq") <= count)
    return first_months(tail, keys, count)


def head_and_tail(series: DataFrame, keys: Keys = (), count: int = 5) -> DataFrame:
    """Return the first and last ``count`` months of each series, labelled by ``side``."""
    head = first_months(series, keys, count).withColumn("side", lit("head"))
    tail = last_months(series, keys, count).withColumn("side", lit("tail"))
    return head.union(tail).select(*keys, "side", "seq", "ds", "y")


def cast_amounts_to_double(df: DataFrame, columns: Keys = ()) -> DataFrame:
    """Cast ``columns`` (default: all decimals) to double. Call after summing to keep sums exact."""
    columns = columns or [
        name for name, dtype in df.dtypes if dtype.startswith("decimal")
    ]
    return df.withColumns({name: col(name).cast("double") for name in columns})


def _with_length(bounds: DataFrame) -> DataFrame:
    return bounds.withColumn("n_months", months_from("first_month", "last_month") + 1)
