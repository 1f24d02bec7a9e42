"""Clean raw orders: drop rows with invalid dates and replace invalid amounts with 0.

Negative amounts are returns and duplicate rows may be legitimate, so both are kept.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillcast.functions.parsing import (
    AMOUNT_TYPE,
    DATE_LAYOUTS,
    DateLayout,
    normalise_name,
    parse_amount,
    parse_date,
)

# Headers required in every export. They must match exactly.
DATE_HEADER = "Order Date"
AMOUNT_HEADER = "Sales"


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise if a column is missing. Names are case- and whitespace-sensitive."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns {missing} are not among {df.columns}")
    return df


def normalise_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names; raise if this would produce duplicates."""
    names = [normalise_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns normalise to {duplicates}")
    return df.toDF(*names)


def parse_orders(
    raw: DataFrame, layouts: Sequence[DateLayout] = DATE_LAYOUTS
) -> DataFrame:
    """Parse ``order_date`` and ``sales``, converting missing or invalid values to null."""
    dtypes = dict(raw.dtypes)
    date = col("order_date")
    sales = col("sales")
    if dtypes["order_date"] in ("date", "timestamp", "timestamp_ntz"):
        date = date.cast("timestamp_ntz")
    else:
        date = parse_date(date.cast("string"), layouts)
    sales = (
        parse_amount(sales)
        if dtypes["sales"] == "string"
        else sales.try_cast(AMOUNT_TYPE)
    )
    return raw.withColumns({"order_date": date, "sales": sales})


def invalid_value_flags() -> dict[str, Column]:
    """Flag invalid dates and amounts in parsed rows. Amounts are flagged only for valid dates."""
    date_is_null = col("order_date").isNull()
    return {
        "bad_dates": date_is_null,
        "bad_amounts": ~date_is_null & col("sales").isNull(),
    }


def invalid_value_counts() -> list[Column]:
    """Return the ``n_records``, ``bad_dates`` and ``bad_amounts`` aggregates for parsed rows."""
    counts = [
        count_if(flag).alias(name) for name, flag in invalid_value_flags().items()
    ]
    return [F.count("*").alias("n_records"), *counts]


def drop_undated(parsed: DataFrame) -> DataFrame:
    """Drop rows with a null ``order_date``."""
    return parsed.filter("order_date IS NOT NULL")


def fill_amounts(parsed: DataFrame) -> DataFrame:
    """Fill null ``sales`` with 0."""
    return parsed.withColumn("sales", coalesce("sales", lit(0)))


def repair_orders(parsed: DataFrame) -> DataFrame:
    """Drop rows with null dates and fill null amounts with 0."""
    return fill_amounts(drop_undated(parsed))


def clean_orders(
    raw: DataFrame, layouts: Sequence[DateLayout] = DATE_LAYOUTS
) -> DataFrame:
    """Validate, rename, parse and repair a DataFrame that has the original export headers."""
    renamed = normalise_columns(require_columns(raw, (DATE_HEADER, AMOUNT_HEADER)))
    return repair_orders(parse_orders(renamed, layouts))
