"""Factories for test rows and small DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.models.store import MODEL_COLUMNS
from tillcast.sources.warehouse import SCHEMAS

STORE_KEYS = ("store_id",)
START_DATE = date(2014, 1, 1)
TABLE_SCHEMAS = SCHEMAS | {
    "saved_models": ", ".join(
        map(" ".join, [("store_id", "bigint"), *MODEL_COLUMNS.items()])
    )
}


def month(offset: int, start: date = START_DATE) -> date:
    """Return the first day of the month ``offset`` months after ``start``."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def amount(value: float | str) -> Decimal:
    return round(Decimal(value), 4)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls.

    ``schema`` is either a DDL string or a table name in `TABLE_SCHEMAS`.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_series_df(
    spark: SparkSession, totals: Mapping[int | None, Sequence[float]]
) -> DataFrame:
    """Build one monthly time series per store, starting in January 2014."""
    rows = [
        (store, month(offset), amount(y))
        for store, values in totals.items()
        for offset, y in enumerate(values)
    ]
    return make_df(spark, "store_id bigint, ds date, y decimal(28,4)", rows)


def line(
    row_id: int, store_id: int | None, order_time: str | date | None, sales, **overrides
) -> dict:
    """Build an order line. ``loaded_at`` defaults to early on the day after the order date."""
    ordered_at = datetime.fromisoformat(str(order_time)) if order_time else None
    return {
        "row_id": row_id,
        "store_id": store_id,
        "order_date": ordered_at,
        "sales": None if sales is None else amount(sales),
        "loaded_at": (ordered_at or datetime(2020, 1, 1)).replace(hour=2)
        + timedelta(days=1),
        **overrides,
    }


def make_order_lines(
    totals: Mapping[int | None, Sequence], start: date = START_DATE
) -> list[dict]:
    """Build one order line per store and month, skipping months whose total is None."""
    monthly_sales = [
        (store, month(offset, start), y)
        for store, values in totals.items()
        for offset, y in enumerate(values)
        if y is not None
    ]
    return [line(row_id, *fields) for row_id, fields in enumerate(monthly_sales, 1)]


def make_feed_message(
    delivery_id: int,
    sent_time: str,
    row_id: int,
    order_date,
    sales,
    store_id=1,
    **overrides
) -> dict:
    """Build a raw order feed message."""
    return {
        "delivery_id": delivery_id,
        "sent_at": datetime.fromisoformat(sent_time),
        "row_id": row_id,
        "store_id": store_id,
        "order_date": order_date,
        "sales": sales,
        **overrides,
    }


def make_forecast_row(
    store_id: int, issued_on: date, ds: date, yhat: float, half_width: float | None
) -> dict:
    """Build a forecast row with the prediction interval ``yhat`` +/- ``half_width``, if given."""
    bounds = (
        {}
        if half_width is None
        else {"yhat_lower": yhat - half_width, "yhat_upper": yhat + half_width}
    )
    key = {"store_id": store_id, "issued_on": issued_on, "ds": ds}
    return key | bounds | {"yhat": yhat, "trend": yhat, "yearly": 0.0}


def make_seasonality(**changes) -> dict:
    defaults = {"period": 365.25, "fourier_order": 1, "prior_scale": 10.0}
    return {"name": "yearly", "mode": "multiplicative"} | defaults | changes


def regressors(
    names=("year", "month", "quarter"), std: float | None = 2.0
) -> list[dict]:
    return [
        {"name": name, "mean": 2016.0 if name == "year" else 3.0, "std": std}
        for name in names
    ]


def model(store_id: int, **changes) -> dict:
    """Build a saved model row, by default a valid one trained on 2015 and 2016."""
    return {
        "store_id": store_id,
        "status": "ok",
        "converged": True,
        "n_train": 24,
        "train_start": month(12),
        "train_end": month(35),
        "y_scale": 1000.0,
        "k": 0.2,
        "m": 0.7,
        "sigma": 0.05,
        "changepoints": [0.25, 0.5],
        "delta": [0.1, 0.0],
        "seasonalities": [make_seasonality()],
        "regressors": regressors(),
        "beta": [0.3, -0.1, 0.02, 0.01, -0.01],
    } | changes
