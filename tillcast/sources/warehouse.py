"""Retail tables, each stored as ``<name>.parquet`` in a single data directory.

``order_exports``
    Archive of raw CSV files, one row per file.
``order_lines``
    Stored order lines. A line may have been loaded more than once, so ``row_id`` is not unique.
    All columns except ``row_id`` and ``loaded_at`` are nullable.
``order_feed``
    Raw messages that insert or update lines. Rows with the same ``delivery_id`` are duplicates.
``stores``, ``products``
    Dimension tables, one row per id. Order lines may reference ids that are missing from them.
``saved_models``
    The model store, one row per store; see `tillcast.models.store`.
``forecast_runs``
    Historical forecasts, one row per store, issue date and month. Bounds may be null.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import ParquetTable

# The model store is not declared here: its stored schema is validated on load.
SCHEMAS = {
    "order_exports": "file_id bigint, file_name string, received_at timestamp_ntz,"
    " csv_bytes binary",
    "order_lines": "row_id bigint, order_id bigint, order_date timestamp_ntz, store_id bigint,"
    " customer_id bigint, segment string, product_id bigint, sales decimal(18,4), quantity int,"
    " discount double, note string, loaded_at timestamp_ntz",
    "order_feed": "delivery_id bigint, sent_at timestamp_ntz, row_id bigint, store_id bigint,"
    " product_id bigint, order_date string, sales string, note string",
    "stores": "store_id bigint, store_name string, sales_region string, opened_on date",
    "products": "product_id bigint, product_name string, category string, sub_category string,"
    " list_price decimal(18,4)",
    "forecast_runs": "store_id bigint, issued_on date, ds date, yhat double, yhat_lower double,"
    " yhat_upper double, trend double, yearly double",
}


def path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(data_dir: str, name: str) -> ParquetTable:
    """Return the named `ParquetTable` for use as a job input."""
    return ParquetTable(path(data_dir, name), SCHEMAS.get(name))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return table(data_dir, name).read(spark)
