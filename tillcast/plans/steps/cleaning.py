"""Individual cleaning steps, from raw text to a stored table of order dates and amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillcast.functions.parsing import parse_amount, parse_date
from tillcast.operators import audits, cleaning, exports
from tillcast.operators.ordering import sort_evenly
from tillcast.operators.series import filter_complete_lines
from tillcast.plans import inputs
from tillcast.sources.scratch import materialise


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records and columns from the loadable exports, inferring column types."""
    rows = exports.parse_records_with_file_status(
        inputs.read_export_parts(spark, data_dir)
    )
    records = materialise(rows.filter("_file IS NULL").drop("_file"), "records")
    return exports.cast_columns(records, exports.infer_column_types(records))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exports that fail header validation, with the rejection reason."""
    return exports.find_rejected_files(
        exports.check_headers(inputs.read_export_headers(spark, data_dir))
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw column name in the exports with its normalised name."""
    return exports.count_header_variants(inputs.read_export_headers(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each feed message."""
    parsed = parse_date(col("order_date")).alias("parsed")
    return inputs.order_feed(spark, data_dir).select(
        "delivery_id", "order_date", parsed
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount of each feed message."""
    parsed = parse_amount(col("sales")).alias("parsed")
    return inputs.order_feed(spark, data_dir).select("delivery_id", "sales", parsed)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export records with an invalid date, and remaining records with an invalid amount."""
    return _read_parsed_records(spark, data_dir).agg(*cleaning.invalid_value_counts())


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop export records without a valid date, leaving invalid amounts null."""
    return cleaning.drop_undated(_read_parsed_records(spark, data_dir))


def fill_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid export amounts with 0, leaving invalid dates null."""
    return cleaning.fill_amounts(_read_parsed_records(spark, data_dir))


def clean_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch table with all columns of the cleaned feed and read it back."""
    table = inputs.create_scratch_table(spark, "clean")
    table.replace(
        cleaning.repair_orders(
            cleaning.parse_orders(inputs.order_feed(spark, data_dir))
        )
    )
    return table.read(spark)


def verify_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export records and return the written and stored row counts."""
    table = inputs.create_scratch_table(spark, "clean")
    rows_written = table.replace(
        cleaning.repair_orders(_read_parsed_records(spark, data_dir))
    )
    return table.read(spark).agg(
        lit(rows_written).cast("bigint").alias("rows_written"),
        count("*").alias("rows_stored"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's column types and non-null counts after parsing dates and amounts."""
    return audits.profile_table(
        cleaning.parse_orders(inputs.order_feed(spark, data_dir))
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order date and sales columns used for forecasting."""
    return inputs.order_lines(spark, data_dir).select("order_date", "sales")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep order lines with a non-null date and amount, as only these contribute to a series."""
    return filter_complete_lines(inputs.order_lines(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null order dates and amounts in ascending date order."""
    return sort_evenly(
        filter_complete_lines(table_scan(spark, data_dir)), ["order_date"]
    )


def _read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_orders(
        exports.parse_export_records(inputs.read_export_parts(spark, data_dir))
    )
