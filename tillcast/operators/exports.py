"""Validate, parse and profile CSV exports using each file's own header.

The input is the DataFrame of file parts read by `tillcast.sources.exports`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillcast.functions import csv_text
from tillcast.functions.aggregates import total
from tillcast.functions.months import month_start
from tillcast.functions.parsing import (
    column_named,
    is_integer,
    normalise_header_name,
    null_if_missing,
    parse_amount,
)
from tillcast.operators.cleaning import AMOUNT_HEADER, DATE_HEADER, invalid_value_counts

CORE_COLUMNS = ("order_date", "sales")
DEFAULT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "store_no",
    "segment",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "note",
)
# Map column holding a record's values for any number of extra columns.
OTHER_COLUMNS = "other_columns"
_EMPTY_FILE_REASON = "the file is empty"
_NUMERIC_TYPES = {"integer": "bigint", "number": "double"}


def check_headers(parts: DataFrame) -> DataFrame:
    """Return each file's normalised column names, header check results and ``loadable`` flag."""
    checked = _with_header_checks(parts.filter("starts_file"))
    return checked.drop("header", "text", "starts_file", "written_names")


def find_rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that failed `check_headers`, each with its first failure ``reason``."""
    return headers.filter("NOT loadable").select(
        "file_id", "file_name", _rejection_reason().alias("reason")
    )


def find_skipped_files(listed_files: DataFrame, scanned_files: DataFrame) -> DataFrame:
    """Return the listed files that the scan skipped, each with a ``reason``."""
    is_hidden = col("file_name").rlike("^[_.]")
    reason = when(
        is_hidden, "its name starts with _ or a dot, which hides it"
    ).otherwise(_EMPTY_FILE_REASON)
    return listed_files.join(scanned_files, "file_id", "left_anti").withColumn(
        "reason", reason
    )


def parse_export_records(
    parts: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Parse loadable files into records with ``file_id`` and ``columns`` as untrimmed strings.

    A value is null if it is missing, its record is truncated, or its file lacks the column.
    """
    return (
        parse_records_with_file_status(parts, columns)
        .filter("_file IS NULL")
        .drop("_file", OTHER_COLUMNS)
    )


def parse_records_with_file_status(
    parts: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS
) -> DataFrame:
    """Parse records and report each file's validation status in a single pass.

    Rows with a null ``_file`` are data records, as in `parse_export_records`, with the non-null
    values of any extra columns in `OTHER_COLUMNS`. Each file also produces one status row, whose
    ``_file`` holds the ``file_name`` and, if the file was rejected, the ``reason``.
    """
    if reserved_names := {"", "file_id", "_file", OTHER_COLUMNS}.intersection(columns):
        raise ValueError(
            f"Columns named {sorted(reserved_names)} can only be kept in {OTHER_COLUMNS}"
        )
    indexed_names = "transform(normalised_names, (name, place) -> struct(name, place))"
    files = (
        _with_header_checks(parts)
        .withColumn("wanted", lit(list(columns)))
        .selectExpr(
            "*",
            "transform(wanted, name -> int(array_position(normalised_names, name)) - 1) AS places",
            f"filter({indexed_names}, column -> NOT array_contains(wanted, column.name)) AS others",
        )
    )
    raw_records = when(col("loadable"), csv_text.records(col("text"))).otherwise(
        array(lit(""))
    )
    records = (
        files.select("*", posexplode(raw_records).alias("number", "record"))
        .withColumn("is_header", expr("starts_file AND number = 0"))
        .filter("loadable OR is_header")
        .select("*", _with_pushdown_barrier(_parse_fields(), "values"))
    )
    entries = "transform(others, other -> struct(other.name, get(values, other.place) AS value))"
    extra_values = (
        f"map_from_entries(filter({entries}, entry -> entry.value IS NOT NULL))"
    )
    file_status = struct("file_name", _rejection_reason().alias("reason"))
    return records.select(
        "file_id",
        *(
            expr(f"get(values, get(places, {i}))").alias(name)
            for i, name in enumerate(columns)
        ),
        expr(f"if(size(others) > 0, {extra_values}, map())").alias(OTHER_COLUMNS),
        when(col("is_header"), file_status).alias("_file"),
    )


def profile_columns(parts: DataFrame) -> DataFrame:
    """Return occurrence counts and the narrowest matching type for each column in loadable files."""
    # Keep header rows so that files can be counted, including those with no data records.
    indexed_records = posexplode(csv_text.records(col("text"))).alias(
        "number", "record"
    )
    records = _filter_loadable(parts).select("*", indexed_records)
    records = records.withColumn("is_header", expr("starts_file AND number = 0"))
    is_record = ~col("is_header")
    value = col("value")
    values = when(is_record, _parse_fields()).otherwise(array())
    pairs = arrays_zip(
        col("normalised_names").alias("column_name"), values.alias("value")
    )
    cells = records.select("is_header", inline(pairs)).filter("column_name IS NOT NULL")
    return cells.groupBy("column_name").agg(
        count_if("is_header").alias("n_files"),
        count_if(is_record).alias("n_records"),
        count(value).alias("n_present"),
        _narrowest_type(value).alias("inferred_type"),
    )


def infer_column_types(records: DataFrame) -> dict[str, str]:
    """Infer Spark types for all-numeric string columns with at least one non-null value."""
    string_columns = [name for name, dtype in records.dtypes if dtype == "string"]
    (types,) = records.agg(
        array([_narrowest_type(column_named(name)) for name in string_columns])
    ).first()
    return {
        name: _NUMERIC_TYPES[dtype]
        for name, dtype in zip(string_columns, types)
        if dtype in _NUMERIC_TYPES
    }


def cast_columns(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in ``types``; invalid values become null."""

    def cast_or_null(column: Column, dtype: str) -> Column:
        if dtype in ("int", "bigint"):
            column = when(is_integer(column), column)
        elif dtype in ("float", "double"):
            column = when(parse_amount(column).isNotNull(), column)
        return column.try_cast(dtype)

    string_columns = [
        name for name, dtype in records.dtypes if dtype == "string" and name in types
    ]
    return records.withColumns(
        {name: cast_or_null(column_named(name), types[name]) for name in string_columns}
    )


def count_header_variants(parts: DataFrame) -> DataFrame:
    """Return each raw header name with its normalised form and number of occurrences."""
    names = _with_header_checks(parts.filter("starts_file")).select(
        inline(arrays_zip("written_names", "normalised_names")).alias(
            "written", "normalised"
        )
    )
    return names.groupBy("written", "normalised").agg(count("*").alias("n_headers"))


def audit_load(headers: DataFrame, parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return record and invalid-value counts per loadable file, with its stored rows and sales."""
    source_stats = parsed.groupBy("file_id").agg(*invalid_value_counts())
    stored_stats = stored.groupBy("file_id").agg(
        count("*").alias("stored_rows"), total("sales").alias("stored_sales")
    )
    files = headers.filter("loadable").select("file_id")
    return (
        files.join(source_stats, "file_id", "left")
        .join(stored_stats, "file_id", "left")
        .fillna(0)
    )


def summarise_loaded_months(stored: DataFrame) -> DataFrame:
    """Aggregate loaded exports into line count, file count and sales per store number and month."""
    by_file = stored.groupBy(
        "store_no", month_start("order_date").alias("ds"), "file_id"
    ).agg(count("*").alias("n_lines"), F.sum("sales").alias("sales"))
    return by_file.groupBy("store_no", "ds").agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_files"),
        total("sales").alias("total_sales"),
    )


def _with_header_checks(parts: DataFrame) -> DataFrame:
    raw_names = coalesce(csv_text.split_fields(col("header")), array())
    with_names = parts.select("*", _with_pushdown_barrier(raw_names, "written_names"))
    normalised = col("normalised_names")
    return (
        with_names.withColumn(
            "normalised_names", transform("written_names", normalise_header_name)
        )
        .withColumns(
            {
                "has_order_date": array_contains("written_names", DATE_HEADER),
                "has_sales": array_contains("written_names", AMOUNT_HEADER),
                "has_collision": size(array_distinct(normalised)) < size(normalised),
            }
        )
        .withColumn(
            "loadable", expr("has_order_date AND has_sales AND NOT has_collision")
        )
    )


def _filter_loadable(parts: DataFrame) -> DataFrame:
    return _with_header_checks(parts).filter("loadable")


def _rejection_reason() -> Column:
    return (
        when(size("normalised_names") == 0, _EMPTY_FILE_REASON)
        .when(~col("has_order_date"), f"no column is named '{DATE_HEADER}'")
        .when(~col("has_sales"), f"no column is named '{AMOUNT_HEADER}'")
        .when(col("has_collision"), "two column names are equal once normalised")
    )


def _narrowest_type(value: Column) -> Column:
    return (
        when(count(value) == 0, "empty")
        .when(count(value) == count_if(is_integer(value)), "integer")
        .when(count(value) == count(parse_amount(value)), "number")
        .otherwise("text")
    )


def _parse_fields() -> Column:
    return transform(csv_text.split_fields(col("record")), null_if_missing)


def _with_pushdown_barrier(value: Column, name: str) -> Column:
    """Alias an expensive expression through a generator so predicate pushdown cannot inline it."""
    return explode(array(value)).alias(name)
