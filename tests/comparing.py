"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.sources import warehouse

TABLES = (*warehouse.SCHEMAS, "saved_models")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = warehouse.path(data_dir, name)
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    actual_table = actual.toArrow()
    assert _schema_signature(actual_table) == _schema_signature(expected)
    assert_same_rows(_rows(actual_table), _rows(expected))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal within ``tolerance``, ignoring order.

    Rows are sorted by their exact-valued columns first, so floating-point noise cannot
    misalign them.
    """
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalise_type_name(field.type)) for field in table.schema]


def _normalise_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_struct(data_type):
        return str(
            {field.name: _normalise_type_name(field.type) for field in data_type}
        )
    if pa.types.is_nested(data_type):
        return f"[{_normalise_type_name(data_type.value_type)}]"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if isinstance(value, (float, list)) else repr(value) for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 100
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    return actual == expected
