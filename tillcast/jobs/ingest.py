"""Ingest a folder of CSV exports into the order table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from tillcast.functions.parsing import DATE_LAYOUTS, DateLayout, column_named
from tillcast.operators import exports
from tillcast.operators.cleaning import invalid_value_flags, parse_orders, repair_orders
from tillcast.sources.exports import read_folder_parts, list_exports
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import ParquetTable, TableLike, as_table

log = logging.getLogger(__name__)

# Suffix added to the order table's name for the companion table that lists rejected files.
REJECTED = "refused"


@dataclass(frozen=True)
class ExportFormat:
    """Options for reading exports.

    The default columns, and those named in ``columns``, become table columns. All others are stored
    in a single map column, so no file is too wide to load. Columns other than the date and the
    amount remain strings, unless ``infer_types`` enables numeric type inference.
    """

    layouts: Sequence[DateLayout] = DATE_LAYOUTS
    columns: Sequence[str] = ()
    infer_types: bool = False


class ParsedExports(NamedTuple):
    """The cleaned ``records``, and all ``files`` that were read, with a ``reason`` if rejected."""

    records: DataFrame
    files: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class IngestReport:
    """Summary of a load. ``refused`` is the stored table of rejected files and their reasons."""

    n_files: int
    n_records: int
    bad_dates: int
    bad_amounts: int
    stored_rows: int
    n_refused: int
    refused: DataFrame


def ingest_exports(
    spark: SparkSession,
    folder: str,
    orders: TableLike,
    export_format: ExportFormat = ExportFormat(),
    allow_empty: bool = False,
) -> IngestReport:
    """Overwrite the order table with the cleaned records of all valid files in a folder.

    Each CSV file is loaded or rejected as a whole, without affecting the others. Raises, leaving
    the table unchanged, if the folder is missing or unreadable, or if it has no valid files and
    ``allow_empty`` is not set.
    """
    parsed = read_orders(read_folder_parts(spark, folder), export_format)
    rejections = _write_rejected_files(
        list_exports(spark, folder), parsed.files, orders
    )
    if not parsed.counts["n_files"] and not allow_empty:
        raise ValueError("None of the exports can be loaded")
    stored_rows = as_table(orders).replace(parsed.records)
    return IngestReport(**parsed.counts, stored_rows=stored_rows, **rejections)


def append_exports(
    spark: SparkSession,
    folder: str,
    orders: ParquetTable,
    layouts: Sequence[DateLayout] = DATE_LAYOUTS,
) -> IngestReport:
    """Append the cleaned records of a folder's new files to an order table.

    Records are cast to the table's schema, and values that fail the cast become null. ``store_id``
    is populated from ``store_no`` and ``loaded_at`` is set to the current time. The loaded files
    and appended rows are recorded in the same commit as the data, so no file is loaded twice and
    `tillcast.jobs.maintenance.refresh_from_changes` only has to read the appended rows.
    """
    existing = orders.read(spark)
    version = orders.current(spark)
    listing = list_exports(spark, folder)
    if version and "loaded_files" in version.notes:
        loaded = orders.attached(spark, version, "loaded_files")
    else:
        loaded = (
            existing if "file_id" in existing.columns else listing.limit(0)
        ).select("file_id")
    loaded = loaded.distinct()
    types = dict(existing.dtypes)

    columns = [
        name
        for name in types
        if name not in ("file_id", "store_id", exports.OTHER_COLUMNS)
    ]
    parts = read_folder_parts(spark, folder).join(loaded, "file_id", "left_anti")
    parsed = read_orders(parts, ExportFormat(layouts, columns))
    # Materialise the few file status rows: they are mixed in with the records and used three times.
    files = materialise(parsed.files.hint("rebalance"), "files")
    rejections = _write_rejected_files(
        listing.join(loaded, "file_id", "left_anti"), files, orders
    )
    if parsed.counts["n_files"]:
        now = lit(datetime.now().isoformat())
        derived_cols = {
            "store_id": col("store_no"),
            "loaded_at": now,
            "origin": lit("kept"),
        }
        typed = exports.cast_columns(parsed.records.withColumns(derived_cols), types)
        order_lines = typed.select(*map(column_named, types))
        loaded = loaded.union(files.filter("reason IS NULL").select("file_id"))
        orders.append(order_lines, loaded_files=loaded, added=order_lines)
    stored_rows = parsed.counts["n_records"] - parsed.counts["bad_dates"]
    return IngestReport(**parsed.counts, stored_rows=stored_rows, **rejections)


def read_orders(
    parts: DataFrame, export_format: ExportFormat = ExportFormat()
) -> ParsedExports:
    """Validate and parse export file parts and collect counts, in a single pass over the text."""
    columns = dict.fromkeys([*exports.DEFAULT_COLUMNS, *export_format.columns])
    df = parse_orders(
        exports.parse_records_with_file_status(parts, list(columns)),
        export_format.layouts,
    )
    is_record = isnull("_file")
    counts = Observation()
    flags = {"n_files": ~is_record & isnull("_file.reason"), "n_records": is_record}
    flags |= {name: is_record & flag for name, flag in invalid_value_flags().items()}
    observed = df.observe(
        counts, *(count_if(flag).alias(name) for name, flag in flags.items())
    )
    df = materialise(observed, "records")
    log.info(
        "Read %(n_records)d records from %(n_files)d files:"
        " dropped %(bad_dates)d for their date, set %(bad_amounts)d amounts to 0",
        counts.get,
    )
    records = repair_orders(df.filter(is_record).drop("_file"))
    if export_format.infer_types:
        records = exports.cast_columns(records, exports.infer_column_types(records))
    return ParsedExports(
        records, df.filter(~is_record).select("file_id", "_file.*"), counts.get
    )


def _write_rejected_files(
    listing: DataFrame, statuses: DataFrame, orders: TableLike
) -> dict[str, object]:
    table = as_table(orders).companion(REJECTED)
    rejected = statuses.filter("reason IS NOT NULL").unionByName(
        exports.find_skipped_files(listing, statuses)
    )
    if n_rejected := table.replace(rejected.hint("rebalance")):
        log.warning("Refused %d files; the reasons are in %s", n_rejected, table)
    return {"n_refused": n_rejected, "refused": table.read(listing.sparkSession)}
