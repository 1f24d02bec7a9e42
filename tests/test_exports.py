"""Tests for CSV export parsing and ingestion. All files, including corrupt ones, are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime

import pytest

from tests.building import amount, make_df
from tests.comparing import assert_same_rows
from tillcast.functions.parsing import MISSING_TOKENS, normalise_name
from tillcast.jobs.ingest import REJECTED, ExportFormat, ingest_exports, read_orders
from tillcast.operators import cleaning, exports
from tillcast.operators.series import monthly_series
from tillcast.plans.steps.cleaning import csv_scan
from tillcast.sources import warehouse
from tillcast.sources.exports import (
    archive_parts,
    read_folder_parts,
    read_csv,
    restore_archive,
)
from tillcast.sources.tables import ParquetTable

DIRTY_CSV = """Row ID,Order Date,Sub-Category,Item No.,Sales
1,1/5/2015,Chairs,"Café 12"" tray, oak",100.50
2,01/31/2015,Chairs,A2,49.5
3,2/30/2015,Tables,A3,999
4,,Tables,A4,oops
5,3/1/2015,Tables,NA,"1,234"
6,4/10/2015,Chairs,A6,
7,4/11/2015,Tables,A7,-20.25
8,4/30/2015,Chairs,A8,1e3
9,4/30/2015,Chairs,A9,NaN
"""


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def orders(tmp_path):
    return ParquetTable(str(tmp_path / "orders"))


def write_files(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("latin-1"))
    return str(folder)


def parse_with_csv_module(text: str) -> list[dict]:
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    columns = list(map(normalise_name, header))
    return [
        {
            name: value
            for name, value in zip(columns, record)
            if value not in MISSING_TOKENS
        }
        for record in records
    ]


def make_random_csv(seed: int) -> str:
    """Generate CSV text with embedded commas, line breaks, and escaped and unescaped quotes."""
    rng = random.Random(seed)
    newline = rng.choice(["\n", "\r\n"])

    def make_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(
                ["", "NA", "plain", " é ", '12" tray', 'a""b', "a\\b", "\x85"]
            )
        length = rng.choice([0, 1, 5, 40])
        tokens = rng.choices(["a", ",", "\n", "\n\n", '""', "\r\n", "NA"], k=length)
        return '"' + "".join(tokens) + '"'

    records = [
        ",".join(make_field() for _ in range(rng.randint(1, 4))) for _ in range(150)
    ]
    header = 'Order Date,"Two\nLines",Sales,Note'
    return (
        newline * rng.choice([0, 9])
        + newline.join([header, *records])
        + newline * (seed % 2)
    )


@pytest.mark.parametrize("chunk_lines", [None, 1, 3, 50], ids="in chunks of {}".format)
def test_parsed_records_match_csv_module(spark, folder, configure, chunk_lines):
    texts = {seed: make_random_csv(seed) for seed in range(6)}
    write_files(folder, {f"{seed}.csv": text for seed, text in texts.items()})
    if chunk_lines:
        configure("spark.sql.files.maxPartitionBytes", "2000")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(chunk_lines))
        parts_df = read_folder_parts(spark, folder, whole_file_bytes=100)
        assert parts_df.groupBy("file_id").count().agg({"count": "min"}).first()[0] > 10
    else:
        parts_df = read_folder_parts(spark, folder)

    columns = ["order_date", "two\nlines", "sales", "note"]
    headers = exports.check_headers(parts_df).collect()
    assert [file.normalised_names for file in headers] == [columns] * 6
    expected = Counter(
        (file_id, *map(record.get, columns))
        for file_id, text in texts.items()
        for record in parse_with_csv_module(text)
    )
    assert (
        Counter(map(tuple, exports.parse_export_records(parts_df, columns).collect()))
        == expected
    )


@pytest.mark.parametrize("splits", [1, 1000])
def test_large_archived_file_is_split_across_partitions(spark, splits):
    header = "Order Date,Sales\n"
    texts = {1: header + '"1,\n""2",3\r\n\n' * 20_000, 2: header + "4,5", 3: ""}
    files = [(file_id, "a.csv", None, text.encode()) for file_id, text in texts.items()]
    splits = min(splits, spark.sparkContext.defaultParallelism)
    parts_df = archive_parts(
        make_df(spark, "order_exports", files).repartition(splits), 100
    )
    assert exports.check_headers(parts_df).count() == 3
    records = (
        exports.parse_export_records(parts_df)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert Counter(row[:3] for row in records) == {
        (1, '1,\n"2', "3"): 20_000,
        (2, "4", "5"): 1,
    }
    assert len({row[3] for row in records}) > 4


def test_file_metadata_matches_for_whole_and_chunked_reads(spark, folder):
    write_files(
        folder, {"Orders [1] 100%+é.CSV": DIRTY_CSV, "notes.txt": "not an export"}
    )
    whole_file_headers, chunked_headers = (
        exports.check_headers(
            read_folder_parts(spark, folder, whole_file_bytes=limit)
        ).collect()
        for limit in (10**6, 1)
    )
    assert whole_file_headers == chunked_headers
    assert [file.file_name for file in whole_file_headers] == ["Orders [1] 100%+é.CSV"]


def test_very_long_field_is_not_truncated(spark, folder):
    note = 'line ""one"",\n' * 100_000
    write_files(folder, {"1.csv": f'Order Date,Sales,Note\n1/5/2015,1,"{note}"\n'})
    record = exports.parse_export_records(
        read_folder_parts(spark, folder), ["note"]
    ).first()
    assert record.note == note.replace('""', '"')


def test_csv_scan_matches_csv_module_on_sample_exports(spark, data_dir):
    scanned_df = csv_scan(spark, data_dir)
    dtypes = dict(scanned_df.dtypes)
    assert (dtypes["quantity"], dtypes["discount"], dtypes["sales"]) == (
        "bigint",
        "double",
        "string",
    )

    converters = {"bigint": int, "double": float, "string": str}
    expected = []
    for file in warehouse.read(spark, data_dir, "order_exports").collect():
        text = bytes(file.csv_bytes).decode("latin-1")
        header = next(csv.reader(io.StringIO(text, newline="")), [])
        has_unique_columns = len(set(map(normalise_name, header))) == len(header)
        if has_unique_columns and {"Order Date", "Sales"} <= set(header):
            for record in parse_with_csv_module(text):
                known_fields = {
                    name: record.pop(name) for name in dtypes if name in record
                }
                typed_fields = {
                    name: converters[dtypes[name]](value)
                    for name, value in known_fields.items()
                }
                typed_fields[exports.OTHER_COLUMNS] = repr(sorted(record.items()))
                expected.append(
                    (file.file_id, *map(typed_fields.get, scanned_df.columns[1:]))
                )
    actual = [
        (*row[:-1], repr(sorted(row[-1].items()))) for row in scanned_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_read_csv_and_clean_single_export(spark, folder):
    cleaned_df = cleaning.clean_orders(
        read_csv(spark, write_files(folder, {"sales.csv": DIRTY_CSV}))
    )
    assert cleaned_df.dtypes == [
        ("row_id", "int"),
        ("order_date", "timestamp_ntz"),
        ("sub_category", "string"),
        ("item_no", "string"),
        ("sales", "decimal(18,4)"),
    ]
    items = dict(cleaned_df.select("row_id", "item_no").collect())
    assert (items[1], items[5]) == ('Café 12" tray, oak', None)
    assert [row.y for row in monthly_series(cleaned_df).orderBy("ds").collect()] == [
        150,
        0,
        0,
        979.75,
    ]


def test_cleaning_validates_column_names_eagerly(spark):
    with pytest.raises(ValueError, match="Sales"):
        cleaning.clean_orders(make_df(spark, "`Order Date` string, sales string", []))
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalise_columns(make_df(spark, "`A-B` string, `a b` string", []))


def test_typed_columns_are_not_parsed_again(spark):
    rows = [(datetime(2015, 1, 5).date(), value) for value in (1.5, float("nan"))]
    cleaned_df = cleaning.clean_orders(
        make_df(spark, "`Order Date` date, Sales double", rows)
    )
    assert sorted(cleaned_df.collect()) == [
        (datetime(2015, 1, 5), amount(y)) for y in (0, 1.5)
    ]


def test_ingest_reports_counts_and_rejection_reasons(spark, folder, orders):
    files = {
        "good.csv": DIRTY_CSV,
        "wider.csv": "Sales,Coupon,Order Date,File ID,\n5,X,2015-06-01,77,unnamed\n",
        "empty one.csv": "",
        "respelled.csv": "Order Date,sales\n1/5/2015,1\n",
        "colliding.csv": "Order Date,Sales,order_date\n1/5/2015,1,2\n",
    }
    report = ingest_exports(
        spark, write_files(folder, files), orders, ExportFormat(columns=["coupon"])
    )

    counts = (
        report.n_records,
        report.bad_dates,
        report.bad_amounts,
        report.stored_rows,
    )
    assert counts == (10, 2, 3, 8)
    assert dict(report.refused.select("file_name", "reason").collect()) == {
        "empty one.csv": "the file is empty",
        "respelled.csv": "no column is named 'Sales'",
        "colliding.csv": "two column names are equal once normalised",
    }
    coupon_row = orders.read(spark).filter("coupon = 'X'").first()
    assert (coupon_row.sales, coupon_row.other_columns) == (
        5,
        {"file_id": "77", "": "unnamed"},
    )


@pytest.mark.parametrize("ending", ["", "\n"])
@pytest.mark.parametrize("first_column", ["", '"a,\nb",', "a,"])
def test_bom_handling_matches_for_whole_and_chunked_reads(
    spark, folder, first_column, ending
):
    text = first_column + "Order Date,Sales" + "\n1/5/2015,1/6/2015" * 20 + ending
    write_files(folder, {"marked.csv": "\xef\xbb\xbf" + text, "plain.csv": text})
    whole_file_rows, chunked_rows = (
        sorted(
            map(
                repr,
                exports.parse_records_with_file_status(
                    read_folder_parts(spark, folder, limit)
                ).collect(),
            )
        )
        for limit in (10**6, 1)
    )
    assert whole_file_rows == chunked_rows
    assert len(whole_file_rows) == (42 if first_column == "a," else 22)


def test_every_file_is_loaded_or_recorded_as_rejected(spark, folder, orders):
    extra_columns = ",".join(f"c{i}" for i in range(2000))
    files = {f"bad {i}.csv": "Date,Sales\n" for i in range(35)}
    files |= {"_june.csv": DIRTY_CSV, "good.csv": DIRTY_CSV}
    files["wide.csv"] = (
        f"Order Date,Sales,{extra_columns}\n1/5/2015,7,{extra_columns}\n"
    )
    report = ingest_exports(spark, write_files(folder, files), orders)

    rejected = dict(
        orders.companion(REJECTED).read(spark).select("file_name", "reason").collect()
    )
    assert (report.n_files, report.n_refused) == (2, 36)
    assert (
        files.keys() - rejected == {"good.csv", "wide.csv"}
        and "name" in rejected["_june.csv"]
    )
    assert len(orders.read(spark).filter("sales = 7").first().other_columns) == 2000


def test_csv_scan_preserves_all_columns_of_wide_file(spark, tmp_path):
    extra_columns = ",".join(f"c{i}" for i in range(2000))
    content = f"Order Date,Sales,{extra_columns},Quantity\n1/5/2015,7,{extra_columns},3\n".encode()
    archive_df = make_df(spark, "order_exports", [(1, "wide.csv", None, content)])
    archive_df.write.parquet(warehouse.path(tmp_path, "order_exports"))
    [record] = csv_scan(spark, tmp_path).collect()
    assert (record.quantity, len(record.other_columns)) == (3, 2000)


def test_files_are_read_only_once(spark, folder):
    parsed = read_orders(
        read_folder_parts(
            spark, write_files(folder, {"good.csv": DIRTY_CSV, "bad.csv": "a\n"})
        )
    )
    write_files(folder, {"good.csv": "", "bad.csv": ""})
    assert (parsed.records.count(), parsed.files.count()) == (7, 2)


def test_ingest_overwrites_table_and_is_idempotent(spark, folder, orders):
    orders.replace(spark.range(100))
    write_files(folder, {"good.csv": DIRTY_CSV})
    snapshots = []
    for _ in range(2):
        ingest_exports(spark, folder, orders, ExportFormat(infer_types=True))
        snapshots.append(sorted(orders.read(spark).collect()))
    assert snapshots[0] == snapshots[1]
    assert [row.row_id for row in snapshots[0]] == [1, 2, 5, 6, 7, 8, 9]


def test_ingest_without_valid_files_leaves_table_unchanged(spark, folder, orders):
    orders.replace(spark.range(3))
    with pytest.raises(FileNotFoundError):
        ingest_exports(spark, str(folder / "absent"), orders)
    with pytest.raises(ValueError, match="None of the exports"):
        ingest_exports(
            spark, write_files(folder, {"other.csv": "Date,Sales\n"}), orders
        )
    assert orders.read(spark).count() == 3


def test_archive_is_restored_byte_for_byte(spark, folder):
    contents = {1: bytes(range(256)), -2: b""}
    archive_df = make_df(spark, "file_id bigint, csv_bytes binary", contents.items())
    assert restore_archive(archive_df, folder / "with space") == 2
    restored = {
        file.name: file.read_bytes() for file in (folder / "with space").iterdir()
    }
    assert restored == {"1.csv": contents[1], "-2.csv": b""}
