"""Tests for table storage: atomic replacement, JDBC tables and scratch space."""

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.building import make_df, line
from tillcast.sources import database, scratch, tables
from tillcast.sources.database import (
    DatabaseTable,
    get_configured_table,
    create_embedded_database_url,
)
from tillcast.sources.folders import Folder
from tillcast.sources.tables import ParquetTable, RowCountMismatch
from tillcast.sources.versions import VersionedFolder


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = ParquetTable(str(tmp_path))
    table.replace(spark.range(3))
    old_snapshot = table.read(spark)
    assert table.replace(spark.range(10, 12)) == 2
    assert (ids(old_snapshot), ids(table.read(spark))) == ([0, 1, 2], [10, 11])


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = ParquetTable(str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('disk on fire')) id")
        )
    assert ids(table.read(spark)) == [0, 1, 2]


def test_task_retries_do_not_affect_rows_or_row_count(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    table = ParquetTable(str(tmp_path))
    assert (
        table.replace(spark.range(100).mapInArrow(fail_on_first_attempt, "id bigint"))
        == 100
    )
    assert ids(table.read(spark)) == list(range(100))


def test_uncommitted_rows_are_not_readable(spark, tmp_path, stop_at_commit):
    table = ParquetTable(str(tmp_path))
    with stop_at_commit(1):
        table.replace(spark.range(3))
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    table.replace(spark.range(1))
    assert ids(table.read(spark)) == [0]


def test_unversioned_parquet_folder_is_readable_until_replaced(
    spark, tmp_path, stop_at_commit
):
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    files = set((tmp_path / "plain").iterdir())
    table = ParquetTable(str(tmp_path / "plain"))
    with stop_at_commit(1):
        table.replace(spark.range(5))
    assert ids(table.read(spark)) == [0, 1]
    table.replace(table.read(spark).selectExpr("id + 1 AS id"))
    assert ids(table.read(spark)) == [1, 2]
    assert all(file.exists() for file in files)


def test_view_reflects_latest_table_version(spark, tmp_path):
    table = ParquetTable(str(tmp_path), view="published")
    for count in (2, 3):
        table.replace(spark.range(count).toDF("Mixed_Case"))
        assert (spark.table("published").count(), spark.table("published").columns) == (
            count,
            ["Mixed_Case"],
        )


def test_appends_write_only_new_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_APPENDS_PER_MERGE", 3)
    table = ParquetTable(str(tmp_path), view="growing")
    table.replace(spark.range(5))
    assert [table.append(spark.range(n, n + 1)) for n in (5, 6, 7)] == [1, 7, 1]
    assert ids(table.read(spark)) == ids(spark.table("growing")) == list(range(8))


def test_current_version_is_resolved_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "_matches")
    versions = VersionedFolder(spark, tmp_path)
    for number in range(1, 20):
        versions.commit(versions.draft(), turn=number)
        assert versions.current()[::2] == (number, {"turn": number})


def test_only_first_concurrent_writer_commits(spark, tmp_path):
    versions = VersionedFolder(spark, tmp_path)
    first_draft = versions.draft()
    second_draft = versions.draft()
    versions.commit(first_draft)
    with pytest.raises(OSError):
        versions.commit(second_draft)
    assert versions.current().path == first_draft


def test_write_with_missing_file_is_not_committed(spark, tmp_path, monkeypatch):
    table = ParquetTable(str(tmp_path / "sales [old]"))
    original_write = DataFrameWriter.parquet

    def write_and_delete_one_file(writer, path):
        original_write(writer, path)
        next(Path(path).glob("*.parquet")).unlink()

    table.replace(spark.range(3))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_one_file)
    with pytest.raises(RowCountMismatch, match="Wrote 8 rows, but the table holds 4"):
        table.replace(spark.range(8, numPartitions=2))
    assert ids(table.read(spark)) == [0, 1, 2]


def test_scratch_space_uses_configured_shared_folder(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    materialised = scratch.materialise(spark.range(3), "numbers")
    assert ids(materialised) == [0, 1, 2]
    assert all(file.startswith(tmp_path.as_uri()) for file in materialised.inputFiles())


def test_cleanup_removes_only_scratch_folders_created_in_context(spark, tmp_path):
    outer_folder = Folder(spark, scratch.create_scratch_folder(spark, "lasting"))
    with scratch.short_lived_scratch():
        scoped_folder = Folder(spark, scratch.create_scratch_folder(spark, "passing"))
    Folder(spark, tmp_path).remove_temporary()
    assert (outer_folder.exists(), scoped_folder.exists(), tmp_path.exists()) == (
        True,
        False,
        True,
    )


def test_cluster_requires_shared_folder_and_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tillcast.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)
    with pytest.raises(RuntimeError, match="JDBC URL"):
        create_embedded_database_url(spark)


@pytest.fixture(scope="module")
def url(spark) -> str:
    return create_embedded_database_url(spark)


@pytest.fixture(params=["UTC", "America/New_York"])
def jvm_zone(spark, request):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_zone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_zone)


def test_database_round_trip_preserves_values(spark, url, jvm_zone):
    # Cover the hours skipped and repeated by DST transitions, in both local time and UTC.
    timestamps = [
        f"2021-{day} 0{hour}:30:00"
        for day in ("03-14", "11-07")
        for hour in range(1, 8)
    ]
    sales = "-99999999999999.9999"
    note = "至急\n" * 3000
    rows = [
        line(row_id, 1, timestamp, sales, note=note)
        for row_id, timestamp in enumerate(timestamps)
    ]
    lines = make_df(spark, "order_lines", [*rows, *[line(99, None, None, None)] * 2])
    table = DatabaseTable(url, "orders", split_column="row_id", connections=3)
    table.replace(lines.limit(1))
    assert table.replace(lines) == 16
    stored = table.read(spark)
    assert stored.dtypes == lines.dtypes and stored.rdd.getNumPartitions() == 3
    assert stored.orderBy("row_id").collect() == lines.collect()


def test_duplicate_rows_are_read_evenly_across_partitions(spark, url):
    table = DatabaseTable(
        url, "copies", split_column=database.LOAD_SLICE, connections=4
    )
    table.replace(spark.range(0, 100, 1, 1).selectExpr("1 AS row_id"))
    rows = table.read(spark).selectExpr("*", "spark_partition_id()").collect()
    assert Counter(rows) == {(1, partition_id): 25 for partition_id in range(4)}
    indexes = spark.read.jdbc(
        url, "(SELECT conglomeratename FROM sys.sysconglomerates) AS names"
    )
    assert ("copies_load_slice",) in indexes.collect()


def test_load_retries_on_row_count_mismatch(spark, url, monkeypatch):
    expected_counts = []

    def double_count_on_first_attempt(stored, expected):
        expected_counts.append(expected)
        tables.verify_row_count(
            2 * stored if len(expected_counts) == 1 else stored, expected
        )

    monkeypatch.setattr(database, "verify_row_count", double_count_on_first_attempt)
    assert DatabaseTable(url, "retried").replace(spark.range(4)) == 4
    assert expected_counts == [4, 4]


def test_unreachable_database_raises(spark, url, tmp_path):
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseTable(f"jdbc:derby:{tmp_path}/absent", "orders").replace(spark.range(1))


def test_connection_settings_come_from_the_session(spark, configure):
    with pytest.raises(ValueError, match=database.URL_SETTING):
        get_configured_table(spark, "orders")
    # The URL and password are dummy values; no connection is opened.
    configure(database.URL_SETTING, "jdbc:postgresql://example.invalid/sales")
    configure(database.OPTION_PREFIX + "password", "made-up")
    configure(database.CONNECTIONS_SETTING, "40")
    table = get_configured_table(spark, "orders")
    assert table.connections == 40
    assert table.url.endswith("/sales") and table.options == {"password": "made-up"}
    assert "made-up" not in repr(table)
