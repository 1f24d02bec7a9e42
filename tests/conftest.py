"""Shared pytest fixtures, including the Spark session and test data directories."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward_tables
from tests.building import TABLE_SCHEMAS, make_arrow_table
from tillcast.sources import warehouse
from tillcast.sources.versions import VersionedFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails the job just before or after its n-th table commit."""

    @contextmanager
    def inject_failure(number: int, after: bool = False):
        original_commit = VersionedFolder.commit
        call_counter = itertools.count(1)

        def commit_or_fail(*args, **kwargs):
            should_fail = next(call_counter) == number
            if after or not should_fail:
                original_commit(*args, **kwargs)
            if should_fail:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedFolder, "commit", commit_or_fail)
            yield

    return inject_failure


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write during a test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / os.environ.get("TEST_DATA_SIZE", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("awkward"))
    for name in TABLE_SCHEMAS:
        rows = getattr(awkward_tables, name)()
        pq.write_table(make_arrow_table(name, rows), warehouse.path(directory, name))
    return directory


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), warehouse.path(directory, name))
    return directory
