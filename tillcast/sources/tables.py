"""Table abstractions that jobs read and overwrite in full."""

import logging
import os
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillcast.sources.folders import Folder, literal_path
from tillcast.sources.versions import Version, VersionedFolder, get_subfolder_name

log = logging.getLogger(__name__)

_APPENDS_PER_MERGE = 64


class RowCountMismatch(RuntimeError):
    """Raised when a table's row count differs from the number of rows written."""


class Table(Protocol):
    """Storage interface for job inputs and outputs."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, raising an error if it is missing or unreadable."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table, verify the row count by reading it back, and return the count."""

    def companion(self, suffix: str) -> "Table":
        """Return the sibling table whose name ends in ``_suffix``."""


TableLike = Table | str | os.PathLike


def as_table(table: TableLike) -> Table:
    """Wrap a path in a `ParquetTable`, or return an existing table unchanged."""
    return (
        ParquetTable(os.fspath(table))
        if isinstance(table, (str, os.PathLike))
        else table
    )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with atomic overwrites that can also read unversioned Parquet paths.

    ``schema`` skips schema inference for unversioned paths. ``view`` names a catalog view that
    tracks the current version, for SQL clients and dashboards.
    """

    path: str
    schema: str | None = None
    view: str | None = None

    def current(self, spark: SparkSession) -> Version | None:
        """Return the latest committed version, if any."""
        return VersionedFolder(spark, self.path).current()

    def read(self, spark: SparkSession) -> DataFrame:
        versions = VersionedFolder(spark, self.path)
        if version := versions.current():
            return version.read(spark)
        if not Folder(spark, self.path).exists() or versions.has_only_versions():
            raise FileNotFoundError(f"There is no finished table at {self.path}")
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(literal_path(self.path))

    def replace(self, df: DataFrame, **notes: Any) -> int:
        """Overwrite the table, storing ``notes`` as metadata in the same atomic commit.

        A metadata value may be a DataFrame, which can be read back with `attached`.
        """
        return self._write(
            df, VersionedFolder(df.sparkSession, self.path).draft(), notes
        )

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append rows with the same columns to an existing table, committing as `replace` does.

        Earlier appends are periodically compacted into the write and included in the returned
        count. Otherwise, a metadata value that is ``df`` itself is stored as a reference to the
        appended data instead of being written twice.
        """
        versions = VersionedFolder(df.sparkSession, self.path)
        if not (latest := versions.current()):
            return self.replace(self.read(df.sparkSession).unionByName(df), **notes)
        staging_path = versions.draft()
        folders, to_compact = latest.extended_by(staging_path, _APPENDS_PER_MERGE)
        output_df = latest.read(df.sparkSession, to_compact).unionByName(df)
        if not to_compact:
            notes |= {
                name: _build_version_metadata(staging_path, output_df)
                for name in notes
                if notes[name] is df
            }
        return self._write(output_df, staging_path, notes | {"folders": folders})

    def prepare_note(self, df: DataFrame) -> tuple[dict[str, Any], DataFrame]:
        """Stage ``df`` for a dependent write and return its metadata entry and the staged data.

        The data becomes part of the table only when that write commits the metadata entry.
        """
        spark = df.sparkSession
        staging_path = VersionedFolder(spark, self.path).draft()
        df.write.parquet(staging_path)
        return _build_version_metadata(staging_path, df), spark.read.schema(
            df.schema
        ).parquet(literal_path(staging_path))

    def attached(self, spark: SparkSession, version: Version, name: str) -> DataFrame:
        """Read a metadata entry that was passed as a DataFrame or created by `prepare_note`."""
        metadata = version.notes[name]
        return version._replace(notes=metadata).read(spark, [metadata["subfolder"]])

    def companion(self, suffix: str) -> "ParquetTable":
        return ParquetTable(f"{self.path.rstrip('/')}_{suffix}")

    def _write(self, df: DataFrame, staging_path: str, notes: dict[str, Any]) -> int:
        spark = df.sparkSession
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(staging_path)
        stored_count = (
            spark.read.schema(df.schema).parquet(literal_path(staging_path)).count()
        )
        verify_row_count(stored_count, written_count := observation.get["rows"])
        for name, value in notes.items():
            if isinstance(value, DataFrame):
                value.write.parquet(f"{staging_path}/_notes/{name}")
                subfolder = f"{get_subfolder_name(staging_path)}/_notes/{name}"
                notes[name] = {
                    "subfolder": subfolder,
                    "schema": value.schema.jsonValue(),
                }
        VersionedFolder(spark, self.path).commit(
            staging_path, schema=df.schema.jsonValue(), **notes
        )
        if self.view:
            source = (
                f"{literal_path(self.path)}/{{{','.join(self.current(spark).folders)}}}"
            )
            source = source.replace("`", "``")
            spark.sql(
                f"CREATE OR REPLACE VIEW {self.view} AS SELECT * FROM parquet.`{source}`"
            )
        log.info("Stored and verified %d rows in %s", written_count, self.path)
        return written_count


def verify_row_count(stored_count: int, written_count: int) -> None:
    """Raise `RowCountMismatch` if the row count read back differs from the count written."""
    if stored_count != written_count:
        raise RowCountMismatch(
            f"Wrote {written_count} rows, but the table holds {stored_count}"
        )


def _build_version_metadata(staging_path: str, df: DataFrame) -> dict[str, Any]:
    return {
        "subfolder": get_subfolder_name(staging_path),
        "schema": df.schema.jsonValue(),
    }
