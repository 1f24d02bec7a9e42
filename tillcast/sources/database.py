"""Read and write relational database tables over JDBC."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, to_json

from tillcast.session import is_local
from tillcast.sources.scratch import create_scratch_folder
from tillcast.sources.tables import RowCountMismatch, verify_row_count

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillcast.database.url"
OPTION_PREFIX = "spark.tillcast.database.option."
CONNECTIONS_SETTING = "spark.tillcast.database.connections"
ROWS_PER_TRIP = 10_000
LOAD_ATTEMPTS = 3
LOAD_SLICE = "load_slice"


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. The caller supplies the URL and passes credentials in ``options``.

    If the numeric ``split_column`` is set, reads are partitioned on it into ``connections`` ranges.
    Writes open at most that many connections. Setting it to `LOAD_SLICE` adds an indexed synthetic
    partition column on write and drops it on read, which gives even partitions regardless of data
    skew. JDBC has no map type, so maps are stored as JSON strings.

    JDBC converts timestamps through the JVM's time zone, which shifts values around daylight saving
    transitions. ``timestamp_ntz`` columns are therefore stored as timestamps when the JVM runs in
    UTC, and as ISO strings otherwise; ``time_columns`` are read as ``timestamp_ntz`` either way.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 8
    time_columns: tuple[str, ...] = ("order_date", "loaded_at")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, with filters and column pruning pushed down to the database."""
        settings = self._settings(dbtable=self.name, **self._ranges(spark))
        df = spark.read.format("jdbc").options(**settings).load().drop(LOAD_SLICE)
        timestamp_columns = [name for name in self.time_columns if name in df.columns]
        return df.withColumns(
            {name: col(name).cast("timestamp_ntz") for name in timestamp_columns}
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count verified in the database.

        A task that fails just after committing is retried and writes duplicate rows. The row count
        check detects this, and the whole load is then retried.
        """
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS - 1):
            try:
                return self._load(df, expected_count)
            except RowCountMismatch as exc:
                log.warning("Loading %s again: %s", self.name, exc)
        return self._load(df, expected_count)

    def companion(self, suffix: str) -> "DatabaseTable":
        return replace(self, name=f"{self.name}_{suffix}", split_column=None)

    def _load(self, df: DataFrame, expected_count: int) -> int:
        spark = df.sparkSession
        map_columns = [name for name, dtype in df.dtypes if dtype.startswith("map")]
        df = df.withColumns({name: to_json(name) for name in map_columns})
        if not _jvm_runs_in_utc(spark):
            timestamp_columns = [
                name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
            ]
            df = df.withColumns(
                {name: col(name).cast("string") for name in timestamp_columns}
            )
        if self.split_column == LOAD_SLICE:
            df = df.withColumn(
                LOAD_SLICE, monotonically_increasing_id() % self.connections
            )
        settings = self._settings(dbtable=self.name, numPartitions=self.connections)
        df.write.format("jdbc").options(**settings).mode("overwrite").save()
        (stored_count,) = self._ask(spark, "COUNT(*) AS stored_rows")
        verify_row_count(stored_count, expected_count)
        if self.split_column == LOAD_SLICE:
            self._index_split_column(spark)
        log.info(
            "Stored and verified %d rows in database table %s", stored_count, self.name
        )
        return stored_count

    def _index_split_column(self, spark: SparkSession) -> None:
        """Index the partition column so that each read task avoids a full table scan."""
        settings = {
            name: str(value)
            for name, value in self._settings(dbtable=self.name).items()
        }
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(spark._jvm.PythonUtils.toScalaMap(settings))
        dialect = self._dialect(spark)
        index = dialect.quoteIdentifier(
            f"{self.name.rpartition('.')[2]}_{self.split_column}"
        )
        column = dialect.quoteIdentifier(self.split_column)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.createStatement().execute(
                f"CREATE INDEX {index} ON {self.name} ({column})"
            )

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _ranges(self, spark: SparkSession) -> dict[str, object]:
        lower_bound, upper_bound = self._bounds(spark)
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.connections,
        }

    def _bounds(self, spark: SparkSession) -> tuple:
        if self.split_column is None:
            return None, None
        if self.split_column == LOAD_SLICE:
            return 0, self.connections
        column = self._dialect(spark).quoteIdentifier(self.split_column)
        return self._ask(spark, f"MIN({column}) AS lowest, MAX({column}) AS highest")

    def _ask(self, spark: SparkSession, aggregates: str) -> Row:
        query = f"SELECT {aggregates} FROM {self.name}"
        return (
            spark.read.format("jdbc")
            .options(**self._settings(query=query))
            .load()
            .first()
        )

    def _settings(self, **overrides: object) -> dict[str, object]:
        batch_options = {"batchsize": ROWS_PER_TRIP, "fetchsize": ROWS_PER_TRIP}
        return {
            "url": self.url,
            "preferTimestampNTZ": True,
            **batch_options,
            **self.options,
            **overrides,
        }


def get_configured_table(
    spark: SparkSession,
    name: str,
    split_column: str | None = None,
    embedded_if_unset: bool = False,
) -> DatabaseTable:
    """Return a table in the database configured by the session's ``spark.tillcast.database.*``."""
    settings = spark.conf.getAll
    if URL_SETTING not in settings and not embedded_if_unset:
        raise ValueError(f"Set {URL_SETTING} to the JDBC URL of the database")
    options = {
        key.removeprefix(OPTION_PREFIX): value
        for key, value in settings.items()
        if key.startswith(OPTION_PREFIX)
    }
    url = settings.get(URL_SETTING) or create_embedded_database_url(spark)
    connections = int(settings.get(CONNECTIONS_SETTING, DatabaseTable.connections))
    return DatabaseTable(url, name, options, split_column, connections)


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database, for local experiments.

    Derby ships with Spark and runs without a server, so other processes cannot connect to it.
    """
    if not is_local(spark):
        raise RuntimeError(
            "Executors cannot share an embedded database; name one by its JDBC URL"
        )
    folder = create_scratch_folder(spark, "database").removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return f"jdbc:derby:{folder}/sales;create=true"


def _jvm_runs_in_utc(spark: SparkSession) -> bool:
    java_time = spark._jvm.java.time
    return (
        java_time.ZoneId.systemDefault().normalized().equals(java_time.ZoneOffset.UTC)
    )
