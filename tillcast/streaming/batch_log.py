"""Append-only tables with exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, pmod
from pyspark.sql.types import StructType

from tillcast.operators.bloom import split_by_keys
from tillcast.operators.keyed import null_safe_join
from tillcast.session import get_task_count
from tillcast.sources.scratch import materialise
from tillcast.sources.versions import Version, VersionedFolder

Transform = Callable[[DataFrame], DataFrame]
# Key sets this large may be too big to broadcast, in which case a join would shuffle whole buckets.
BLOOM_FILTER_FROM = 100_000


class KeySummary(NamedTuple):
    """Key statistics used to prune a lookup: buckets, min and max key, and row count."""

    buckets: list[int]
    lowest: Any
    highest: Any
    n_rows: int


@dataclass(frozen=True)
class BatchLog:
    """An append-only table written one micro-batch at a time.

    The batch id is committed atomically with the data, so a batch replayed after a restart is
    detected and skipped. Without ``combine``, reads return all appended rows. With it, the rows are
    change records, such as increments or upserts, which ``combine`` merges on read.
    Every ``compact_every`` folders of the same size are compacted to keep the folder count low.

    With a ``key``, rows are hash-bucketed, using the stream's initial task count as the number of
    buckets.
    """

    path: str
    schema: str | StructType
    combine: Transform | None = None
    key: str | None = None
    compact_every: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first batch."""
        version = VersionedFolder(spark, self.path).current()
        return self._folded(
            self._rows(spark, version, version.folders if version else ())
        )

    def read_matching(
        self, keys_df: DataFrame, summary: KeySummary | None = None, exact: bool = True
    ) -> DataFrame:
        """Read the rows matching the keys in ``keys_df``, pruning by bucket and key range.

        A precomputed ``summary`` saves a pass over the keys. If ``exact`` is false, large lookups
        skip the join and rely on the Bloom filter alone, so they may return false positives.
        """
        spark, key = keys_df.sparkSession, col(self.key)
        if not (version := VersionedFolder(spark, self.path).current()):
            return self.read(spark)
        buckets, min_key, max_key, n_keys = (
            summary or keys_df.agg(*self._summary(version)).first()
        )
        is_candidate = col("bucket").isin(buckets) & (
            key.between(min_key, max_key) | key.isNull()
        )
        df = self._rows(spark, version, version.folders).filter(is_candidate)
        if n_keys >= BLOOM_FILTER_FROM:
            df, _ = split_by_keys(df, keys_df, self.key, n_keys)
            if not exact:
                return self._folded(df)
        return self._folded(
            null_safe_join(df, keys_df.select(key), [self.key], "left_semi")
        )

    def look_up(self, keys_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Return both sides of a key join: materialised ``keys_df`` and its candidate matches."""
        summary = None
        if version := VersionedFolder(keys_df.sparkSession, self.path).current():
            observation = Observation()
            keys_df = materialise(
                keys_df.observe(observation, *self._summary(version)), label
            )
            summary = KeySummary(**observation.get)
        else:
            keys_df = materialise(keys_df, label)
        return keys_df, self.read_matching(keys_df, summary, exact=False)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed. New columns are allowed."""
        spark = df.sparkSession
        versions = VersionedFolder(spark, self.path)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        staging_path = versions.draft()
        metadata = {"buckets": get_task_count(spark)}
        if latest := versions.current():
            if query_id != latest.notes["stream"]:
                raise RuntimeError(
                    f"{self.path} belongs to a stream with another checkpoint"
                )
            if batch_id < latest.notes["batch_id"]:
                raise RuntimeError(
                    f"{self.path} is ahead of the checkpoint of its stream"
                )
            if batch_id == latest.notes["batch_id"]:
                # Stateful operators commit their state only when their output is consumed.
                df.write.format("noop").mode("append").save()
                return
            folders, to_compact = latest.extended_by(staging_path, self.compact_every)
            metadata = {"buckets": latest.notes["buckets"], "folders": folders}
            existing_df = self._rows(spark, latest, to_compact).drop("bucket")
            df = existing_df.unionByName(df, allowMissingColumns=True)
            df = self._folded(df) if to_compact else df
        if self.key:
            bucketed = df.withColumn("bucket", self._bucket(metadata["buckets"]))
            bucketed = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", self.key
            )
            bucketed.write.partitionBy("bucket").parquet(staging_path)
        else:
            df.write.parquet(staging_path)
        schema = df.schema.jsonValue()
        versions.commit(
            staging_path, stream=query_id, batch_id=batch_id, schema=schema, **metadata
        )

    def _rows(self, spark: SparkSession, version: Version | None, folders) -> DataFrame:
        if version is None:
            return spark.createDataFrame([], self.schema).limit(0)
        if not self.key:
            return version.read(spark, folders)
        # Spark's partition discovery supports only one root folder per read.
        schema = StructType.fromJson(version.notes["schema"]).add("bucket", "integer")
        bucketed_version = version._replace(notes={"schema": schema.jsonValue()})
        folder_dfs = (bucketed_version.read(spark, [folder]) for folder in folders)
        return reduce(
            DataFrame.union, folder_dfs, spark.createDataFrame([], schema).limit(0)
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        df = df.drop("bucket") if self.key else df
        return self.combine(df) if self.combine else df

    def _summary(self, version: Version) -> list[Column]:
        buckets = collect_set(self._bucket(version.notes["buckets"]))
        aggregates = (buckets, F.min(self.key), F.max(self.key), count("*"))
        return [agg.alias(name) for agg, name in zip(aggregates, KeySummary._fields)]

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(self.key), n_buckets)
