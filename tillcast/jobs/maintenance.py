"""Table maintenance jobs. Each is idempotent and safe to rerun after an interruption."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillcast.functions.aggregates import TOTAL_TYPE
from tillcast.operators.feed import find_invalid_messages, merge_feed
from tillcast.operators.keyed import Keys, spread
from tillcast.operators.ledger import apply_changes
from tillcast.operators.runs import merge_runs
from tillcast.operators.series import fill_gaps, monthly_totals
from tillcast.sources.folders import Folder
from tillcast.sources.tables import ParquetTable, TableLike, as_table
from tillcast.sources.versions import Version, VersionedFolder, get_subfolder_name

log = logging.getLogger(__name__)


def quarantine_feed(feed: DataFrame, quarantine: TableLike) -> int:
    """Quarantine invalid messages for senders to correct, and return their count."""
    return as_table(quarantine).replace(find_invalid_messages(feed))


def upsert_feed(feed: DataFrame, orders: TableLike, target: ParquetTable) -> int:
    """Merge the feed into the orders and write the result to ``target``.

    If ``target`` is the order table itself, also record a change log for `refresh_from_changes`.
    """
    spark = feed.sparkSession
    source = as_table(orders)
    merge = merge_feed(source.read(spark), feed)
    metadata = {}
    if isinstance(source, ParquetTable) and (version := source.current(spark)):
        if "loaded_files" in version.notes:
            metadata["loaded_files"] = source.attached(spark, version, "loaded_files")
        if source.path == target.path:
            metadata["changes"], changes = target.prepare_note(merge.changes)
            merge = merge._replace(changes=changes)
    return target.replace(merge.rows, **metadata)


def upsert_runs(runs: DataFrame, target: ParquetTable, keys: Keys) -> int:
    """Merge a batch of forecast runs into the table of current forecasts, creating it if needed."""
    version = target.current(runs.sparkSession)
    existing = version.read(runs.sparkSession) if version else None
    return target.replace(merge_runs(existing, runs, keys))


def refresh_from_changes(
    spark: SparkSession, orders: TableLike, monthly: ParquetTable, keys: Keys = ()
) -> str:
    """Refresh a monthly series table so that it matches a full rebuild from the order table.

    The table checkpoints the last order table version it processed. If only appends and merges
    have happened since, only their change logs are read, and replaced order lines are retracted.
    Any other write, such as a new `ingest_exports`, triggers a full rebuild. Returns the outcome:
    ``updated``, ``rebuilt`` or ``unchanged``.
    """
    source = as_table(orders)
    existing = monthly.current(spark)
    latest = source.current(spark) if isinstance(source, ParquetTable) else None
    checkpoint = existing.notes.get("covers") if existing else None
    if latest and checkpoint == _build_checkpoint(latest, keys):
        return "unchanged"
    changes = (
        _read_changes_since(spark, source, checkpoint, latest, keys)
        if latest and checkpoint
        else None
    )
    if changes is None:
        order_lines = latest.read(spark) if latest else source.read(spark)
        outcome = "rebuilt"
        df = apply_changes(None, order_lines.withColumn("sign", lit(1)), keys)
    else:
        outcome = "updated"
        df = apply_changes(existing.read(spark), changes, keys)
    monthly.replace(df, covers=latest and _build_checkpoint(latest, keys))
    log.info("%s was %s", monthly.path, outcome)
    return outcome


def refresh_monthly_series(
    order_lines: DataFrame,
    monthly: ParquetTable,
    keys: Keys = (),
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Add order lines loaded since the last refresh to a series table, creating it if needed.

    Intended for append-only order tables, including those written by other systems. It cannot
    retract lines, so it rejects a table that a feed has been merged into.

    A load-time watermark is committed together with the data, so no line is counted twice whether
    or not ``order_lines`` includes previously processed lines. Use ``loaded_before`` to exclude a
    load that is still in progress; by default all available lines are included.

    Returns the table with each row's ``previous_y`` and its ``outcome`` in this refresh:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    if "loaded_at" not in order_lines.columns or "origin" in order_lines.columns:
        raise ValueError(
            "Load times do not tell how these lines changed; use refresh_from_changes"
        )
    spark = order_lines.sparkSession
    loaded_at = col("loaded_at")
    existing = None
    if version := monthly.current(spark):
        existing = version.read(spark).withColumn("previous_y", col("y"))
        order_lines = order_lines.filter(
            loaded_at > _timestamp_literal(version.notes["loaded_through"])
        )
    if loaded_before:
        order_lines = order_lines.filter(
            loaded_at < _timestamp_literal(loaded_before.isoformat())
        )
    max_loaded_at = order_lines.agg(F.max(loaded_at).cast("string")).first()[0]
    if existing is not None and max_loaded_at is None:
        log.info("%s is up to date", monthly.path)
        return _with_outcome(existing)

    watermark = max_loaded_at or datetime.min.isoformat()
    totals = monthly_totals(
        order_lines.filter(loaded_at <= _timestamp_literal(watermark)), keys
    )
    totals = totals.withColumn("previous_y", lit(None).cast(TOTAL_TYPE))
    if existing is not None:
        sums = [
            F.sum(name).cast(TOTAL_TYPE).alias(name) for name in ("y", "previous_y")
        ]
        totals = (
            spread(totals.unionByName(existing), keys).groupBy(*keys, "ds").agg(*sums)
        )
    monthly.replace(fill_gaps(totals, keys), loaded_through=watermark)
    return _with_outcome(monthly.read(spark))


def _build_checkpoint(version: Version, keys: Keys) -> dict:
    return {
        "number": version.number,
        "subfolder": get_subfolder_name(version.path),
        "keys": list(keys),
    }


def _read_changes_since(
    spark: SparkSession,
    orders: ParquetTable,
    checkpoint: dict,
    latest: Version,
    keys: Keys,
) -> DataFrame | None:
    """Return the signed changes from the checkpoint to ``latest``, or None if any are missing."""
    version_numbers = range(checkpoint["number"], latest.number + 1)
    versions = list(map(VersionedFolder(spark, orders.path).version, version_numbers))
    if not versions or _build_checkpoint(versions[0], keys) != checkpoint:
        return None
    changes = [_read_change_log(spark, orders, version) for version in versions[1:]]
    if any(df is None for df in changes):
        return None
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), changes
    )


def _read_change_log(
    spark: SparkSession, orders: ParquetTable, version: Version
) -> DataFrame | None:
    """Return the signed changes of one append or merge, or None if not recorded or expired."""
    name = "added" if "added" in version.notes else "changes"
    entry = version.notes.get(name)
    if entry is None or not Folder(spark, orders.path).has(entry["subfolder"]):
        return None
    changes = orders.attached(spark, version, name)
    return changes.withColumn("sign", lit(1)) if name == "added" else changes


def _with_outcome(monthly: DataFrame) -> DataFrame:
    outcome = (
        "if(previous_y IS NULL, 'inserted', if(y = previous_y, 'unchanged', 'updated'))"
    )
    return monthly.withColumn("outcome", expr(outcome))


def _timestamp_literal(iso: str) -> Column:
    return lit(iso).cast("timestamp_ntz")
