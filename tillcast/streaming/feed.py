"""Streaming jobs for the order feed. None uses a watermark, as late data must never be dropped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.functions.aggregates import TOTAL_TYPE
from tillcast.functions.months import month_start
from tillcast.operators.accuracy import monthly_targets, pacing
from tillcast.operators.cleaning import invalid_value_flags, parse_orders
from tillcast.operators.feed import clean_feed
from tillcast.operators.keyed import latest_per_key
from tillcast.sources.scratch import materialise
from tillcast.streaming.batch_log import BatchLog
from tillcast.streaming.corrections import for_each_change
from tillcast.streaming.repeats import deduplicate_deliveries
from tillcast.streaming.runner import start

_STORE_KEYS = ["store_id"]
_STORE_MONTH_KEYS = [*_STORE_KEYS, "ds"]
_QUALITY_COUNTS = ("n_rows", "n_deliveries", "bad_dates", "bad_amounts", "back_dated")


def write_clean_feed(
    feed: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid deliveries and append them to a Parquet folder."""
    deliveries = deduplicate_deliveries(clean_feed(feed))
    writer = deliveries.writeStream.format("parquet").option("path", path)
    return start(feed.sparkSession, writer, checkpoint, every)


def totals_table(path: str, key: str | None = None) -> BatchLog:
    """Return the table of ``n_lines`` and ``sales`` per store and non-empty ``period``."""
    schema = f"store_id bigint, period date, n_lines bigint, sales {TOTAL_TYPE}"
    return BatchLog(path, schema, _aggregate_changes, key)


def maintain_totals(
    feed: DataFrame,
    period: Column,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a `totals_table` of current lines, by a ``period`` derived from ``order_date``.

    A correction retracts the line's previous amount from its previous store and period.
    """
    writer = _for_each_increment(feed, period, path, totals_table(path).add)
    return start(feed.sparkSession, writer, checkpoint, every)


def read_pacing(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `maintain_pacing`, as of its latest batch."""
    return (
        _pacing_table(path)
        .read(spark)
        .filter("sales_to_date IS NOT NULL")
        .drop("batch_id")
    )


def maintain_pacing(
    feed: DataFrame,
    runs: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute sales pacing against forecast for the store-months that each batch changes.

    Forecasts come from each store's latest run as of stream startup.
    """
    targets = materialise(monthly_targets(runs, _STORE_KEYS), "targets")
    daily_table = totals_table(f"{path}/_days", "store_id")
    pacing_table = _pacing_table(path)

    def update_pacing(increments: DataFrame, batch_id: int) -> None:
        daily_table.add(increments, batch_id)
        changed_keys = increments.select(
            *_STORE_KEYS, month_start("period").alias("ds")
        )
        batch_targets, daily_totals = daily_table.look_up(
            targets.join(changed_keys, _STORE_MONTH_KEYS, "left_semi"), "months"
        )
        # A month with no remaining lines gets a null-sales tombstone that supersedes older rows.
        pacing_df = pacing(
            daily_totals.withColumnRenamed("period", "day"),
            batch_targets,
            _STORE_KEYS,
            keep_unsold=True,
        )
        pacing_table.add(
            pacing_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    writer = _for_each_increment(
        feed, col("order_date").cast("date"), path, update_pacing
    )
    return start(feed.sparkSession, writer, checkpoint, every)


def quality_table(path: str) -> BatchLog:
    """Return the table of quality counts per ``sent_day``; only ``n_rows`` includes duplicates."""

    def sum_counts(changes: DataFrame) -> DataFrame:
        sums = [
            expr(f"coalesce(sum(bigint({name})), 0) AS {name}")
            for name in _QUALITY_COUNTS
        ]
        return changes.groupBy("sent_day").agg(*sums)

    counts_ddl = ", ".join(f"{name} bigint" for name in _QUALITY_COUNTS)
    return BatchLog(path, f"sent_day date, {counts_ddl}", sum_counts)


def monitor_quality(
    feed: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a `quality_table` of redeliveries, invalid values and lines from earlier months."""
    table = quality_table(path)
    sent_day = col("sent_at").cast("date").alias("sent_day")
    flags = invalid_value_flags() | {
        "n_deliveries": lit(True),
        "back_dated": month_start("order_date") < month_start("sent_at"),
    }
    flagged = (
        parse_orders(feed).withColumns(flags).select("delivery_id", sent_day, *flags)
    )
    raw_rows = feed.select(sent_day, lit(True).alias("n_rows"))
    indicators = deduplicate_deliveries(flagged).unionByName(
        raw_rows, allowMissingColumns=True
    )
    writer = indicators.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(table.combine(batch_df), batch_id)
    )
    return start(feed.sparkSession, writer, checkpoint, every)


def _for_each_increment(
    feed: DataFrame,
    period: Column,
    path: str,
    callback: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each batch's `totals_table` increments to ``callback``."""

    def process_changes(changes: DataFrame, batch_id: int) -> None:
        deltas = changes.withColumns(
            {"n_lines": col("sign"), "sales": expr("sign * sales")}
        )
        callback(_aggregate_changes(deltas), batch_id)

    messages = clean_feed(feed).withColumn("period", period)
    columns = ["store_id", "period", "sales"]
    return for_each_change(messages, columns, f"{path}/_lines", process_changes)


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    sales = F.sum("sales").cast(TOTAL_TYPE).alias("sales")
    totals = changes.groupBy("store_id", "period").agg(
        F.sum("n_lines").alias("n_lines"), sales
    )
    return totals.filter("n_lines != 0 OR sales != 0")


def _pacing_table(path: str) -> BatchLog:
    metrics_ddl = (
        "sales_to_date double, yhat double, attainment double, reached_on date"
    )
    schema = f"store_id bigint, ds date, {metrics_ddl}, batch_id bigint"
    return BatchLog(
        path, schema, lambda df: latest_per_key(df, _STORE_MONTH_KEYS, ["batch_id"])
    )
