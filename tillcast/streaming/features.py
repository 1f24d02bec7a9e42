"""Incrementally update each store's monthly series and model features from streamed order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.aggregates import TOTAL_TYPE
from tillcast.operators.features import lag_features, rolling_mean
from tillcast.operators.keyed import ordered_series_window
from tillcast.operators.series import fill_gaps, monthly_totals
from tillcast.sources.scratch import short_lived_scratch
from tillcast.streaming.batch_log import BatchLog
from tillcast.streaming.runner import start

_KEYS = ("store_id",)
LINE_COLUMNS = (*_KEYS, "order_date", "sales")
FEATURES = ("lag_1_month_sales", "lag_12_month_sales", "rolling_mean_3_month")


def features_table(path: str) -> BatchLog:
    """Return the table of ``y``, `FEATURES` and the latest ``batch_id`` per store and month."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        values = [
            max_by(name, "batch_id").alias(name)
            for name in ("y", *FEATURES, "batch_id")
        ]
        return df.groupBy(*_KEYS, "ds").agg(*values)

    features_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = (
        f"store_id bigint, ds date, y {TOTAL_TYPE}, {features_ddl}, batch_id bigint"
    )
    return BatchLog(path, schema, get_latest_records, key="store_id")


def maintain_features(
    lines: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Update a `features_table` after each batch of order lines, including arbitrarily late data.

    The table also serves as the stream's state. Each batch reads the affected stores' buckets, adds
    its monthly totals to the stored ones, and upserts rows from the earliest changed month onward.
    """
    table = features_table(path)

    @short_lived_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = monthly_totals(batch_df, _KEYS).persist()
        try:
            upserts = _compute_changed_rows(
                table.read_matching(batch_totals), batch_totals
            )
            table.add(
                upserts.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )
        finally:
            batch_totals.unpersist()

    writer = lines.select(*LINE_COLUMNS).writeStream.foreachBatch(process_batch)
    return start(lines.sparkSession, writer, checkpoint, every)


def _compute_changed_rows(stored_df: DataFrame, batch_totals: DataFrame) -> DataFrame:
    stored_totals = stored_df.select(*_KEYS, "ds", "y", lit(True).alias("same"))
    totals = (
        stored_totals.union(batch_totals.withColumn("same", lit(False)))
        .groupBy(*_KEYS, "ds")
        .agg(F.sum("y").cast(TOTAL_TYPE).alias("y"), F.every("same").alias("same"))
    )
    features = lag_features(_KEYS, (1, 12)) | {
        "rolling_mean_3_month": rolling_mean(_KEYS, 3)
    }
    is_history_unchanged = expr("every(same IS TRUE)").over(
        ordered_series_window(_KEYS)
    )
    features_df = fill_gaps(totals, _KEYS).withColumns(
        features | {"same": is_history_unchanged}
    )
    return features_df.filter("NOT same").drop("same")
