"""Plans that run the streaming jobs over all currently available input."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.months import month_start
from tillcast.operators.exports import summarise_loaded_months
from tillcast.operators.series import cast_amounts_to_double
from tillcast.plans import inputs
from tillcast.sources.scratch import create_scratch_folder
from tillcast.streaming import exports, features, feed
from tillcast.streaming.runner import compute_files_per_batch, replay

log = logging.getLogger(__name__)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as a stream and summarise lines, files and sales by store number and month."""
    folder, (path, checkpoint) = inputs.restore_export_folder(
        spark, data_dir
    ), _create_stream_paths(spark)
    batch_size = compute_files_per_batch(spark, folder)
    exports.watch_exports(
        spark, folder, path, checkpoint, batch_size=batch_size
    ).awaitTermination()
    if n_rejected := exports.read_rejected_exports(spark, folder, path).count():
        log.warning("Refused %d files in all", n_rejected)
    return summarise_loaded_months(exports.orders_table(path).read(spark))


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order feed and write each valid delivery exactly once."""
    path, checkpoint = _create_stream_paths(spark)
    feed.write_clean_feed(
        _replay_feed(spark, data_dir), path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(path).drop("note")


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by store and month, using the latest version of each order line."""
    (path, checkpoint), month = _create_stream_paths(spark), month_start("order_date")
    feed.maintain_totals(
        _replay_feed(spark, data_dir), month, path, checkpoint
    ).awaitTermination()
    totals = feed.totals_table(path).read(spark)
    return totals.selectExpr(
        "store_id", "period AS ds", "n_lines", "double(sales) AS total_sales"
    )


def stream_forecast_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed sales against each store's monthly forecast, with the date it was reached."""
    (path, checkpoint), runs = _create_stream_paths(spark), inputs.forecast_runs(
        spark, data_dir
    )
    feed.maintain_pacing(
        _replay_feed(spark, data_dir), runs, path, checkpoint
    ).awaitTermination()
    return feed.read_pacing(spark, path)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed redeliveries, invalid dates, invalid amounts and backdated lines."""
    path, checkpoint = _create_stream_paths(spark)
    feed.monitor_quality(
        _replay_feed(spark, data_dir), path, checkpoint
    ).awaitTermination()
    return feed.quality_table(path).read(spark)


def stream_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each store's monthly series and features from streamed order lines."""
    path, checkpoint = _create_stream_paths(spark)
    lines = inputs.order_lines(spark, data_dir).select(*features.LINE_COLUMNS)
    features.maintain_features(replay(lines), path, checkpoint).awaitTermination()
    return cast_amounts_to_double(
        features.features_table(path).read(spark).drop("batch_id")
    )


def _replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(inputs.order_feed(spark, data_dir))


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    folder = create_scratch_folder(spark, "stream")
    return f"{folder}/table", f"{folder}/checkpoint"
