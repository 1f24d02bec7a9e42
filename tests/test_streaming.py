"""Tests for streaming jobs with late and duplicate input, failures and restarts."""

import itertools
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward_tables
from tests.building import (
    STORE_KEYS,
    make_arrow_table,
    make_df,
    make_forecast_row,
    line,
    make_feed_message,
    month,
)
from tests.comparing import assert_same_rows
from tillcast.functions.months import month_start
from tillcast.operators.features import lag_features, rolling_features
from tillcast.operators.feed import VERSION_ORDER, clean_feed
from tillcast.operators.keyed import latest_per_key
from tillcast.operators.series import monthly_series, monthly_totals
from tillcast.sources.versions import Version, VersionedFolder
from tillcast.sources.warehouse import SCHEMAS
from tillcast.streaming import exports, features, feed
from tillcast.streaming.batch_log import BatchLog
from tillcast.streaming.repeats import deduplicate_within_chunks
from tillcast.streaming.runner import replay, start, watch_folder


class LandingZone:
    """A test input folder in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, root, table: str):
        self.spark = spark
        self.table = table
        self.folder = root / "landing"
        self.sink = (str(root / "table"), str(root / "checkpoint"))
        self.numbers = itertools.count(1)
        self.folder.mkdir()

    def deliver(self, *rows) -> None:
        file_number = next(self.numbers)
        staging_file = self.folder / "_pending"
        pq.write_table(make_arrow_table(self.table, rows), staging_file)
        os.utime(staging_file, (file_number, file_number))
        staging_file.rename(self.folder / f"{file_number}.parquet")

    def stream(self):
        return watch_folder(
            self.spark, str(self.folder), SCHEMAS[self.table], batch_size=1
        )


@pytest.fixture
def messages(spark, tmp_path):
    return LandingZone(spark, tmp_path, "order_feed")


def run_monthly_totals_stream(messages: LandingZone) -> None:
    query = feed.maintain_totals(
        messages.stream(), month_start("order_date"), *messages.sink
    )
    query.awaitTermination()


def test_totals_apply_corrections_and_ignore_stale_versions(spark, messages):
    def process_batch(*rows):
        messages.deliver(*rows)
        run_monthly_totals_stream(messages)
        return feed.totals_table(messages.sink[0]).read(spark).collect()

    original = make_feed_message(5, "2014-03-01", 1, "1/9/2014", "10")
    assert process_batch(original) == [(1, month(0), 1, 10)]
    correction = make_feed_message(
        6, "2014-03-01", 1, "2/9/2014", "12.5", store_id=None
    )
    assert process_batch(correction) == [(None, month(1), 1, 12.5)]
    stale = make_feed_message(7, "2014-02-28", 1, "1/9/2014", "99")
    assert process_batch(original, correction, stale) == [(None, month(1), 1, 12.5)]


@pytest.mark.parametrize("spacing", [1, 2**40], ids=["dense ids", "sparse ids"])
def test_correction_writes_only_affected_state(spark, messages, spacing):
    messages.deliver(
        *(
            make_feed_message(i, "2014-03-01", i * spacing, "1/9/2014", "1")
            for i in range(500)
        )
    )
    messages.deliver(make_feed_message(500, "2014-03-02", 7 * spacing, "1/9/2014", "3"))
    run_monthly_totals_stream(messages)
    assert feed.totals_table(messages.sink[0]).read(spark).collect() == [
        (1, month(0), 500, 502)
    ]
    latest_version = VersionedFolder(spark, f"{messages.sink[0]}/_lines").current()
    assert spark.read.parquet(latest_version.path).count() == 1


def test_pacing_is_current_after_every_batch(spark, messages, stop_at_commit):
    runs = make_df(
        spark,
        "forecast_runs",
        [make_forecast_row(1, month(0), month(i), 10.0, 1) for i in (0, 1)],
    )

    def process_batch(*rows):
        messages.deliver(*rows)
        feed.maintain_pacing(messages.stream(), runs, *messages.sink).awaitTermination()
        return feed.read_pacing(spark, messages.sink[0]).collect()

    with stop_at_commit(1, after=True):
        process_batch(make_feed_message(1, "2014-03-01", 1, "1/9/2014", "12"))
    assert process_batch() == [(1, month(0), 12, 10, 1.2, month(0).replace(day=9))]
    correction = make_feed_message(2, "2014-03-02", 1, "2/9/2014", "5")
    assert process_batch(correction) == [(1, month(1), 5, 10, 0.5, None)]


def test_pacing_computes_affected_months_once_per_batch(spark, messages, written_plans):
    runs = make_df(
        spark, "forecast_runs", [make_forecast_row(1, month(0), month(0), 10.0, 1)]
    )
    messages.deliver(make_feed_message(1, "2014-03-01", 1, "1/9/2014", "12"))
    feed.maintain_pacing(messages.stream(), runs, *messages.sink).awaitTermination()
    plan = written_plans[VersionedFolder(spark, messages.sink[0]).current().path]
    assert "InMemoryTableScan" not in plan and plan.count("Join ") == 2


@pytest.mark.parametrize("bloom_filter_from", [0, 1000])
def test_pacing_handles_null_duplicate_and_invalid_lines(
    spark, messages, monkeypatch, bloom_filter_from
):
    monkeypatch.setattr(
        "tillcast.streaming.batch_log.BLOOM_FILTER_FROM", bloom_filter_from
    )
    runs = [
        make_forecast_row(store, month(0), month(0), 10.0, 1)
        for store in (1, 2, 3, None)
    ]
    # Synthetic messages with deliberate data quality issues.
    sales = [
        make_feed_message(i, "2014-03-01", i, "1/9/2014", "12", store_id=store)
        for i, store in enumerate([1, 2, None, 4])
    ]
    messages.deliver(
        *sales,
        sales[0],
        make_feed_message(4, "2014-03-01", 4, "1/2/2014", None, store_id=3),
    )
    messages.deliver(make_feed_message(5, "2014-03-02", 0, None, "99"))
    refund = make_feed_message(6, "2014-03-02", 5, "1/10/2014", "-12")
    messages.deliver(
        *sales,
        refund,
        make_feed_message(7, "2014-03-02", 1, "1/9/2014", "1", store_id=None),
    )
    query = feed.maintain_pacing(
        messages.stream(), make_df(spark, "forecast_runs", runs), *messages.sink
    )
    query.awaitTermination()
    assert sorted(feed.read_pacing(spark, messages.sink[0]).collect()) == [
        (1, month(0), 0, 10, 0, month(0).replace(day=9)),
        (3, month(0), 0, 10, 0, None),
    ]


@pytest.mark.parametrize(("commit", "after"), [(3, False), (3, True), (4, True)])
def test_totals_are_correct_after_restart(
    spark, messages, stop_at_commit, commit, after
):
    rng = random.Random(2)
    sent = [
        make_feed_message(
            delivery_id,
            f"2014-05-0{rng.randint(1, 3)}",
            rng.choice([-1, 1, 5000]) * rng.randint(0, 15),
            f"{rng.randint(1, 3)}/30/2014",
            rng.choice(["0.0001", "-7", "99999999999999.9999", "free"]),
            store_id=rng.choice([1, 2, None]),
        )
        for delivery_id in range(200)
    ]
    received = rng.sample(sent + sent[:40], 240)
    for offset in range(0, 240, 80):
        messages.deliver(*received[offset : offset + 80])

    with stop_at_commit(commit, after):
        run_monthly_totals_stream(messages)
    run_monthly_totals_stream(messages)
    cleaned = clean_feed(make_df(spark, "order_feed", sent))
    latest_lines = latest_per_key(cleaned, ["row_id"], VERSION_ORDER)
    expected = monthly_totals(latest_lines, STORE_KEYS, n_lines=F.count("*"))
    stored = feed.totals_table(messages.sink[0]).read(spark)
    assert_same_rows(
        stored.collect(), expected.select("store_id", "ds", "n_lines", "y").collect()
    )


def test_redelivered_message_is_deduplicated_after_restart(spark, messages):
    older, newer = (
        make_feed_message(i, f"20{i}-01-01", 1, "1/9/2014", "oops") for i in (14, 24)
    )
    for batch in ([newer, newer], [older, newer]):
        messages.deliver(*batch)
        feed.write_clean_feed(messages.stream(), *messages.sink).awaitTermination()
    stored = spark.read.parquet(messages.sink[0]).select(
        "delivery_id", "sales", "amount_filled"
    )
    assert sorted(stored.collect()) == [(14, 0, True), (24, 0, True)]


def test_long_running_stream_processes_new_files_and_preserves_session_config(
    spark, messages
):
    original_conf = spark.conf.getAll
    query = feed.monitor_quality(messages.stream(), *messages.sink, every="1 second")
    try:
        for count in (1, 2):
            messages.deliver(make_feed_message(count, "2014-03-01", 1, "3/1/2014", "1"))
            query.processAllAvailable()
            assert (
                feed.quality_table(messages.sink[0]).read(spark).first().n_rows == count
            )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_table_rejects_stream_with_different_checkpoint(spark, messages, tmp_path):
    messages.deliver(make_feed_message(1, "2014-03-01", 1, "3/1/2014", "1"))
    feed.monitor_quality(messages.stream(), *messages.sink).awaitTermination()
    new_query = feed.monitor_quality(
        messages.stream(), messages.sink[0], str(tmp_path / "new")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        new_query.awaitTermination()


def test_quality_counts_are_correct_after_restart(spark, messages, stop_at_commit):
    back_dated = make_feed_message(1, "2014-03-01", 1, "2/28/2014", None)
    for batch in (
        [back_dated],
        [back_dated, make_feed_message(2, "2014-03-01", 1, "", "")],
        [back_dated],
    ):
        messages.deliver(*batch)
    with stop_at_commit(1, after=True):
        feed.monitor_quality(messages.stream(), *messages.sink).awaitTermination()
    feed.monitor_quality(messages.stream(), *messages.sink).awaitTermination()
    assert feed.quality_table(messages.sink[0]).read(spark).collect() == [
        (month(2), 4, 2, 1, 1, 1)
    ]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before a commit", "after a commit"]
)
def test_features_are_correct_after_late_data_and_restart(
    spark, tmp_path, stop_at_commit, after
):
    landing = LandingZone(spark, tmp_path, "order_lines")
    lines = awkward_tables.order_lines()
    random.Random(4).shuffle(lines)
    for batch in (lines[:8], lines[8:40], lines[40:-3], lines[-3:]):
        landing.deliver(*batch)
    with stop_at_commit(3, after):
        features.maintain_features(landing.stream(), *landing.sink).awaitTermination()
    features.maintain_features(landing.stream(), *landing.sink).awaitTermination()

    stored = features.features_table(landing.sink[0]).read(spark).drop("batch_id")
    series = monthly_series(make_df(spark, "order_lines", lines), STORE_KEYS)
    expected = series.withColumns(
        lag_features(STORE_KEYS) | rolling_features(STORE_KEYS)
    )
    assert_same_rows(stored.collect(), expected.select(stored.columns).collect())


def test_batch_rewrites_only_affected_features(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "order_lines")
    landing.deliver(
        *(line(1, store, month(i), 5) for store in (1, 2) for i in range(6))
    )
    landing.deliver(line(2, 1, month(8), 5))
    features.maintain_features(landing.stream(), *landing.sink).awaitTermination()
    rewritten = (
        features.features_table(landing.sink[0]).read(spark).filter("batch_id = 1")
    )
    assert sorted(row[:2] for row in rewritten.collect()) == [
        (1, month(i)) for i in (6, 7, 8)
    ]


def test_single_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    log = BatchLog(str(tmp_path), "id bigint", key="id")
    for batch_id in (0, 1):
        log.add(spark.range(100), batch_id)
    for file in tmp_path.rglob("*.parquet"):
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist():
            # Corrupt the file so that reading any other bucket fails.
            file.write_bytes(b"spoiled")
    assert log.read_matching(spark.range(7, 8)).collect() == [(7,), (7,)]


@pytest.mark.parametrize("bloom_filter_from", [0, 1000])
def test_lookup_returns_exactly_the_requested_keys(
    spark, tmp_path, monkeypatch, bloom_filter_from
):
    monkeypatch.setattr(
        "tillcast.streaming.batch_log.BLOOM_FILTER_FROM", bloom_filter_from
    )
    df = spark.range(2000).selectExpr("nullif(id, 0) AS id")
    lookup_keys = df.filter("id IS NULL OR id % 9 = 0")
    log = BatchLog(str(tmp_path), "id bigint", key="id")
    log.add(df, 0)
    assert Counter(log.read_matching(lookup_keys).collect()) == Counter(
        lookup_keys.collect()
    )
    assert log.read_matching(lookup_keys.limit(0)).collect() == []


def test_bloom_filter_lookup_avoids_recount_and_semi_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillcast.streaming.batch_log.BLOOM_FILTER_FROM", 0)
    df = spark.range(2000).selectExpr("nullif(id, 0) AS id")
    log = BatchLog(str(tmp_path), "id bigint", key="id")
    log.add(df, 0)
    for method_name in ("agg", "count"):
        monkeypatch.setattr(
            type(df), method_name, lambda *_: pytest.fail("read the keys again")
        )
    lookup_keys, candidates = log.look_up(
        df.filter("id IS NULL OR id % 9 = 0"), "wanted"
    )
    assert Counter(lookup_keys.collect()) <= Counter(candidates.collect())
    assert len(lookup_keys.collect()) == 223 and len(candidates.collect()) < 250
    assert "LeftSemi" not in candidates._jdf.queryExecution().sparkPlan().toString()
    assert log.look_up(df.limit(0), "none")[1].collect() == []


def test_exports_load_exactly_once_across_restart(spark, tmp_path, stop_at_commit):
    folder = tmp_path / "in [box]"
    path = str(tmp_path / "t")
    checkpoint = str(tmp_path / "c")
    folder.mkdir()

    def run_stream():
        exports.watch_exports(
            spark, str(folder), path, checkpoint, batch_size=2
        ).awaitTermination()

    for name in ("a.csv", "resent [2].csv"):
        (folder / name).write_text("Order Date,Sales\n1/5/2015,1\n")
    with stop_at_commit(1, after=True):
        run_stream()
    extra_columns = ",".join(map(str, range(2000)))
    (folder / "wider.csv").write_text(
        f"Coupon,Sales,Order Date,{extra_columns}\nX,2,1/6/2015\n"
    )
    os.utime(folder / "wider.csv", (1, 1))
    (folder / "bad.csv").write_text("Date,Sales\n1/5/2015,1\n")
    (folder / "empty.csv").write_text("")
    (folder / "_hidden.csv").write_text("Order Date,Sales\n1/5/2015,1\n")
    run_stream()

    stored = (
        exports.orders_table(path).read(spark).select("sales", "other_columns.coupon")
    )
    assert Counter(stored.collect()) == {(1, None): 2, (2, "X"): 1}
    rejected = exports.read_rejected_exports(spark, str(folder), path).collect()
    assert sorted(file.file_name for file in rejected) == [
        "_hidden.csv",
        "bad.csv",
        "empty.csv",
    ]


def test_hot_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr(
        "if(id = 5, 2, 1L) AS row_id", "id AS version"
    )
    assert sorted(deduplicate_within_chunks(df, "row_id").collect()) == [
        (1, 0),
        (1, 3000),
        (1, 6000),
        (2, 5),
    ]


@pytest.mark.parametrize(("count", "partitions"), [(10, 1), (10, 2), (100_000, 3)])
def test_replay_emits_all_rows_in_multiple_batches(spark, tmp_path, count, partitions):
    batch_sizes = []
    stream = replay(spark.range(count, numPartitions=partitions))
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    )
    start(spark, writer, str(tmp_path)).awaitTermination()
    assert sum(batch_sizes) == count and len(batch_sizes) in (3, 4)


def test_batch_log_compacts_and_skips_replayed_batches(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    log = BatchLog(str(tmp_path), "id bigint", sum_ids, compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        log.add(spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1), batch_id)
    assert log.read(spark).first().id == 11_111
    assert len(log.read(spark).inputFiles()) == 2
    assert VersionedFolder(spark, tmp_path).superseded().count() == 3
    log.add(spark.range(1), 5)
    assert VersionedFolder(spark, tmp_path).superseded().count() == 4
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        log.add(spark.range(1), 0)


def test_commit_metadata_stays_small_over_many_batches():
    version = Version(1, "log/version-1", {})
    rewritten_batches = 0
    for number in range(2, 50_001):
        folders, compacted = version.extended_by(f"log/version-{number}", fan_in=16)
        rewritten_batches += sum(map(version.folders.get, compacted))
        version = Version(number, f"log/version-{number}", {"folders": folders})
        assert sum(folders.values()) == number and len(folders) < 4 * 16
    assert rewritten_batches < 3 * 50_000
