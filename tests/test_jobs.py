"""Tests for batch job idempotency, recovery after interruption and failure handling."""

import re
import shutil
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests.building import (
    STORE_KEYS,
    make_df,
    line,
    make_order_lines,
    make_feed_message,
    model,
    month,
)
from tillcast.jobs import dashboard, maintenance, publishing, training
from tillcast.jobs.features import build_features
from tillcast.jobs.ingest import append_exports
from tillcast.jobs.reporting import report_fits
from tillcast.models.spec import ModelSpec
from tillcast.models.store import load_models, filter_usable_models
from tillcast.operators.series import monthly_series
from tillcast.sources import warehouse
from tillcast.sources.tables import ParquetTable
from tillcast.sources.versions import VersionedFolder


@pytest.fixture
def new_table(tmp_path):
    return lambda name: ParquetTable(str(tmp_path / name))


@pytest.fixture
def given(awkward_dir):
    return lambda name: warehouse.table(awkward_dir, name)


def content(spark, table) -> Counter:
    return Counter(map(repr, table.read(spark).collect()))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, given, new_table, tmp_path, stop_at_commit
):
    def run(name, serving, **kwargs):
        run_dir = str(tmp_path / name)
        return publishing.run_or_resume(
            spark, given("order_lines"), run_dir, serving, STORE_KEYS, **kwargs
        )

    serving = new_table("serving")
    uninterrupted = new_table("undisturbed")
    serving.replace(spark.range(3))
    with stop_at_commit(2):
        run("stopped", serving)
    with stop_at_commit(2):
        run("stopped", serving)
    assert serving.read(spark).count() == 3

    assert run("stopped", serving) == ["serving"]
    assert run("stopped", serving) == []
    assert run("whole", uninterrupted) == ["series", "models", "serving"]
    assert content(spark, serving) == content(spark, uninterrupted)
    assert run("stopped", serving, spec=ModelSpec(fourier_order=3)) == [
        "models",
        "serving",
    ]


def test_pipeline_handles_dates_centuries_apart(spark, new_table, tmp_path):
    (tmp_path / "1.csv").write_text(
        "Order Date,Sales\n1/1/1678,5\n6/6/2020,7\n12/31/2261,9\n"
    )
    tables = [new_table(name) for name in ("orders", "models", "serving")]
    run = publishing.forecast_from_exports(spark, str(tmp_path / "1.csv"), *tables)
    assert (run.ingest.stored_rows, run.published_rows) == (3, 12 * (2262 - 1678 + 1))
    assert run.training.scores().first().status == "ok"


def test_jobs_return_metrics_regardless_of_log_level(spark, new_table, caplog):
    caplog.set_level("ERROR", "tillcast")
    orders = new_table("orders")
    totals = {1: [100 + i * i % 17 for i in range(50)], 2: [5] * 20}
    orders.replace(make_df(spark, "order_lines", make_order_lines(totals)))
    periods = (
        2,
        70,
        46,
        26,
        "2015-01-01",
        "2017-02-01",
        20,
        "2015-01-01",
        "2018-02-01",
    )
    assert build_features(spark, orders, STORE_KEYS).report == periods

    run = training.train_models(spark, orders, new_table("models"), STORE_KEYS)
    assert (run.periods, run.fits) == (periods, (1, 0, 0, 1))
    assert run.seasonalities == [("yearly", 365.25, 10)]
    pooled = training.evaluate_pooled_regression(spark, orders, STORE_KEYS)
    for test_df, report in (
        (run.months().filter("split = 'test'"), run.errors),
        pooled,
    ):
        errors = np.array([row.y - row.yhat for row in test_df.collect()])
        mse = np.mean(errors**2)
        assert report == pytest.approx(
            (len(errors), np.abs(errors).mean(), mse, mse**0.5)
        )


def test_failed_and_unconverged_fits_are_counted_and_log_a_warning(spark, caplog):
    rows = [model(1), model(2, converged=False), {"store_id": 3, "status": "failed"}]
    assert report_fits(make_df(spark, "saved_models", rows)) == (2, 1, 1, 0)
    assert [record.levelname for record in caplog.records] == ["WARNING"]


def test_failed_stage_aborts_downstream_stages(spark, new_table, tmp_path):
    tables = [new_table(name) for name in ("orders", "models", "serving")]
    with pytest.raises(FileNotFoundError):
        publishing.forecast_from_exports(spark, str(tmp_path / "absent"), *tables)
    assert [table.current(spark) for table in tables] == [None] * 3


def test_training_fails_if_models_cannot_be_saved(spark, given, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="(?i)directory|mkdirs"):
        training.train_models(spark, given("order_lines"), tmp_path / "file" / "models")


def test_publishing_fails_if_model_store_is_missing(spark, given, new_table):
    tables = (new_table("absent"), given("order_lines"), new_table("serving"))
    with pytest.raises(FileNotFoundError):
        publishing.publish_forecast(spark, *tables)


def test_retraining_keeps_valid_models_and_is_idempotent(spark, given, new_table):
    orders = given("order_lines")
    merged = new_table("models")
    actions = training.retrain_stale(
        spark, orders, given("saved_models"), merged, STORE_KEYS
    )
    actions = dict(actions.select("store_id", "action").collect())
    assert (actions[1], actions[3], actions[4], actions[None]) == (
        "kept",
        "replaced",
        "replaced",
        "inserted",
    )
    models_df = load_models(spark, merged, STORE_KEYS)
    models_by_store = {row.store_id: row for row in models_df.collect()}
    for old_model in given("saved_models").read(spark).collect():
        assert (models_by_store[old_model.store_id] == old_model) == (
            actions[old_model.store_id] == "kept"
        )
    usable_store_ids = {
        row.store_id for row in filter_usable_models(models_df).collect()
    }
    assert usable_store_ids >= {
        store for store, action in actions.items() if action != "kept"
    }

    before = content(spark, merged)
    rerun_actions = training.retrain_stale(spark, orders, merged, merged, STORE_KEYS)
    assert {row.action for row in rerun_actions.collect()} == {"kept"}
    assert content(spark, merged) == before


def test_company_model_can_be_retrained(spark, given, new_table):
    orders = given("order_lines")
    models = new_table("models")
    training.train_models(spark, orders, models, test_months=15)
    actions = [
        training.retrain_stale(spark, orders, models, models).first().action
        for _ in "12"
    ]
    assert actions == ["replaced", "kept"]


def test_feed_upsert_is_idempotent_and_order_independent(spark, given, new_table):
    feed = given("order_feed").read(spark)
    single_batch = new_table("a")
    incremental = new_table("b")
    maintenance.upsert_feed(feed, given("order_lines"), single_batch)
    expected = content(spark, single_batch)
    maintenance.upsert_feed(feed, single_batch, single_batch)
    assert content(spark, single_batch) == expected

    maintenance.upsert_feed(
        feed.filter("delivery_id > 1"), given("order_lines"), incremental
    )
    maintenance.upsert_feed(feed.filter("delivery_id = 1"), incremental, incremental)
    assert content(spark, incremental) == expected


def test_interrupted_upsert_leaves_table_unchanged(spark, new_table, stop_at_commit):
    orders = new_table("orders")
    orders.replace(make_df(spark, "order_lines", [line(1, 1, "2019-01-01", 5)] * 2))
    feed = make_df(
        spark, "order_feed", [make_feed_message(1, "2019-05-01", 1, "2/2/2019", "6")]
    )
    with stop_at_commit(1):
        maintenance.upsert_feed(feed, orders, orders)
    assert [row.sales for row in orders.read(spark).collect()] == [5, 5]
    maintenance.upsert_feed(feed, orders, orders)
    assert [(row.sales, row.origin) for row in orders.read(spark).collect()] == [
        (6, "updated")
    ]


def test_refresh_is_incremental_and_does_not_double_count(
    spark, given, new_table, stop_at_commit
):
    lines = given("order_lines").read(spark)
    monthly = new_table("monthly")
    maintenance.refresh_monthly_series(
        lines, monthly, STORE_KEYS, loaded_before=datetime(2016, 1, 2, 2)
    )
    new_lines = lines.filter("loaded_at >= '2016-01-02 02:00:00'")
    with stop_at_commit(1):
        maintenance.refresh_monthly_series(new_lines, monthly, STORE_KEYS)
    outcomes = [
        {
            row.outcome
            for row in maintenance.refresh_monthly_series(
                batch_df, monthly, STORE_KEYS
            ).collect()
        }
        for batch_df in (new_lines, new_lines, lines)
    ]
    assert outcomes == [
        {"inserted", "updated", "unchanged"},
        {"unchanged"},
        {"unchanged"},
    ]
    stored_rows = monthly.read(spark).drop("previous_y").collect()
    assert Counter(stored_rows) == Counter(monthly_series(lines, STORE_KEYS).collect())


def test_refresh_retracts_rows_replaced_by_upsert(
    spark, new_table, tmp_path, stop_at_commit
):
    orders, monthly, rebuilt = (
        new_table(name) for name in ("orders", "monthly", "rebuilt")
    )
    lines = [line(1, 1, month(0), 5, discount=0.1)] * 2 + [line(2, 1, month(3), 6)]
    lines += [line(3, 2, month(0), 7), line(4, 9, month(1), 1)]
    orders.replace(make_df(spark, "order_lines", lines))
    (tmp_path / "1.csv").write_text(
        "Row ID,Order Date,Store No.,Sales,Quantity,Discount\n"
        "5,2/1/2014,1,2,3,0.5\n,2/1/2014,x,2,y,\n"
    )
    messages = [
        make_feed_message(i, "2000-01-01", i, "6/1/2014", "10", store_id=1)
        for i in (1, 3, 8)
    ]

    def refresh(table=monthly) -> str:
        return maintenance.refresh_from_changes(spark, orders, table, STORE_KEYS)

    assert [refresh(), refresh()] == ["rebuilt", "unchanged"]
    for expected_count in (2, 0):
        assert (
            append_exports(spark, str(tmp_path), orders).stored_rows == expected_count
        )
        maintenance.upsert_feed(make_df(spark, "order_feed", messages), orders, orders)
        with stop_at_commit(1):
            refresh()
        assert refresh() == "updated"
    assert refresh(rebuilt) == "rebuilt" and content(spark, monthly) == content(
        spark, rebuilt
    )
    first_store_rows = (
        monthly.read(spark).filter("store_id IN (1, 2)").orderBy("ds").collect()
    )
    assert [(row.y, row.units) for row in first_store_rows] == [
        (2, 3),
        (0, 0),
        (6, 0),
        (0, 0),
        (30, 0),
    ]
    with pytest.raises(ValueError, match="refresh_from_changes"):
        maintenance.refresh_monthly_series(
            orders.read(spark), new_table("by time"), STORE_KEYS
        )


def test_append_and_upsert_compute_new_rows_once(
    spark, new_table, tmp_path, written_plans
):
    orders = new_table("orders")
    orders.replace(make_df(spark, "order_lines", [line(1, 1, month(0), 5)]))
    (tmp_path / "1.csv").write_text("Row ID,Order Date,Sales\n2,2/1/2014,2\n")
    append_exports(spark, str(tmp_path), orders)
    record_scans = re.findall(
        r"FileScan parquet \[[^\]]*_file#", "".join(written_plans.values())
    )
    assert len(record_scans) == 2

    feed = make_df(
        spark, "order_feed", [make_feed_message(1, "2019-05-01", 1, "2/2/2019", "6")]
    )
    maintenance.upsert_feed(feed, orders, orders)
    assert sum("inserted" in plan for plan in written_plans.values()) == 1


def test_refresh_matches_rebuild_with_null_duplicate_and_invalid_rows(
    spark, new_table, tmp_path, monkeypatch
):
    # Make the second append trigger compaction, rewriting the existing rows with the new ones.
    monkeypatch.setattr("tillcast.sources.tables._APPENDS_PER_MERGE", 3)
    orders, monthly, rebuilt = (
        new_table(name) for name in ("orders [1]", "monthly", "rebuilt")
    )
    # These order lines and their data quality issues are synthetic.
    lines = [line(1, None, month(0), 5)] * 2 + [
        line(2, 1, None, 6),
        line(3, 1, month(0), None),
    ]
    lines += [line(4, 2, month(0), 7), line(5, 3, month(0), 7, discount=0.0)]
    messages = [
        make_feed_message(i, "2020-01-01", i, "1/1/2014", "7", store_id=i - 2)
        for i in (1, 4, 4, 5)
    ]
    orders.replace(make_df(spark, "order_lines", lines))

    def refresh(table=monthly) -> str:
        return maintenance.refresh_from_changes(spark, orders, table, STORE_KEYS)

    refresh()
    for name in ("1.csv", "2.csv"):
        (tmp_path / name).write_text(
            "Row ID,Order Date,Sales\n1,3/1/2014,2\n,4/1/2014,x\n6,,1\n"
        )
        append_exports(spark, str(tmp_path), orders)
    for feed in (messages, []):
        assert (
            maintenance.upsert_feed(make_df(spark, "order_feed", feed), orders, orders)
            == 7
        )
        assert refresh() == "updated"
    assert refresh(rebuilt) == "rebuilt" and content(spark, monthly) == content(
        spark, rebuilt
    )


def test_refresh_rebuilds_when_change_data_has_expired(spark, new_table):
    orders = new_table("orders")
    monthly = new_table("monthly")
    orders.replace(make_df(spark, "order_lines", [line(1, 1, month(0), 5)]))
    maintenance.refresh_from_changes(spark, orders, monthly, STORE_KEYS)
    feed = make_df(
        spark, "order_feed", [make_feed_message(1, "2019-05-01", 1, "2/2/2014", "6")]
    )
    maintenance.upsert_feed(feed, orders, orders)
    assert VersionedFolder(spark, orders.path).superseded().count() == 1
    shutil.rmtree(
        f"{orders.path}/{orders.current(spark).notes['changes']['subfolder']}"
    )
    assert (
        maintenance.refresh_from_changes(spark, orders, monthly, STORE_KEYS)
        == "rebuilt"
    )
    assert monthly.read(spark).select("ds", "y").collect() == [(month(1), 6)]


def test_stored_series_and_order_table_yield_same_features(spark, given, new_table):
    orders = given("order_lines")
    monthly = new_table("monthly")
    maintenance.refresh_monthly_series(orders.read(spark), monthly, STORE_KEYS)
    from_lines, from_series = (
        build_features(spark, table).table() for table in (orders, monthly)
    )
    assert Counter(from_lines.collect()) == Counter(from_series.collect())


def test_forecast_run_upsert_is_order_independent(spark, given, new_table):
    runs = given("forecast_runs").read(spark)
    single_batch = new_table("a")
    out_of_order = new_table("b")
    maintenance.upsert_runs(runs, single_batch, STORE_KEYS)
    is_recent = runs.issued_on >= month(55)
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        maintenance.upsert_runs(runs.filter(batch_filter), out_of_order, STORE_KEYS)
    assert content(spark, out_of_order) == content(spark, single_batch)


def test_next_month_forecast_is_null_without_actuals(spark):
    months = [(month(0), None, 5.0, 5.0)]
    comparison = make_df(
        spark, "ds date, y decimal(28,4), yhat double, trend double", months
    )
    headline = dashboard.build_page_datasets(comparison)["summary/headline"].first()
    assert (headline.total_forecast_sales, headline.next_month_forecast) == (5, None)


def test_dashboard_pages_are_replaced_atomically(
    spark, given, new_table, tmp_path, stop_at_commit
):
    dashboard_dir = str(tmp_path / "dashboard")
    serving = new_table("serving")

    def read_totals() -> list[float]:
        datasets = dashboard.read_dashboard(spark, dashboard_dir)
        page_names = {name.split("/")[0] for name in datasets}
        assert page_names == {"summary", "forecast", "seasonal", "variance"}
        assert not any(df.isEmpty() for df in datasets.values())
        return [
            datasets["summary/headline"].first().total_forecast_sales,
            datasets["forecast/months"].groupBy().sum("yhat").first()[0],
        ]

    dashboard.refresh_dashboard(
        spark, given("order_lines"), given("forecast_runs"), dashboard_dir
    )
    before = read_totals()
    assert before[0] == pytest.approx(before[1])
    publishing.publish_forecast(
        spark, given("saved_models"), given("order_lines"), serving, STORE_KEYS
    )
    with stop_at_commit(1):
        dashboard.refresh_from_serving(spark, serving, dashboard_dir)
    assert read_totals() == before
    dashboard.refresh_from_serving(spark, serving, dashboard_dir)
    published_total = serving.read(spark).groupBy().sum("Forecasted_Sales").first()[0]
    assert read_totals() == pytest.approx([published_total] * 2)
    dashboard.refresh_forecast_page(spark, given("forecast_runs"), dashboard_dir)
    assert read_totals() == pytest.approx([published_total, before[1]])
