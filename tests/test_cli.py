"""End-to-end CLI tests, from ingesting exports to building the dashboard."""

import re
import shutil

import pytest

from tests.awkward_tables import order_exports
from tillcast.cli import main
from tillcast.jobs.dashboard import read_dashboard
from tillcast.operators.series import monthly_series
from tillcast.sources import database, warehouse
from tillcast.sources.tables import ParquetTable


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_stages_run_individually_against_database(spark, tmp_path, configure, caplog):
    configure(database.URL_SETTING, database.create_embedded_database_url(spark))
    (tmp_path / "sales.csv").write_bytes(order_exports()[0]["csv_bytes"])
    run("ingest", tmp_path / "sales.csv", "db:orders", "--infer-types")
    run("features", "db:orders", tmp_path / "features")
    run("train", "db:orders:store_no", tmp_path / "models", "--fourier-order", 2)
    run("publish", "db:orders", tmp_path / "models", "db:serving", "--width", 0.8)
    run("dashboard", "db:serving", tmp_path / "pages", "--width", 0.8)

    assert "Over 12 test months: MAE" in caplog.text
    assert ParquetTable(str(tmp_path / "features")).read(spark).count() == 28
    serving_df = database.get_configured_table(spark, "serving").read(spark)
    assert (
        serving_df.columns[:2] == ["Date", "Forecasted_Sales"]
        and serving_df.count() == 52
    )
    pages = read_dashboard(spark, tmp_path / "pages")
    assert pages["summary/headline"].first().forecast_months == 40
    bounds_df = pages["forecast/months"].join(
        serving_df, serving_df.Date == pages["forecast/months"].ds
    )
    assert bounds_df.filter("abs(lower_80 - Forecast_Lower_Bound) < 1e-6").count() == 40


def test_ingestion_commands_apply_export_format_flags(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sales.csv").write_text(
        "Order Date,Sales,Quantity,City\n13/2/2015,1,3,A\n"
    )
    flags = ("--day-first", "--infer-types", "--columns", "city")
    run("ingest", tmp_path / "in", tmp_path / "first", *flags)
    run(
        "run",
        *(tmp_path / name for name in ("in", "second", "models", "serving")),
        *flags
    )
    run(
        "watch",
        "exports",
        *(tmp_path / name for name in ("in", "third", "checkpoint")),
        *flags
    )
    for table in ("first", "second", "third/orders"):
        row = ParquetTable(str(tmp_path / table)).read(spark).first()
        assert (row.order_date.month, row.quantity, row.city) == (2, 3, "A")


def test_refresh_series_matches_full_rebuild_after_ingest_append_and_upsert(
    spark, awkward_dir, tmp_path
):
    orders_path = tmp_path / "orders"
    series_path = tmp_path / "monthly"
    key_args = ("--keys", "store_no")
    (tmp_path / "1.csv").write_bytes(order_exports()[0]["csv_bytes"])
    (tmp_path / "2.csv").write_text(
        "Order Date,Sales,Store No.,Row ID\n1/2/2010,4,1,1\n"
    )
    for command in (
        ("ingest", tmp_path / "1.csv", orders_path),
        ("append", tmp_path, orders_path),
        ("upsert", warehouse.path(awkward_dir, "order_feed"), orders_path, orders_path),
    ):
        run(*command)
        run("refresh-series", orders_path, series_path, *key_args)
        orders_df, series_df = (
            ParquetTable(str(path)).read(spark) for path in (orders_path, series_path)
        )
        expected_df = monthly_series(orders_df, ["store_no"])
        assert set(series_df.select(expected_df.columns).collect()) == set(
            expected_df.collect()
        )
    run("train", series_path, tmp_path / "models", *key_args)


def test_publish_loads_regressors_from_model_store(spark, awkward_dir, tmp_path):
    orders_path = warehouse.path(awkward_dir, "order_lines")
    models_path = tmp_path / "models"
    model_args = ("--regressor", "days", "day(last_day(ds))", "--cycle", "slow", 900, 1)
    run("train", orders_path, models_path, *model_args)
    run("publish", orders_path, models_path, tmp_path / "serving")
    serving_df = ParquetTable(str(tmp_path / "serving")).read(spark)
    assert (
        serving_df.filter("Type = 'Forecast' AND Forecasted_Sales IS NOT NULL").count()
        == 12
    )


def test_run_resume_and_retrain_by_store(spark, tmp_path, capsys):
    (tmp_path / "sales.csv").write_bytes(order_exports()[0]["csv_bytes"])
    orders_path = tmp_path / "orders"
    models_path = tmp_path / "models"
    key_args = ("--keys", "store_no")
    run(
        "run",
        tmp_path / "sales.csv",
        orders_path,
        models_path,
        tmp_path / "first",
        *key_args
    )
    run("resume", orders_path, tmp_path / "run", tmp_path / "second", *key_args)
    run_df, resume_df = (
        ParquetTable(str(tmp_path / name)).read(spark) for name in ("first", "second")
    )
    assert run_df.count() == 2 * (39 + 12) and set(run_df.collect()) == set(
        resume_df.collect()
    )
    run("retrain", orders_path, models_path, *key_args)
    assert re.search(r"kept\| +2\|", capsys.readouterr().out)


@pytest.mark.parametrize("stream", ["feed", "totals", "quality", "features"])
def test_streams_process_available_files_and_terminate(
    spark, awkward_dir, tmp_path, stream
):
    (tmp_path / "landing").mkdir()
    source = "order_lines" if stream == "features" else "order_feed"
    shutil.copy(warehouse.path(awkward_dir, source), tmp_path / "landing")
    run(
        "watch",
        stream,
        tmp_path / "landing",
        tmp_path / "table",
        tmp_path / "checkpoint",
    )
    assert any((tmp_path / "table").rglob("*.parquet"))


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    run("list")
    assert "saved_model_check: Which stores have" in capsys.readouterr().out
    run("query", "saved_model_check", awkward_dir, "--output", tmp_path)
    assert ParquetTable(str(tmp_path)).read(spark).columns == ["store_id", "verdict"]


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        ("upsert", ["order_feed", "order_lines"]),
        ("refresh-series", ["order_lines"]),
        ("merge-runs", ["forecast_runs"]),
        ("extract", ["order_lines"]),
        ("copy", ["stores"]),
    ],
)
def test_table_commands_write_non_empty_output(
    spark, awkward_dir, tmp_path, command, tables
):
    run(command, *(warehouse.path(awkward_dir, name) for name in tables), tmp_path)
    assert not ParquetTable(str(tmp_path)).read(spark).isEmpty()


def test_command_errors_propagate(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("train", tmp_path / "absent", tmp_path / "models")
