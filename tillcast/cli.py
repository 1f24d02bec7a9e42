"""Run a job or a predefined query from the command line.

Specify a table as a Parquet path, or as db:NAME[:SPLIT_COLUMN] for a table in the database
configured by the Spark setting spark.tillcast.database.url.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillcast.functions.months import month_start
from tillcast.functions.parsing import DATE_LAYOUTS, DAY_FIRST, ISO, DateLayout
from tillcast.jobs import (
    dashboard,
    extracts,
    forecasting,
    maintenance,
    publishing,
    training,
)
from tillcast.jobs.features import build_features
from tillcast.jobs.ingest import ExportFormat, append_exports, ingest_exports
from tillcast.models.spec import (
    DEFAULT_SPEC,
    INTERVAL_WIDTH,
    PUBLISHED_MONTHS,
    ModelSpec,
)
from tillcast.operators.features import TEST_MONTHS, WARMUP_MONTHS
from tillcast.plans.catalogue import all_plans
from tillcast.sources.database import get_configured_table
from tillcast.sources.tables import ParquetTable, Table
from tillcast.sources.warehouse import SCHEMAS
from tillcast.streaming import feed
from tillcast.streaming.exports import watch_exports
from tillcast.streaming.features import maintain_features
from tillcast.streaming.runner import watch_folder

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

# Arguments whose values are resolved to Table objects.
_TABLE_ARGS = (
    "orders models serving runs feed source target quarantine plan output".split()
)
_STREAMING_JOBS = ("exports", "feed", "totals", "pacing", "quality", "features")
_MODEL_SPEC_OPTIONS = (
    "--changepoint-prior-scale",
    "--fourier-order",
    "--cycle",
    "--regressor",
    "--measure",
)
_EXPORT_FORMAT_OPTIONS = ("--infer-types", "--day-first", "--columns")
_NAMED_SQL_KWARGS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "SQL"),
}
_ARGUMENTS = {
    "folder": {"help": "folder of input files"},
    "orders": {"help": "the order table"},
    "models": {"help": "the model store"},
    "serving": {"help": "the table that the dashboard reads"},
    "runs": {"help": "table of issued forecasts"},
    "feed": {"help": "table of raw feed messages"},
    "source": {"help": "table to read"},
    "target": {"help": "table to write"},
    "path": {"help": "folder in which the result is kept"},
    "run_folder": {"help": "folder that identifies the run and keeps its stages"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "stream": {"choices": _STREAMING_JOBS},
    "name": {
        "choices": all_plans(),
        "metavar": "name",
        "help": "one of those shown by 'list'",
    },
    "data_dir": {"help": "folder of the retail tables"},
    "--keys": {"nargs": "*", "default": [], "help": "columns that identify a series"},
    "--infer-types": {
        "action": "store_true",
        "help": "store numeric columns as numbers",
    },
    "--day-first": {
        "action": "store_true",
        "help": "read 4/3/2021 as the 4th of March",
    },
    "--columns": {
        "nargs": "*",
        "default": [],
        "help": "unusual columns to store by themselves",
    },
    "--by-load-time": {"action": "store_true", "help": "for a table that only grows"},
    "--cycle": {
        **_NAMED_SQL_KWARGS,
        "nargs": 3,
        "metavar": ("NAME", "DAYS", "ORDER"),
        "help": "add a seasonality",
    },
    "--regressor": {
        **_NAMED_SQL_KWARGS,
        "help": "add a regressor, such as: days 'day(last_day(ds))'",
    },
    "--measure": {
        **_NAMED_SQL_KWARGS,
        "help": "add one from the lines, such as: offers 'avg(discount)'",
    },
    "--plan": {"help": "table of the models' measures for the coming months"},
    "--runs": {"help": "table of issued forecasts, for pacing"},
    "--test-months": {"type": int, "default": TEST_MONTHS},
    "--warmup-months": {"type": int, "default": WARMUP_MONTHS},
    "--changepoint-prior-scale": {
        "type": float,
        "default": DEFAULT_SPEC.changepoint_prior_scale,
    },
    "--fourier-order": {"type": int, "default": DEFAULT_SPEC.fourier_order},
    "--months-ahead": {"type": int, "default": PUBLISHED_MONTHS},
    "--width": {
        "type": float,
        "default": INTERVAL_WIDTH,
        "help": "coverage of the bounds",
    },
    "--quarantine": {"help": "table for the messages that cleaning drops or repairs"},
    "--every": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--output": {
        "help": "table to store the result in, instead of showing its first rows"
    },
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arguments
        return command

    return register


@_register_command("ingest", "folder", "orders", *_EXPORT_FORMAT_OPTIONS)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Replace the order table with a folder's cleaned CSV exports."""
    ingest_exports(spark, args.folder, args.orders, _build_export_format(args))


@_register_command("append", "folder", "path", "--day-first")
def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a folder's new CSV exports to a Parquet order table."""
    append_exports(spark, args.folder, ParquetTable(args.path), _get_date_layouts(args))


@_register_command("features", "orders", "target", "--keys", "--test-months")
def _build_features(spark: SparkSession, args: Arguments) -> None:
    """Write the monthly feature table with its train/test split."""
    args.target.replace(
        build_features(spark, args.orders, args.keys, args.test_months).table()
    )


@_register_command(
    "train",
    "orders",
    "models",
    "--keys",
    "--test-months",
    "--warmup-months",
    *_MODEL_SPEC_OPTIONS,
)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit, evaluate and save one model per series."""
    months = (args.test_months, args.warmup_months)
    training.train_models(
        spark, args.orders, args.models, args.keys, _build_model_spec(args), *months
    )


@_register_command("retrain", "orders", "models", "--keys", *_MODEL_SPEC_OPTIONS)
def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain only missing, corrupt or stale models."""
    tables = (args.orders, args.models, args.models)
    training.retrain_stale(spark, *tables, args.keys, _build_model_spec(args)).groupBy(
        "action"
    ).count().show()


@_register_command(
    "publish",
    "orders",
    "models",
    "serving",
    "--keys",
    "--months-ahead",
    "--width",
    "--plan",
)
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Replace the serving table with forecasts from the saved models."""
    tables = (args.models, args.orders, args.serving)
    plan = args.plan and args.plan.read(spark)
    publishing.publish_forecast(
        spark, *tables, args.keys, args.months_ahead, args.width, plan
    )


@_register_command("products", "orders", "target")
def _forecast_products(spark: SparkSession, args: Arguments) -> None:
    """Forecast next year for every product in every store."""
    forecasting.forecast_products(spark, args.orders, args.target)


@_register_command(
    "run",
    "folder",
    "orders",
    "models",
    "serving",
    "--keys",
    *_MODEL_SPEC_OPTIONS,
    *_EXPORT_FORMAT_OPTIONS,
)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline: ingest, train and publish."""
    tables = (args.orders, args.models, args.serving)
    settings = (args.keys, _build_model_spec(args), _build_export_format(args))
    publishing.forecast_from_exports(spark, args.folder, *tables, *settings)


@_register_command(
    "resume", "orders", "run_folder", "path", "--keys", *_MODEL_SPEC_OPTIONS
)
def _resume(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a run that builds a serving table from the order table."""
    serving_table = ParquetTable(args.path)
    publishing.run_or_resume(
        spark,
        args.orders,
        args.run_folder,
        serving_table,
        args.keys,
        _build_model_spec(args),
    )


@_register_command("dashboard", "serving", "path", "--width")
def _refresh_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard's pages from a serving table."""
    dashboard.refresh_from_serving(spark, args.serving, args.path, args.width)


@_register_command("dashboard-from-runs", "orders", "runs", "path")
def _refresh_dashboard_from_runs(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard's pages from the stores' latest issued forecasts."""
    dashboard.refresh_dashboard(spark, args.orders, args.runs, args.path)


@_register_command("forecast-page", "runs", "path")
def _refresh_forecast_page(spark: SparkSession, args: Arguments) -> None:
    """Refresh only the dashboard's forecast page from the stores' latest issued forecasts."""
    dashboard.refresh_forecast_page(spark, args.runs, args.path)


@_register_command("upsert", "feed", "orders", "path", "--quarantine")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert feed messages into the order table."""
    messages = args.feed.read(spark)
    if args.quarantine:
        maintenance.quarantine_feed(messages, args.quarantine)
    maintenance.upsert_feed(messages, args.orders, ParquetTable(args.path))


@_register_command("refresh-series", "orders", "path", "--keys", "--by-load-time")
def _refresh_series(spark: SparkSession, args: Arguments) -> None:
    """Refresh a monthly series table from the order table."""
    series_table = ParquetTable(args.path)
    if args.by_load_time:
        maintenance.refresh_monthly_series(
            args.orders.read(spark), series_table, args.keys
        )
    else:
        maintenance.refresh_from_changes(spark, args.orders, series_table, args.keys)


@_register_command("merge-runs", "runs", "path")
def _merge_runs(spark: SparkSession, args: Arguments) -> None:
    """Upsert issued forecasts into a table, keeping the latest per store and month."""
    maintenance.upsert_runs(
        args.runs.read(spark), ParquetTable(args.path), ["store_id"]
    )


@_register_command("extract", "orders", "target")
def _extract(spark: SparkSession, args: Arguments) -> None:
    """Export all sales amounts that have an order date, in chronological order."""
    extracts.write_dated_extract(spark, args.orders, args.target)


@_register_command("copy", "source", "target")
def _copy(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the target table with the source, e.g. to copy Parquet data to a database."""
    extracts.copy_table(spark, args.source, args.target)


@_register_command(
    "watch",
    "stream",
    "folder",
    "path",
    "checkpoint",
    "--every",
    "--runs",
    *_EXPORT_FORMAT_OPTIONS,
)
def _watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    sink = (args.path, args.checkpoint, args.every)
    if args.stream == "exports":
        query = watch_exports(
            spark, args.folder, *sink, export_format=_build_export_format(args)
        )
    elif args.stream == "features":
        query = maintain_features(
            watch_folder(spark, args.folder, SCHEMAS["order_lines"]), *sink
        )
    else:
        messages = watch_folder(spark, args.folder, SCHEMAS["order_feed"])
        if args.stream == "totals":
            query = feed.maintain_totals(messages, month_start("order_date"), *sink)
        elif args.stream == "pacing":
            if not args.runs:
                raise ValueError(
                    "Pacing needs the issued forecasts; name their table with --runs"
                )
            query = feed.maintain_pacing(messages, args.runs.read(spark), *sink)
        elif args.stream == "quality":
            query = feed.monitor_quality(messages, *sink)
        else:
            query = feed.write_clean_feed(messages, *sink)
    query.awaitTermination()


@_register_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on the retail tables."""
    result = all_plans()[args.name](spark, args.data_dir)
    if args.output:
        args.output.replace(result)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in all_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillcast {args.command}").getOrCreate()
    for name in _TABLE_ARGS:
        if location := getattr(args, name, None):
            setattr(args, name, _resolve_table(spark, location))
    _COMMANDS[args.command][0](spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    return parser


def _resolve_table(spark: SparkSession, location: str) -> Table:
    if location.startswith("db:"):
        return get_configured_table(spark, *location.split(":", 2)[1:])
    return ParquetTable(location)


def _build_model_spec(args: Arguments) -> ModelSpec:
    spec = ModelSpec(args.changepoint_prior_scale, fourier_order=args.fourier_order)
    for name, period_days, fourier_order in args.cycle:
        spec = spec.with_cycle(name, float(period_days), int(fourier_order))
    return spec.with_regressors(**dict(args.regressor)).with_measures(
        **dict(args.measure)
    )


def _build_export_format(args: Arguments) -> ExportFormat:
    return ExportFormat(_get_date_layouts(args), args.columns, args.infer_types)


def _get_date_layouts(args: Arguments) -> Sequence[DateLayout]:
    return (DAY_FIRST, ISO) if args.day_first else DATE_LAYOUTS
