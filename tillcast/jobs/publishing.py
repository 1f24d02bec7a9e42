"""Publish the actual-versus-forecast table, standalone or as the last stage of a pipeline run."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tillcast.jobs.features import load_series
from tillcast.jobs.ingest import ExportFormat, IngestReport, ingest_exports
from tillcast.jobs.reporting import report_fits
from tillcast.jobs.training import TrainingRun, train_models
from tillcast.models.design import training_split
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict
from tillcast.models.spec import (
    DEFAULT_SPEC,
    INTERVAL_WIDTH,
    PUBLISHED_MONTHS,
    ModelSpec,
)
from tillcast.models.store import load_models, model_table, saved_spec, verdict
from tillcast.operators.cleaning import require_columns
from tillcast.operators.keyed import Keys, full_outer_join_by_month
from tillcast.operators.series import cast_amounts_to_double, extend_with_plan
from tillcast.operators.serving import build_serving_rows
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import ParquetTable, TableLike, as_table

log = logging.getLogger(__name__)

STAGES = ("series", "models", "serving")


def publish_forecast(
    spark: SparkSession,
    model_store: TableLike,
    orders: TableLike,
    serving: TableLike,
    keys: Keys = (),
    months_ahead: int = PUBLISHED_MONTHS,
    width: float = INTERVAL_WIDTH,
    plan: DataFrame | None = None,
    in_detail: bool = False,
) -> int:
    """Overwrite the serving table using saved models and current actuals; return its row count.

    Seasonalities and regressors are read from the model store. Measures come from the order table
    for the months it covers and from ``plan`` afterwards, which must provide them per series and
    month ``ds``. A series without a usable model is published with actuals only.

    By default the table has the dashboard schema. With ``in_detail``, it contains the predicted
    months with their measures and all forecast components.
    """
    models = load_models(spark, model_store, keys)
    spec = saved_spec(models)
    counts = models.agg(count_if(verdict(spec) == "usable"), count("*")).first()
    log.info("%d of %d saved models are usable", *counts)
    series = load_series(spark, orders, keys, spec)
    inputs = None
    if spec.measures and plan is not None:
        series = materialise(series, "series")
        validated_plan = require_columns(plan, [*keys, "ds", *spec.measures])
        inputs = extend_with_plan(
            series, validated_plan.select(*keys, "ds", *spec.measures), keys
        )
    detail_cols = [*spec.measures, "effects"] if in_detail else []
    forecast = predict(
        models, keys, months_ahead, True, width, detail_cols, spec, inputs
    )
    if not in_detail:
        return as_table(serving).replace(build_serving_rows(series, forecast, keys))
    actuals = cast_amounts_to_double(series.select(*keys, "ds", "y"), ["y"])
    joined = full_outer_join_by_month(actuals, forecast, keys).filter(
        "trend IS NOT NULL"
    )
    return as_table(serving).replace(joined)


class PipelineRun(NamedTuple):
    """The result of each stage of `forecast_from_exports`."""

    ingest: IngestReport
    training: TrainingRun
    published_rows: int


def forecast_from_exports(
    spark: SparkSession,
    folder: str,
    orders: TableLike,
    model_store: TableLike,
    serving: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    export_format: ExportFormat = ExportFormat(),
    allow_empty: bool = False,
) -> PipelineRun:
    """Ingest, train and publish in order. A failing stage raises, and later stages do not run."""
    return PipelineRun(
        ingest_exports(spark, folder, orders, export_format, allow_empty),
        train_models(spark, orders, model_store, keys, spec),
        publish_forecast(spark, model_store, orders, serving, keys),
    )


def run_or_resume(
    spark: SparkSession,
    orders: TableLike,
    run_folder: str,
    serving: ParquetTable,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    until: str = STAGES[-1],
) -> list[str]:
    """Run the `STAGES` up to and including ``until``; return those that had to be computed.

    ``run_folder`` identifies the run and stores its series and models: pass the same folder to
    resume, or a new one to start from scratch. A stage is complete only once its table is
    committed, and the previous serving table stays in place until then.
    """
    series, models = (ParquetTable(f"{run_folder}/{stage}") for stage in STAGES[:2])

    def build_series() -> DataFrame:
        return load_series(spark, orders, keys, spec)

    def train() -> DataFrame:
        fitted = fit_models(training_split(series.read(spark), keys), keys, spec)
        return model_table(fitted, keys, spec)

    def publish() -> DataFrame:
        saved_models = load_models(spark, models, keys)
        report_fits(saved_models)
        return build_serving_rows(
            series.read(spark), predict(saved_models, keys, spec=spec), keys
        )

    stage_defs = dict(
        zip(STAGES, [(series, build_series), (models, train), (serving, publish)])
    )
    computed = []
    # Each table records its lineage, so stale output is not mistaken for a completed stage.
    lineage = {"orders": repr(as_table(orders)), "keys": list(keys)}
    for stage in STAGES[: STAGES.index(until) + 1]:
        table, compute = stage_defs[stage]
        version = table.current(spark)
        if version and version.notes.get("made_from") == lineage:
            log.info("Reusing the finished stage '%s'", stage)
        else:
            table.replace(compute(), made_from=lineage)
            computed.append(stage)
        lineage = {"previous_stage": table.current(spark).path, "spec": repr(spec)}
    return computed
