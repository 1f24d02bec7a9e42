"""Hierarchical forecasting and reconciliation across store, region and company levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, grouping, lit, when

from tillcast.functions.aggregates import mean_amount
from tillcast.models.fitting import fit_models
from tillcast.models.scoring import predict
from tillcast.models.spec import DEFAULT_SPEC, ModelSpec
from tillcast.operators.dimensions import with_region
from tillcast.operators.keyed import null_safe_join, full_outer_join_by_month
from tillcast.operators.series import (
    expand_months,
    fill_gaps,
    series_extent,
    with_extent,
)
from tillcast.sources.scratch import materialise

NODE = ("level", "sales_region", "store_id")
# A node with less history than this falls back to a mean forecast.
MIN_FITTED_MONTHS = 36


def build_hierarchy_series(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Build store, region and company series, each gap-filled through the company's last month."""
    grouping_sets = [["sales_region", "store_id", "ds"], ["sales_region", "ds"], ["ds"]]
    level = (
        when(grouping("sales_region") == 1, "company")
        .when(grouping("store_id") == 1, "region")
        .otherwise("store")
    )
    grouped = with_region(store_totals, stores).groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    totals = materialise(
        grouped.agg(level.alias("level"), F.sum("y").alias("y")), "node-totals"
    )
    last_month = lit(totals.agg(F.max("ds")).first()[0]).cast("date")
    return fill_gaps(totals, NODE, through=last_month)


def node_models(series: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit a model on the full history of each node with at least `MIN_FITTED_MONTHS` months."""
    has_enough_history = col("n_months") >= MIN_FITTED_MONTHS
    train_df = (
        with_extent(series, NODE)
        .filter(has_enough_history)
        .withColumn("split", lit("train"))
    )
    return fit_models(train_df, NODE, spec)


def base_forecasts(
    series: DataFrame,
    models: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast each node's unreconciled ``base_yhat`` with its model, falling back to its mean."""
    model_forecasts = predict(models, NODE, months_ahead, with_history=False, spec=spec)
    mean_forecasts = expand_months(
        series_extent(series, NODE, mean=mean_amount("y")),
        add_months("last_month", 1),
        add_months("last_month", months_ahead),
    )
    joined = full_outer_join_by_month(model_forecasts, mean_forecasts, NODE)
    return joined.select(*NODE, "ds", coalesce("yhat", "mean").alias("base_yhat"))


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``reconciled_yhat`` using least-squares (OLS) reconciliation, so the levels add up.

    On a tree this has a closed form and needs no matrix. All ``n`` stores of a region shift by the
    same ``(gap - surplus) / (n + 1)``, where ``gap`` is the region's forecast minus its stores'
    sum, and ``surplus`` is the company's reconciled forecast minus its base forecast.
    """
    forecasts = materialise(forecasts, "base-forecasts")
    regions = forecasts.groupBy("sales_region", "ds").agg(
        expr("count_if(level = 'store') AS n"),
        *(
            expr(f"sum(if(level = '{level}', base_yhat, 0)) AS {level}")
            for level in ("store", "region", "company")
        ),
    )
    month_window = Window.partitionBy("ds")
    region_weight = expr("n / (n + 1)")
    blended = col("store") + region_weight * expr("region - store")
    surplus = F.sum(blended - col("company")).over(month_window) / (
        1 + F.sum(region_weight).over(month_window)
    )
    adjustments = regions.withColumn("surplus", surplus).withColumn(
        "shift", expr("(region - store - surplus) / (n + 1)")
    )
    reconciled = expr(
        "CASE level WHEN 'store' THEN base_yhat + shift WHEN 'region' THEN store + n * shift"
        " ELSE base_yhat + surplus END AS reconciled_yhat"
    )
    return null_safe_join(forecasts, adjustments, ["sales_region", "ds"]).select(
        *forecasts.columns, reconciled
    )
