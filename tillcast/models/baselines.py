"""Baseline forecasts that need no fitting, used as benchmarks and fallbacks for the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    expr,
    first,
    inline,
    lit,
    month,
    size,
    when,
)

from tillcast.functions.aggregates import (
    error_metrics,
    collect_in_month_order,
    mean_amount,
    total,
)
from tillcast.functions.model_form import array_sum
from tillcast.functions.months import months_from
from tillcast.models.scoring import score
from tillcast.models.store import filter_usable_models
from tillcast.operators.diagnostics import MIN_MODEL_MONTHS, MIN_SEASONAL_MONTHS
from tillcast.operators.features import lagged, rolling_mean
from tillcast.operators.keyed import (
    Keys,
    null_safe_join,
    ordered_series_window,
    series_window,
)
from tillcast.operators.series import (
    expand_months,
    fill_gaps,
    roll_up,
    series_extent,
    with_extent,
)

# A model must beat the naive forecast by more than the precision of an amount.
_MIN_IMPROVEMENT = 0.0001


def backtest_naive_baselines(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute errors of three naive methods on the last year of series with at least two years."""
    baselines = {
        "seasonal_naive": lagged(keys, 12),
        "last_value": lagged(keys, 1),
        "mean_3": rolling_mean(keys, 3, ending=1),
    }
    last_year = _select_last_year(series.withColumns(baselines), keys)
    # The two flat methods repeat their first month's prediction for the whole year.
    flat_forecasts = {
        name: first(name).over(ordered_series_window(keys))
        for name in ("last_value", "mean_3")
    }
    predictions = last_year.withColumns(flat_forecasts).unpivot(
        [*keys, "y"], list(baselines), "method", "yhat"
    )
    return predictions.groupBy(*keys, "method").agg(*error_metrics())


def forecast_holt_winters(
    series: DataFrame,
    keys: Keys = (),
    level_weight: float = 0.2,
    slope_weight: float = 0.05,
    season_weight: float = 0.3,
) -> DataFrame:
    """Forecast twelve months with additive Holt-Winters, for series with at least two years.

    The recursion is a fold over each series' array of totals. Its state holds the seasonal terms
    of the last twelve months, oldest first.
    """
    histories = series.groupBy(*keys).agg(
        F.max("ds").alias("last_month"),
        collect_in_month_order(col("y").cast("double")).alias("history"),
    )
    year1_mean, year2_mean = (
        f"{array_sum(f'slice(history, {start}, 12)')} / 12" for start in (1, 13)
    )
    initial_states = histories.filter(
        size("history") >= MIN_SEASONAL_MONTHS
    ).selectExpr(
        "*", f"{year1_mean} AS level", f"({year2_mean} - {year1_mean}) / 12 AS slope"
    )

    def smooth(weight: float, new: str, old: str) -> str:
        return f"({weight}D * ({new}) + {1 - weight}D * ({old}))"

    level = smooth(level_weight, "y - old.season[0]", "old.level + old.slope")
    slope = smooth(slope_weight, f"{level} - old.level", "old.slope")
    seasonal_term = smooth(season_weight, "y - old.level - old.slope", "old.season[0]")
    final_state = expr(f"""
        aggregate(
            slice(history, 13, size(history)),
            struct(level, slope, transform(slice(history, 1, 12), y -> y - level) AS season),
            (old, y) -> struct(
                {level} AS level,
                {slope} AS slope,
                concat(slice(old.season, 2, 11), array({seasonal_term})) AS season
            )
        ) AS state
    """)
    return (
        initial_states.select(*keys, "last_month", final_state)
        .withColumn("horizon", expr("explode(sequence(1, 12))"))
        .select(
            *keys,
            "horizon",
            add_months("last_month", "horizon").alias("ds"),
            expr(
                "state.level + horizon * state.slope + state.season[horizon - 1] AS yhat"
            ),
        )
    )


def forecast_with_pooled_seasonality(
    totals: DataFrame, keys: Keys, months_ahead: int = 12
) -> DataFrame:
    """Forecast series too short to model as their level times seasonality pooled over all series."""
    pooled_series = fill_gaps(roll_up(totals))
    weights = pooled_series.groupBy(month("ds").alias("month")).agg(
        mean_amount("y").alias("weight")
    )
    short_series = series_extent(totals, keys, sold=total("y")).filter(
        col("n_months") < MIN_MODEL_MONTHS
    )
    months = expand_months(
        short_series, "first_month", add_months("last_month", months_ahead)
    )
    # Broadcast the weights, which have at most twelve rows.
    weighted = months.withColumn("month", month("ds")).join(
        broadcast(weights), "month", "left"
    )
    is_history = expr("ds <= last_month")
    history_weight = F.sum(when(is_history, col("weight"))).over(series_window(keys))
    yhat = when(
        history_weight > 0, col("sold") / history_weight * coalesce("weight", lit(0.0))
    )
    return (
        weighted.withColumn("yhat", yhat)
        .filter(~is_history)
        .select(*keys, "ds", "n_months", "yhat")
    )


def select_champion_forecasts(
    series: DataFrame, models: DataFrame, keys: Keys
) -> DataFrame:
    """Forecast next year with the saved model or seasonal naive, whichever has lower recent MAE.

    Both are evaluated on those of the last twelve months that follow the model's training period.
    Falls back to seasonal naive if there are no such months or no usable model.
    """
    last_year = _select_last_year(series.withColumn("year_ago", lagged(keys, 12)), keys)
    backtest_and_future = expr(
        "array(struct(ds, double(y) AS y, year_ago AS naive),"
        " struct(add_months(ds, 12) AS ds, NULL AS y, double(y) AS naive))"
    )
    two_years = last_year.select(*keys, backtest_and_future.alias("_both"))
    with_models = null_safe_join(two_years, filter_usable_models(models), keys, "left")
    scored = score(with_models.select("*", inline("_both")))
    mae_improvement = expr(
        "avg(if(ds > train_end, abs(y - naive) - abs(y - yhat), NULL))"
    )
    is_model_better = mae_improvement.over(series_window(keys)) > _MIN_IMPROVEMENT
    champion_cols = {
        "method": when(is_model_better, "model").otherwise("seasonal_naive"),
        "yhat": when(is_model_better, col("yhat")).otherwise(col("naive")),
    }
    return (
        scored.withColumns(champion_cols)
        .filter("y IS NULL")
        .select(*keys, "ds", *champion_cols)
    )


def _select_last_year(series: DataFrame, keys: Keys) -> DataFrame:
    """Select the last twelve months of each series that has a full year of earlier history."""
    has_enough_history = col("n_months") >= MIN_SEASONAL_MONTHS
    return with_extent(series, keys).filter(
        has_enough_history & (months_from("ds", "last_month") < 12)
    )
