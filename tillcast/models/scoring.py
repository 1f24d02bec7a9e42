"""Generate forecasts from a model table using column expressions that run entirely in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, struct

from tillcast.functions import model_form
from tillcast.models.design import extend_months, prediction_bounds
from tillcast.models.spec import (
    DEFAULT_SPEC,
    INTERVAL_WIDTH,
    PUBLISHED_MONTHS,
    ModelSpec,
)
from tillcast.models.store import filter_usable_models
from tillcast.operators.cleaning import require_columns
from tillcast.operators.keyed import Keys, spread

FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "extra")


def predict(
    models: DataFrame,
    keys: Keys = (),
    months_ahead: int = PUBLISHED_MONTHS,
    with_history: bool = True,
    width: float = INTERVAL_WIDTH,
    keep: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """Forecast each usable model's training months and the next ``months_ahead`` months.

    Models are repartitioned by key before they are expanded to months, so the forecast is
    partitioned by series without a further shuffle. ``keep`` lists additional columns to retain
    from `score` or the models. Only the definition of ``spec`` is used; the models hold the rest.

    Models with measures require ``inputs``, which supplies their values per series and month. Only
    months present in ``inputs`` are then predicted.
    """
    models = spread(filter_usable_models(models, spec), keys)
    if not spec.measures:
        months = extend_months(models, months_ahead, with_history, spec.step)
    elif inputs is None:
        raise ValueError(
            f"The models need {list(spec.measures)} for the months to predict"
        )
    else:
        measures = require_columns(inputs, spec.measures).select(
            *keys, "ds", *spec.measures
        )
        months = _join_inputs(models, measures, keys).withColumn(
            "is_future", expr("ds > train_end")
        )
        start, end = prediction_bounds(months_ahead, with_history, spec.step)
        months = months.filter(col("ds").between(start, end))
    cycle_names = [cycle.name for cycle in spec.cycles]
    scored = score(months, width, spec)
    return scored.select(
        *keys, "ds", "is_future", *FORECAST_COLUMNS, *cycle_names, *keep
    )


def score(
    months: DataFrame, width: float = INTERVAL_WIDTH, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add `FORECAST_COLUMNS` to rows with a month ``ds`` and either a usable model or no model.

    Each additional seasonality gets its own column, and ``effects`` lists the regressor effects
    that sum to ``extra``. Prediction intervals use a normal approximation rather than simulation,
    so they are deterministic. Values are not clipped at zero.
    """
    cycle_effects = {
        name: model_form.extra_seasonality_effect(index, order)
        for index, (name, _, order) in enumerate(spec.cycles, 1)
    }
    effects = model_form.regressor_effects(spec.regressors)
    factor = " + ".join(["1 + yearly", *cycle_effects, "extra"])
    stddev = model_form.forecast_stddev("_t", factor)
    return (
        months.selectExpr(
            "*",
            f"{model_form.scaled_time()} AS _t",
            f"{model_form.season_angle()} AS _angle",
            f"{model_form.SEASON_WEIGHTS} AS _weights",
        )
        .selectExpr(
            "*",
            f"{model_form.trend('_t')} AS trend",
            f"{model_form.yearly_effect('_angle', '_weights')} AS yearly",
            *(f"{effect} AS {name}" for name, effect in cycle_effects.items()),
            f"{' + '.join(['0D', *effects])} AS extra",
            f"CAST(array({', '.join(effects)}) AS array<double>) AS effects",
        )
        .selectExpr(
            "*",
            f"trend * ({factor}) AS yhat",
            f"{model_form.interval_z_score(width)}D * {stddev} AS _reach",
        )
        .selectExpr(
            "* EXCEPT (_t, _angle, _weights, _reach)",
            "yhat - _reach AS yhat_lower",
            "yhat + _reach AS yhat_upper",
        )
    )


def seasonality_settings(models: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return one row per model and seasonality: name, period, order, prior scale and mode."""
    return models.select(*keys, inline("seasonalities"))


def summarise_models(models: DataFrame, keys: Keys = ()) -> DataFrame:
    """Summarise each usable model's seasonality, final slope and next year's seasonal range."""
    slope = f"y_scale * (k + {model_form.array_sum('delta')})"
    angle = model_form.season_angle(day="add_months(train_end, ahead)")
    angles = f"transform(sequence(1, 12), ahead -> {angle})"
    effects = (
        f"transform({angles}, angle -> {model_form.yearly_effect('angle', '_weights')})"
    )
    return (
        filter_usable_models(models)
        .withColumn("_weights", expr(model_form.SEASON_WEIGHTS))
        .withColumn("_effects", expr(effects))
        .selectExpr(
            *keys,
            "inline(seasonalities)",
            "size(changepoints) AS n_changepoints",
            "size(filter(delta, size -> size != 0)) AS active_changepoints",
            f"{slope} / datediff(train_end, train_start) AS daily_slope",
            "array_max(_effects) - array_min(_effects) AS yearly_swing",
        )
    )


def _join_inputs(models: DataFrame, inputs: DataFrame, keys: Keys) -> DataFrame:
    """Join on the series keys only, so each model is shuffled once rather than once per month."""
    join_key = struct(lit(0), *keys).alias("_series")
    return models.select(join_key, "*").join(
        inputs.select(join_key, "*").drop(*keys), "_series"
    )
