"""Derive model inputs, scaling and changepoints from the training months, before fitting.

The input is a series whose training months are marked by ``split = 'train'``, as produced by
`training_split`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    posexplode,
    raise_error,
    sort_array,
    when,
)

from tillcast.functions import model_form
from tillcast.functions.months import TIME_STEPS
from tillcast.models.spec import DEFAULT_SPEC, MIN_TRAINING_MONTHS, ModelSpec
from tillcast.operators.features import TEST_MONTHS, WARMUP_MONTHS, split_label
from tillcast.operators.keyed import Keys, spread
from tillcast.operators.series import expand_months


def training_split(
    series: DataFrame,
    keys: Keys = (),
    test_months: int = TEST_MONTHS,
    warmup_months: int = WARMUP_MONTHS,
) -> DataFrame:
    """Label each month in ``split``; by default the training months match the feature table's."""
    return spread(series, keys).withColumn(
        "split", split_label(keys, test_months, warmup_months)
    )


def training_windows(
    split_df: DataFrame, keys: Keys = (), spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per series: training period, scale, changepoints and regressor statistics.

    ``history`` lists the training totals in month order, and ``regressor_values`` has such a list
    for each regressor. Period and parameters are null for a series with too few training months.
    """
    regressor_fields = [
        f"double({expr}) AS x{i}" for i, expr in enumerate(spec.regressors.values())
    ]
    row_struct = f"struct({', '.join(['ds', 'double(y) AS y', *regressor_fields])})"
    months = split_df.select(
        *keys,
        F.expr("if(split = 'train', ds, NULL) AS ds"),
        F.expr(f"if(split = 'train', {row_struct}, NULL) AS _row"),
    )
    aggregations = {
        "train_start": "min(ds)",
        "train_end": "max(ds)",
        "y_scale": "coalesce(nullif(max(abs(_row.y)), 0), 1)",
    }
    gap_error = raise_error(
        "Training months must be consecutive; fill the series' gaps first"
    )
    windows = months.groupBy(*keys).agg(
        when(
            TIME_STEPS[spec.step].between(F.min("ds"), F.max("ds")) + 1
            != F.count("ds"),
            gap_error,
        )
        .otherwise(F.count("ds").cast("int"))
        .alias("n_train"),
        *(
            F.expr(f"if(count(ds) >= {MIN_TRAINING_MONTHS}, {expr}, NULL) AS {name}")
            for name, expr in aggregations.items()
        ),
        sort_array(collect_list("_row")).alias("_rows"),
    )
    values = array(*(f"_rows.x{i}" for i in range(len(regressor_fields)))).cast(
        "array<array<double>>"
    )
    columns = {"history": col("_rows.y"), "changepoints": _changepoints(spec)}
    windows = windows.withColumns(columns | {"regressor_values": values}).drop("_rows")
    return windows.withColumn("regressors", _regressor_statistics(spec))


def trend_columns(windows: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return scaled time, scaled sales and the time since each changepoint per training month."""
    trainable = windows.filter("train_start IS NOT NULL")
    return (
        trainable.select("*", posexplode("history").alias("_offset", "y"))
        .withColumn("ds", add_months("train_start", "_offset"))
        .withColumn("t", F.expr(model_form.scaled_time()))
        .select(
            *keys,
            "ds",
            "t",
            F.expr("y / y_scale AS y_scaled"),
            F.expr(
                "transform(changepoints, since -> greatest(t - since, 0)) AS hinges"
            ),
        )
    )


def prediction_bounds(
    horizon: int, with_history: bool, step: str
) -> tuple[Column, Column]:
    """Return the first and last ``ds`` of a model's prediction range."""
    forecast_start, forecast_end = (
        F.expr(f"{TIME_STEPS[step].advance}(train_end, {n:d})") for n in (1, horizon)
    )
    return col("train_start") if with_history else forecast_start, forecast_end


def extend_months(
    windows: DataFrame,
    months_ahead: int,
    with_history: bool = True,
    step: str = "month",
) -> DataFrame:
    """Expand each training window or model to one row per month, or day, to predict."""
    months = expand_months(
        windows, *prediction_bounds(months_ahead, with_history, step), step
    )
    return months.withColumn("is_future", F.expr("ds > train_end"))


def effect_columns(
    df: DataFrame,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
    decimals: int | None = None,
) -> DataFrame:
    """Return raw and standardised regressors and Fourier terms for each `extend_months` row."""

    def maybe_round(expr: str) -> str:
        # For values this small `rint` is as accurate as `round`, and avoids BigDecimal conversion.
        return (
            expr
            if decimals is None
            else f"rint({expr} * 1e{decimals}) / 1e{decimals} + 0"
        )

    standardised = model_form.standardise_regressors(spec.regressors)
    fourier_terms = model_form.fourier_terms("_angle", spec.fourier_order)
    columns = {
        **{name: F.expr(expr) for name, expr in spec.regressors.items()},
        **{
            f"{name}_z": F.expr(maybe_round(expr))
            for name, expr in standardised.items()
        },
        "fourier": F.expr(f"array({', '.join(map(maybe_round, fourier_terms))})"),
    }
    with_angle = df.withColumn("_angle", F.expr(model_form.season_angle(spec.period)))
    return with_angle.withColumns(columns).select(*keys, "ds", "is_future", *columns)


def _regressor_statistics(spec: ModelSpec) -> Column:
    """Compute each regressor's mean and sample standard deviation.

    Values are summed in month order so that results are deterministic. A regressor that is constant
    up to rounding error gets a standard deviation of 1.
    """
    names = f"CAST(array({', '.join(map(repr, spec.regressors))}) AS array<string>)"
    mean = f"{model_form.array_sum('xs')} / n_train"
    sum_of_squares = model_form.array_sum(
        "transform(r.xs, x -> (x - r.mean) * (x - r.mean))"
    )
    is_constant = "array_max(r.xs) - array_min(r.xs) <= 1e-12 * abs(r.mean)"
    return F.expr(f"""
        CASE WHEN train_start IS NOT NULL THEN transform(
            zip_with({names}, regressor_values, (name, xs) -> struct(name, xs, {mean} AS mean)),
            r -> struct(
                r.name AS name,
                r.mean AS mean,
                if({is_constant}, 1D, sqrt({sum_of_squares} / (n_train - 1))) AS std
            )
        ) END
    """)


def _changepoints(spec: ModelSpec) -> Column:
    """Return the scaled times of evenly spaced months in the first 80% of the training period."""
    last_index = "(4 * n_train DIV 5 - 1)"
    count = f"least({last_index}, {spec.max_changepoints:d})"
    row_index = f"int(rint(j * {last_index} / {count}))"
    scaled_time = model_form.scaled_time(
        f"{TIME_STEPS[spec.step].advance}(train_start, {row_index})"
    )
    return F.expr(
        f"CASE WHEN {count} > 0 THEN transform(sequence(1, {count}), j -> {scaled_time})"
        " WHEN train_start IS NOT NULL THEN array() END"
    )
