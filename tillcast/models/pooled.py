"""Pooled linear regression models, trained across all series."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, expr, first, lit, try_divide

from tillcast.functions.months import months_from
from tillcast.operators.diagnostics import MIN_SEASONAL_MONTHS
from tillcast.operators.features import (
    TARGET,
    feature_names,
    feature_table,
    features_and_target,
    lagged,
    rolling_mean,
)
from tillcast.operators.keyed import Keys, spread
from tillcast.operators.series import cast_amounts_to_double, with_extent
from tillcast.sources.scratch import materialise


def fit_least_squares(
    df: DataFrame, terms: Sequence[Column], target: Column, weight: Column | None = None
) -> np.ndarray | None:
    """Return the least-squares coefficients of ``terms``, or None if the input is empty.

    Each task computes a partial Gram matrix and Spark sums them, so the size of the normal
    equations depends only on the number of terms. If the system is rank deficient, the
    minimum-norm solution is used.
    """
    columns = [lit(1.0) if weight is None else weight, *terms, target]
    numeric_df = df.select(
        *(col.cast("double").alias(f"x{i}") for i, col in enumerate(columns))
    )
    partial_sums = numeric_df.mapInArrow(
        _weighted_products, "cell bigint, product double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("product").collect())
    if not cells:
        return None
    gram = np.array([product for _, product in cells]).reshape(len(terms) + 1, -1)
    scale = np.sqrt(np.diag(gram)[:-1])
    scale[scale == 0] = 1
    xtx = gram[:-1, :-1] / np.outer(scale, scale)
    xty = gram[:-1, -1] / scale
    return np.linalg.lstsq(xtx, xty, rcond=1e-13)[0] / scale


def one_step_predictions(series: DataFrame, keys: Keys) -> DataFrame:
    """Regress sales on lagged features and predict each test month one step ahead."""
    features = feature_table(
        cast_amounts_to_double(series, ["y"]), keys, windows_ending=1
    )
    inputs = features_and_target(features, keys).withColumnRenamed(TARGET, "y")
    dataset = materialise(inputs, "features")
    names = feature_names(inputs)
    # Offsetting the year by 2000 keeps the system well conditioned without changing predictions.
    terms = [
        lit(1),
        *(F.col(name) - 2000 if name == "year" else F.col(name) for name in names),
    ]
    coefficients = fit_least_squares(
        dataset.filter("split = 'train'"), terms, F.col("y")
    )
    predictions = _predict(dataset.filter("split = 'test'"), terms, coefficients)
    return predictions.select(*keys, "ds", "y", "yhat")


def year_ahead_predictions(series: DataFrame, keys: Keys) -> DataFrame:
    """Hold out the last twelve months and predict them all from a single cutoff.

    History is split into twelve-month blocks aligned to the cutoff. Each month's features use only
    earlier blocks: yearly and recent means, the twelve-month lag, and the series' historical share
    for that calendar month. The prior year's mean is interacted with the calendar month, giving a
    pooled seasonal profile that benefits sparse series. Rows are weighted by the inverse of the
    series' sales level, since the variance of a total grows with its size.
    """
    series = materialise(cast_amounts_to_double(series, ["y"]), "series")
    cutoff = lit(series.agg(add_months(F.max("ds"), -12)).first()[0]).cast("date")
    with_horizon = spread(series, keys).withColumn("horizon", months_from(cutoff, "ds"))
    dataset = materialise(_year_ahead_features(with_horizon, keys), "features")
    seasonal = [expr(f"if(month(ds) = {month}, mean_12, 0)") for month in range(1, 13)]
    terms = [
        *seasonal,
        *map(F.col, ("mean_6", "mean_3", "mean_before", "year_ago", "own_season")),
    ]
    weight = expr("1 / (abs(mean_12) + abs(mean_before) + 1)")
    coefficients = fit_least_squares(
        dataset.filter("horizon <= 0"), terms, F.col("y"), weight
    )
    if coefficients is not None:
        # Round off floating-point noise caused by the nondeterministic summation order.
        coefficients = coefficients.round(6)
    long_enough = months_from("first_month", cutoff) + 1 >= MIN_SEASONAL_MONTHS
    predictions = _predict(
        dataset.filter(expr("horizon >= 1") & long_enough), terms, coefficients
    )
    return predictions.select(*keys, "ds", "horizon", "y", "yhat")


def _weighted_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's weighted Gram matrix, flattened. The first input column is the weight."""
    for batch in batches:
        weight, values = np.hsplit(np.asarray(batch.to_tensor()), [1])
        products = ((weight * values).T @ values).ravel()
        yield pa.record_batch({"cell": np.arange(len(products)), "product": products})


def _year_ahead_features(series: DataFrame, keys: Keys) -> DataFrame:
    """Build each month's features as of the start of its twelve-month block."""
    means = {
        f"mean_{months}": rolling_mean(keys, months, ending=1) for months in (12, 6, 3)
    }
    means["mean_before"] = coalesce(rolling_mean(keys, 12, ending=13), means["mean_12"])
    block_window = Window.partitionBy(*keys, expr("ceil(horizon / 12)")).orderBy("ds")
    same_month_window = Window.partitionBy(*keys, F.month("ds")).orderBy("ds")
    seasonal_ratio = try_divide(
        F.sum("year_ago").over(same_month_window),
        F.sum(F.abs("mean_12")).over(same_month_window),
    )
    return (
        with_extent(series, keys)
        .withColumns(means | {"year_ago": lagged(keys, 12)})
        .withColumns({name: first(name).over(block_window) for name in means})
        .filter("mean_12 IS NOT NULL")
        .withColumn("own_season", coalesce(seasonal_ratio * F.abs("mean_12"), lit(0.0)))
    )


def _predict(
    df: DataFrame, terms: Sequence[Column], coefficients: np.ndarray | None
) -> DataFrame:
    if coefficients is None:
        return df.withColumn("yhat", lit(None).cast("double")).filter(lit(False))
    weighted_terms = (
        term * float(coefficient) for term, coefficient in zip(terms, coefficients)
    )
    return df.withColumn("yhat", sum(weighted_terms))
