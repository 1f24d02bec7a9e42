"""The model store: a table of fitted parameters with one row per series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillcast.models.spec import DEFAULT_SPEC, ModelSpec
from tillcast.operators.keyed import Keys
from tillcast.sources.tables import TableLike, as_table

# See `tillcast.functions.model_form` for how these columns are used.
MODEL_COLUMNS = {
    "status": "string",
    "converged": "boolean",
    "n_train": "int",
    "train_start": "date",
    "train_end": "date",
    "y_scale": "double",
    "k": "double",
    "m": "double",
    "sigma": "double",
    "changepoints": "array<double>",
    "delta": "array<double>",
    "seasonalities": "array<struct<name:string,period:double,fourier_order:int,"
    "prior_scale:double,mode:string>>",
    "regressors": "array<struct<name:string,mean:double,std:double>>",
    "beta": "array<double>",
}
_SEASON_FIELDS = ("name", "period", "fourier_order", "prior_scale", "mode")
_ARRAY_FIELDS = (
    "changepoints",
    "delta",
    "beta",
    *(f"seasonalities.{field}" for field in _SEASON_FIELDS),
    *(f"regressors.{field}" for field in ("name", "mean", "std")),
)


def model_table(
    models: DataFrame, keys: Keys = (), spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Select the columns to store, adding ``definition`` if it differs from the default."""
    df = models.select(*keys, *MODEL_COLUMNS)
    if spec.definition == DEFAULT_SPEC.definition:
        return df
    return df.withColumn("definition", lit(spec.definition))


def save_models(
    models: DataFrame, store: TableLike, keys: Keys = (), spec: ModelSpec = DEFAULT_SPEC
) -> int:
    """Overwrite the model store and return the number of series written."""
    return as_table(store).replace(model_table(models, keys, spec))


def saved_spec(models: DataFrame, if_empty: ModelSpec = DEFAULT_SPEC) -> ModelSpec:
    """Return the spec needed to score the loaded models.

    Definitions contain SQL that will be executed, so treat the model store as you would code.
    """
    if "definition" not in models.columns:
        return DEFAULT_SPEC
    min_definition, max_definition = models.agg(
        F.min("definition"), F.max("definition")
    ).first()
    if min_definition != max_definition:
        raise ValueError("The model store holds models of different definitions")
    return ModelSpec.from_definition(min_definition) if min_definition else if_empty


def load_models(spark: SparkSession, store: TableLike, keys: Keys = ()) -> DataFrame:
    """Read the model store; raise if it is missing or has the wrong schema for these keys."""
    models = as_table(store).read(spark)
    actual_types = dict(models.drop("definition").dtypes)
    errors = [
        f"{name} is missing"
        for name in (*keys, *MODEL_COLUMNS)
        if name not in actual_types
    ]
    for name, dtype in actual_types.items():
        if name not in (*keys, *MODEL_COLUMNS):
            errors.append(f"{name} is not among the keys {list(keys)}")
        elif dtype != MODEL_COLUMNS.get(name, dtype):
            errors.append(f"{name} is {dtype}, not {MODEL_COLUMNS[name]}")
    if errors:
        raise ValueError(f"The model store has the wrong schema: {'; '.join(errors)}")
    return models


def verdict(spec: ModelSpec = DEFAULT_SPEC) -> Column:
    """Return a model row's validation status: ``usable`` or the first check that fails."""
    null_checks = [f"{name} IS NULL" for name in MODEL_COLUMNS]
    null_checks += [
        f"exists({field}, entry -> entry IS NULL)" for field in _ARRAY_FIELDS
    ]
    n_cycles = len(spec.seasonalities)
    regressor_names = ", ".join(map(repr, spec.regressors))
    n_fourier = " + ".join(
        f"2L * get(seasonalities, {i}).fourier_order" for i in range(n_cycles)
    )
    return expr(f"""
        CASE
            WHEN status IS DISTINCT FROM 'ok' THEN 'not_fitted'
            WHEN {" OR ".join(null_checks)} THEN 'null_parameter'
            WHEN train_end <= train_start THEN 'bad_period'
            WHEN size(seasonalities) != {n_cycles} OR array_min(seasonalities.period) <= 0
                OR array_min(seasonalities.fourier_order) <= 0 THEN 'bad_seasonality'
            WHEN regressors.name != array({regressor_names}) OR array_min(regressors.std) <= 0
                THEN 'bad_regressors'
            WHEN size(delta) != size(changepoints)
                OR size(beta) != {n_fourier} + size(regressors) THEN 'bad_length'
            ELSE 'usable'
        END
    """)


def filter_usable_models(
    models: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the models that are valid for the seasonalities and regressors of ``spec``."""
    return models.filter(verdict(spec) == "usable")


def check_models(models: DataFrame, expected: DataFrame, keys: Keys) -> DataFrame:
    """Return each model's `verdict`, plus ``missing`` for ``expected`` series without a model."""
    validated = models.select(*keys, verdict().alias("verdict"))
    all_series = validated.unionByName(expected.select(*keys), allowMissingColumns=True)
    return all_series.groupBy(*keys).agg(
        expr("coalesce(max(verdict), 'missing') AS verdict")
    )
