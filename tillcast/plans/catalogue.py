"""Registry of plans by name, used by the CLI and by tests that cover every plan."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import (
    dashboard,
    forecasts,
    issued,
    live,
    loading,
    saved_models,
    series,
    training,
)
from tillcast.plans.steps import cleaning, features, model, serving

Plan = Callable[[SparkSession, str], DataFrame]

_REPORTS = (loading, series, training, saved_models, forecasts, dashboard, issued, live)
_STEPS = (cleaning, features, model, serving)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (*_REPORTS, *_STEPS)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )
