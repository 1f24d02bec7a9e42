"""Configuration for the trend and seasonality model."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from tillcast.functions.months import CALENDAR_REGRESSORS, TIME_STEPS

# Nominal coverage of published prediction intervals.
INTERVAL_WIDTH = 0.95
# Horizon of published forecasts, in months after the end of training.
PUBLISHED_MONTHS = 24
# Fitting a linear trend requires at least two observations.
MIN_TRAINING_MONTHS = 2
_DEFINITION_FIELDS = ("regressors", "measures", "cycles", "step")


class Seasonality(NamedTuple):
    """A seasonal component with a name, a period in days and a Fourier order."""

    name: str
    period: float
    fourier_order: int


@dataclass(frozen=True)
class ModelSpec:
    """Model structure and prior scales. A smaller scale means stronger regularisation.

    The default is a linear trend with sparse changepoints, multiplied by a yearly seasonality of
    Fourier order ten and by the effects of year, month and quarter.

    ``cycles`` are additional seasonalities, each output in a column of the same name.
    ``regressors`` maps names to numeric SQL expressions over ``ds`` and the ``measures``, which are
    SQL aggregates over a month's order lines. ``step`` is ``month`` or ``day``.
    """

    changepoint_prior_scale: float = 0.05
    max_changepoints: int = 25
    season_name: str = "yearly"
    period: float = 365.25
    fourier_order: int = 10
    season_prior_scale: float = 10.0
    regressor_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    regressors: Mapping[str, str] = field(
        default_factory=lambda: {name: f"{name}(ds)" for name in CALENDAR_REGRESSORS}
    )
    measures: Mapping[str, str] = field(default_factory=dict)
    cycles: tuple[Seasonality, ...] = ()
    step: str = "month"

    def __post_init__(self):
        scale_fields = [name for name in vars(self) if name.endswith("_scale")]
        for name in ("period", "fourier_order", *scale_fields):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        if self.max_changepoints < 0:
            raise ValueError("max_changepoints must not be negative")
        if not all(
            cycle.period > 0 and cycle.fourier_order > 0 for cycle in self.cycles
        ):
            raise ValueError(f"Periods and orders must be positive: {self.cycles}")
        if self.step not in TIME_STEPS:
            raise ValueError(f"step must be one of {list(TIME_STEPS)}, not {self.step}")
        names = [
            *self.regressors,
            *self.measures,
            *(cycle.name for cycle in self.cycles),
        ]
        if not all(name.isidentifier() for name in names):
            raise ValueError(f"Names must be identifiers: {names}")

    @property
    def seasonalities(self) -> tuple[Seasonality, ...]:
        """All seasonalities in coefficient order, starting with the yearly one."""
        return (
            Seasonality(self.season_name, self.period, self.fourier_order),
            *self.cycles,
        )

    @property
    def definition(self) -> str:
        """The settings needed for prediction beyond the fitted parameters, serialised as JSON."""
        return json.dumps({name: getattr(self, name) for name in _DEFINITION_FIELDS})

    @classmethod
    def from_definition(cls, definition: str) -> Self:
        """Deserialise a `definition` into a spec for scoring the models saved with it."""
        config = json.loads(definition)
        return cls(
            **config
            | {"cycles": tuple(Seasonality(*cycle) for cycle in config["cycles"])}
        )

    def with_regressors(self, **expressions: str) -> Self:
        """This spec with further regressors, such as ``days="day(last_day(ds))"``."""
        return replace(self, regressors={**self.regressors, **expressions})

    def with_measures(self, **aggregates: str) -> Self:
        """This spec with regressors from the data, such as ``mean_discount="avg(discount)"``."""
        spec = replace(self, measures={**self.measures, **aggregates})
        return spec.with_regressors(**{name: name for name in aggregates})

    def with_cycle(self, name: str, period: float, order: int) -> Self:
        """Return a copy with an additional seasonality of ``period`` days."""
        return replace(self, cycles=(*self.cycles, Seasonality(name, period, order)))


DEFAULT_SPEC = ModelSpec()
