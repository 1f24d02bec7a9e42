"""The trend and seasonality model as Spark SQL expressions.

The expressions apply to rows with a month ``ds`` and the columns of a model table::

    t      = (ds - train_start) / (train_end - train_start)
    trend  = y_scale * (k*t + m + sum of delta[j] * max(t - changepoints[j], 0))
    yearly = sum of beta[2j-1] * sin(j*a) + beta[2j] * cos(j*a),    a = 2*pi * day number / period
    extra  = the remaining beta times the standardised regressors: year, month and quarter
    yhat   = trend * (1 + yearly + extra)

Additional seasonalities have the same form as ``yearly``, use the next beta coefficients, and are
added to the sum in brackets.

The form follows Taylor and Letham, "Forecasting at Scale", The American Statistician 72(1), 2018.
"""

from collections.abc import Callable, Mapping
from statistics import NormalDist

_FOURIER_ORDER = "get(seasonalities, 0).fourier_order"
_PERIOD = "get(seasonalities, 0).period"
SEASON_WEIGHTS = f"slice(beta, 1, greatest(2 * {_FOURIER_ORDER}, 0))"


def scaled_time(day: str = "ds") -> str:
    """Return time scaled to [0, 1] over the training period; later dates exceed 1."""
    return f"try_divide(datediff({day}, train_start), datediff(train_end, train_start))"


def season_angle(period: str | float = _PERIOD, day: str = "ds") -> str:
    """Return a date's phase, in radians since the Unix epoch, for a cycle of ``period`` days."""
    return f"try_divide(2 * pi() * unix_date({day}), {period})"


def fourier_terms(angle: str, order: int) -> list[str]:
    """Return the sine and cosine terms of the first ``order`` harmonics, in coefficient order."""
    return [
        f"{func}({j} * {angle})" for j in range(1, order + 1) for func in ("sin", "cos")
    ]


def model_fourier_terms(angle: str) -> str:
    """Return `fourier_terms` as an array, using the yearly Fourier order of the row's model."""
    pair = f"array(sin(j * {angle}), cos(j * {angle}))"
    return f"flatten(transform(sequence(1, {_FOURIER_ORDER}), j -> {pair}))"


def standardise_regressors(regressors: Mapping[str, str]) -> dict[str, str]:
    """Standardise each regressor with the training mean and standard deviation in the row."""
    return {
        name: f"try_divide(double({expr}) - get(regressors, {i}).mean, get(regressors, {i}).std)"
        for i, (name, expr) in enumerate(regressors.items())
    }


def trend(t: str) -> str:
    """Return the piecewise-linear trend in units of sales."""

    def changepoint_term(j: int | str) -> str:
        return f"get(delta, {j} - 1) * greatest({t} - get(changepoints, {j} - 1), 0D)"

    return f"y_scale * (k * {t} + m + {_unrolled_sum(changepoint_term, 'size(delta)', usual=25)})"


def yearly_effect(angle: str, weights: str = SEASON_WEIGHTS) -> str:
    """Return the seasonal effect as a fraction of the trend."""

    def harmonic(j: int | str) -> str:
        sin_coef = f"get({weights}, 2 * {j} - 2)"
        cos_coef = f"get({weights}, 2 * {j} - 1)"
        return f"{sin_coef} * sin({j} * {angle}) + {cos_coef} * cos({j} * {angle})"

    return _unrolled_sum(harmonic, f"int(size({weights}) / 2)", usual=10)


def extra_seasonality_effect(index: int, order: int) -> str:
    """Return the effect of the seasonality at ``index`` (1 or more) as a fraction of the trend."""
    offset = " + ".join(
        f"2 * get(seasonalities, {n}).fourier_order" for n in range(index)
    )
    terms = fourier_terms(season_angle(f"get(seasonalities, {index}).period"), order)
    return " + ".join(
        f"get(beta, {offset} + {n}) * {term}" for n, term in enumerate(terms)
    )


def regressor_effects(regressors: Mapping[str, str]) -> list[str]:
    """Return each regressor's effect as a fraction of the trend, using the last ``beta`` values."""
    values = enumerate(standardise_regressors(regressors).values(), -len(regressors))
    return [f"get(beta, size(beta) + {offset}) * {value}" for offset, value in values]


def forecast_stddev(t: str, factor: str) -> str:
    """Return the standard deviation of a prediction whose trend is multiplied by ``factor``.

    Beyond the training period, trend uncertainty is added to the observation noise. It assumes
    that changepoints keep occurring at the historical rate, with Laplace-distributed slope changes
    of the same mean magnitude.
    """
    abs_delta_sum = "aggregate(delta, 0D, (so_far, size) -> so_far + abs(size))"
    trend_var = (
        f"2 / 3 * pow({abs_delta_sum}, 2) / greatest(size(delta), 1) * pow({t} - 1, 3)"
    )
    return f"abs(y_scale) * sqrt(sigma * sigma + if({t} > 1, pow({factor}, 2) * {trend_var}, 0))"


def array_sum(values: str) -> str:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"


def interval_z_score(width: float) -> float:
    """Return the z-score of a two-sided prediction interval with coverage ``width``."""
    if not 0 < width < 1:
        raise ValueError(f"An interval width must lie between 0 and 1, not {width}")
    return round(NormalDist().inv_cdf(0.5 + width / 2), 6)


def _unrolled_sum(term: Callable[[int | str], str], count: str, usual: int) -> str:
    """Sum ``term(j)`` for j from 1 to ``count``. The term must be null for j beyond ``count``.

    The first ``usual`` terms are unrolled so that Spark can use codegen. Only the remaining terms
    go through ``aggregate``, which is interpreted at about ten times the cost.
    """
    unrolled = [f"coalesce({term(j)}, 0D)" for j in range(1, usual + 1)]
    tail_sum = f"aggregate(sequence({usual + 1}, {count}), 0D, (so_far, j) -> so_far + {term('j')})"
    return f"({' + '.join(unrolled)} + if({count} > {usual}, {tail_sum}, 0D))"
