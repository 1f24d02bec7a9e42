"""Single-series NumPy reference implementations of the model, used to verify the library."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Row

from tests.building import month
from tests.comparing import run_sql
from tillcast.plans.inputs_sql import build_series_ctes


def histories(data_dir: str, *keys: str) -> dict[tuple, tuple[date, np.ndarray]]:
    """Return the first month and the monthly totals of each series in ``data_dir``."""
    columns = "".join(f"{key}, " for key in keys)
    query = f"SELECT {columns}first_month, list(y ORDER BY ds) FROM series GROUP BY ALL"
    rows = run_sql(data_dir, f"WITH {build_series_ctes(*keys)} {query}").to_pylist()
    return {
        tuple(key): (first_month, np.array(ys))
        for *key, first_month, ys in map(dict.values, rows)
    }


def group_rows_by_key(rows: Iterable[Row], *keys: str) -> dict[tuple, list[Row]]:
    """Group rows by key, with each group sorted by month."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["ds"]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def column_to_array(rows: Iterable[Row], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def linear_fit_rmse(y: np.ndarray) -> float:
    x = np.arange(len(y))
    return rmse(y - np.polyval(np.polyfit(x, y, 1), x))


def get_parameter_vector(model: Mapping) -> np.ndarray:
    return np.array(
        [model["sigma"], model["k"], model["m"], *model["delta"], *model["beta"]]
    )


def make_objective(
    model: Mapping, y: Sequence[float], prior_scale: float = 0.05
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the negative log posterior function, vectorised over `get_parameter_vector` rows."""
    months = [month(i, model["train_start"]) for i in range(len(y))]
    days = np.array([(day - date(1970, 1, 1)).days for day in months])
    t = (days - days[0]) / (days[-1] - days[0])
    trend_basis = np.array(
        [
            t,
            t**0,
            *(np.maximum(t - changepoint, 0) for changepoint in model["changepoints"]),
        ]
    )
    features = [
        f(2 * np.pi * j * days / 365.25) for j in range(1, 11) for f in (np.sin, np.cos)
    ]
    for x in np.array(
        [(day.year, day.month, (day.month + 2) // 3) for day in months]
    ).T:
        features.append((x - x.mean()) / (x.std(ddof=1) or 1))

    def objective(params: np.ndarray) -> np.ndarray:
        sigma = params[:, 0]
        trend_coefs = params[:, 1:-23]
        beta = params[:, -23:]
        fitted = (trend_coefs @ trend_basis) * (1 + beta @ np.array(features))
        rss = ((np.array(y) / model["y_scale"] - fitted) ** 2).sum(1)
        l2_penalty = (
            (trend_coefs[:, :2] ** 2).sum(1) / 50
            + (beta**2).sum(1) / 200
            + 2 * sigma**2
        )
        l1_penalty = np.abs(trend_coefs[:, 2:]).sum(1) / prior_scale
        return len(y) * np.log(sigma) + rss / (2 * sigma**2) + l2_penalty + l1_penalty

    return objective


def max_coordinate_improvement(objective: Callable, params: np.ndarray) -> float:
    """Return the largest decrease in the objective found by varying one parameter at a time."""
    step_sizes = np.geomspace(1e-6, 10, 60)
    steps = np.kron(np.r_[step_sizes, -step_sizes][:, None], np.eye(len(params)))
    perturbations = np.concatenate([steps, -np.diag(params)])
    candidates = params + perturbations
    candidates[:, 0] = np.maximum(candidates[:, 0], 0.01)
    return float(objective(params[None])[0] - objective(candidates).min())
