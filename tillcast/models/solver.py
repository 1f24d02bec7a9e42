"""Vectorised maximum a posteriori (MAP) solver that fits a batch of series.

For scaled sales ``y``, trend columns ``A`` and effect columns ``X`` the fit is
``(A @ w) * (1 + X @ beta)``, and the solver minimises the negative log posterior::

    n*ln(sigma) + RSS/(2*sigma^2) + sigma^2/(2*NOISE_PRIOR_SCALE^2)
        + sum(ridge * theta^2)/2 + sum(lasso * |theta|)             theta = (w, beta)

The first axis of each array indexes the series, so one NumPy call updates the whole batch.
All-zero rows and columns have no effect, so series of different lengths can be zero-padded into
one batch. The solver is deterministic and fits each series independently.
"""

from typing import NamedTuple

import numpy as np

NOISE_PRIOR_SCALE = 0.5
# A short series can be interpolated exactly, which would shrink sigma and the intervals to zero.
SIGMA_FLOOR = 0.01
MAX_STEPS = 400
# A fit converges when neither a step nor any single parameter improves the objective by this much.
TOLERANCE = 1e-5


class Problem(NamedTuple):
    """Design matrices, targets, lengths and per-parameter penalties for a batch of series."""

    trend: np.ndarray
    effects: np.ndarray
    y: np.ndarray
    n: np.ndarray
    ridge: np.ndarray
    lasso: np.ndarray


class SolverState(NamedTuple):
    """Parameters for a batch of series and the resulting fit at the optimal sigma."""

    theta: np.ndarray
    level: np.ndarray
    factor: np.ndarray
    residual: np.ndarray
    variance: np.ndarray
    objective: np.ndarray


def minimise(
    problem: Problem, max_steps: int = MAX_STEPS
) -> tuple[SolverState, np.ndarray]:
    """Minimise the objective from an initial linear fit; return the state and a convergence mask.

    Most series need no changepoints, so the much smaller problem without them is solved first.
    """
    base_indices = np.r_[0, 1, problem.trend.shape[2] : problem.ridge.shape[1]]
    base_problem = problem._replace(
        trend=problem.trend[:, :, :2].copy(),
        ridge=problem.ridge.take(base_indices, axis=1),
        lasso=problem.lasso.take(base_indices, axis=1),
    )
    theta = np.zeros_like(problem.ridge)
    theta[:, base_indices] = _descend(
        base_problem, _fit_linear_trend(base_problem), max_steps
    )[0].theta
    return _descend(problem, theta, max_steps)


def _descend(
    problem: Problem, theta0: np.ndarray, max_steps: int
) -> tuple[SolverState, np.ndarray]:
    """Run damped Newton steps, accepting those that improve and increasing damping otherwise."""
    best = _evaluate(problem, theta0)
    damping = np.full(len(problem.y), 1e-2)
    converged = np.zeros(len(problem.y), dtype=bool)
    pending = np.arange(len(problem.y))
    for _ in range(max_steps):
        current = SolverState(*(array[pending] for array in best))
        theta, max_coordinate_gain = _newton_step(problem, current, damping[pending])
        trial = _evaluate(problem, theta)
        gain = current.objective - trial.objective
        done = (np.abs(gain) < TOLERANCE) & (max_coordinate_gain < TOLERANCE)
        accepted = (gain > 0) & ~done
        for best_array, trial_array in zip(best, trial):
            best_array[pending[accepted]] = trial_array[accepted]
        damping[pending] = np.clip(
            damping[pending] * np.where(accepted, 0.2, 8.0), 1e-10, 1e6
        )

        converged[pending[done]] = True
        if done.all():
            break
        if done.any():
            pending, problem = pending[~done], Problem(
                *(array[~done] for array in problem)
            )
    return best, converged


def _evaluate(problem: Problem, theta: np.ndarray) -> SolverState:
    """Evaluate the objective at ``theta``. The optimal variance is the root of a quadratic."""
    n_trend = problem.trend.shape[2]
    level = _batch_matvec(problem.trend, theta[:, :n_trend])
    factor = 1 + _batch_matvec(problem.effects, theta[:, n_trend:])
    residual = problem.y - level * factor
    rss = (residual**2).sum(axis=1)
    prior_var = NOISE_PRIOR_SCALE**2
    variance = prior_var * (np.sqrt(problem.n**2 + 4 * rss / prior_var) - problem.n) / 2
    variance = np.maximum(variance, SIGMA_FLOOR**2)
    penalty = (problem.ridge * theta**2 / 2 + problem.lasso * np.abs(theta)).sum(axis=1)
    objective = (
        problem.n * np.log(variance) + rss / variance + variance / prior_var
    ) / 2 + penalty
    return SolverState(theta, level, factor, residual, variance, objective)


def _fit_linear_trend(problem: Problem) -> np.ndarray:
    """Fit slope and intercept (the first two trend columns) by least squares; zero the rest."""
    design = problem.trend[:, :, :2]
    design_t = design.swapaxes(1, 2)
    theta = np.zeros_like(problem.ridge)
    theta[:, :2] = np.linalg.solve(design_t @ design, design_t @ problem.y[..., None])[
        ..., 0
    ]
    return theta


def _derivatives(problem: Problem, state: SolverState) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the RSS term at the current sigma."""
    n_trend = problem.trend.shape[2]
    scaled_residual = state.residual / state.variance[:, None]
    jacobian = np.concatenate(
        [
            problem.trend * state.factor[..., None],
            problem.effects * state.level[..., None],
        ],
        axis=2,
    )
    hessian = jacobian.swapaxes(1, 2) @ (jacobian / state.variance[:, None, None])
    cross_term = (problem.trend * scaled_residual[..., None]).swapaxes(
        1, 2
    ) @ problem.effects
    hessian[:, :n_trend, n_trend:] -= cross_term
    hessian[:, n_trend:, :n_trend] -= cross_term.swapaxes(1, 2)
    return -_batch_matvec(jacobian.swapaxes(1, 2), scaled_residual), hessian


def _newton_step(
    problem: Problem, state: SolverState, damping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameters after a damped Newton step, and the largest single-coordinate gain.

    Lasso parameters use an active-set method, so unused changepoints stay exactly zero. The
    inactive parameter with the largest gain enters the active set, and the step is truncated where
    the first non-zero one reaches zero.
    """
    theta = state.theta
    series_idx = np.arange(len(state.theta))
    smooth_grad, hessian = _derivatives(problem, state)
    smooth_grad += problem.ridge * theta
    curvature = np.einsum("sii->si", hessian) + problem.ridge + 1e-12

    at_zero = (problem.lasso > 0) & (theta == 0)
    sign = np.where(at_zero, -np.sign(smooth_grad), np.sign(theta))
    optimal_at_zero = at_zero & (np.abs(smooth_grad) <= problem.lasso)
    gradient = np.where(optimal_at_zero, 0.0, smooth_grad + problem.lasso * sign)
    gains = gradient**2 / (2 * curvature)

    candidate = np.argmax(gains * at_zero, axis=1)
    entering = np.zeros_like(at_zero)
    entering[series_idx, candidate] = (at_zero & ~optimal_at_zero)[
        series_idx, candidate
    ]
    active = ~at_zero | entering
    hessian *= active[:, :, None] & active[:, None, :]
    np.einsum("sii->si", hessian)[:] = curvature * (1 + damping[:, None])
    solution = np.linalg.solve(
        hessian, np.stack([-gradient * active, entering], axis=2)
    )
    step = solution[..., 0]
    inv_hessian_col = solution[..., 1]

    # If the entering parameter's step has the wrong sign, a rank-one correction keeps it at zero.
    wrong_sign = entering & (step * sign < 0)
    correction = np.divide(
        step, inv_hessian_col, out=np.zeros_like(step), where=wrong_sign
    ).sum(axis=1)
    step = np.where(wrong_sign, 0.0, step - correction[:, None] * inv_hessian_col)

    shrinking = (problem.lasso > 0) & (theta * step < 0)
    step_limits = np.divide(
        -theta, step, out=np.full_like(step, np.inf), where=shrinking
    )
    step_size = np.minimum(step_limits.min(axis=1, keepdims=True), 1.0)
    return np.where(step_limits <= step_size, 0.0, theta + step_size * step), gains.max(
        axis=1
    )


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]
