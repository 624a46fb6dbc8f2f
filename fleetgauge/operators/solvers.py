"""Vectorised maximum-likelihood solvers for batches of short series.

Each argument holds one array of points per series. This module imports nothing from the package,
so Spark can pickle it by value for the executors.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd

TOLERANCE = 1e-6
MAX_STEPS = 500


def _flatten(*columns: pd.Series) -> tuple[np.ndarray, ...]:
    """Return each series' start offset, each point's series index, and the flattened columns."""
    sizes = columns[0].map(len).to_numpy()
    series_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.cumsum(sizes) - sizes,
        series_idx,
        *(np.concatenate(c.to_list()) for c in columns),
    )


def _maximize_newton(
    parameters: np.ndarray,
    derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    step_norm: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Maximise one concave log-likelihood per row of ``parameters`` with damped Newton steps.

    ``step_norm`` returns the largest change a step makes to any linear predictor. Damping the step
    by ``log(1 + norm) / norm`` guarantees ascent without a line search (Sun and Tran-Dinh,
    "Generalized self-concordant functions", 2019). Converged series are no longer updated, so a
    series' result doesn't depend on the others in the batch.
    """
    unconverged = np.ones(len(parameters), dtype=bool)
    for _ in range(MAX_STEPS):
        gradient, information = derivatives(parameters)
        step = np.linalg.solve(information, gradient[..., None])[..., 0]
        norm = np.maximum(step_norm(step), np.finfo(float).tiny)
        parameters[unconverged] += (step * (np.log1p(norm) / norm)[:, None])[
            unconverged
        ]
        unconverged &= ~(norm <= TOLERANCE)
        if not unconverged.any():
            return parameters
    raise ArithmeticError(
        f"{unconverged.sum()} fits did not converge in {MAX_STEPS} steps"
    )


def logistic_lines(xs: pd.Series, hits: pd.Series, misses: pd.Series) -> pd.DataFrame:
    """Fit the log-odds of a hit as linear in x; return ``intercept`` and ``slope`` per series."""
    offsets, series_idx, x, successes, failures = _flatten(xs, hits, misses)
    design = np.stack([np.ones_like(x), x], axis=1)
    outer_products = design[:, :, None] * design[:, None, :]

    def log_odds(coefficients: np.ndarray) -> np.ndarray:
        return (design * coefficients[series_idx]).sum(axis=1)

    def derivatives(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = log_odds(coefficients)
        p = np.exp(-np.logaddexp(0, -z))
        q = np.exp(-np.logaddexp(0, z))
        gradient = np.add.reduceat(
            design * (successes * q - failures * p)[:, None], offsets
        )
        information = np.add.reduceat(
            outer_products * ((successes + failures) * p * q)[:, None, None], offsets
        )
        return gradient, information

    def step_norm(step: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(np.abs(log_odds(step)), offsets)

    coefficients = _maximize_newton(np.zeros((len(offsets), 2)), derivatives, step_norm)
    return pd.DataFrame(coefficients, columns=["intercept", "slope"])


def seasonal_factors(month_indexes: pd.Series, counts: pd.Series) -> pd.Series:
    """Estimate twelve multiplicative seasonal factors per series, normalised to a mean of 1.

    The fitted values (yearly level x monthly factor) match the totals by year and by calendar
    month, which are the likelihood equations of a Poisson model. The levels follow from the
    factors, so only the log-factors are solved for, with January's fixed at 0. Points must be in
    chronological order.
    """
    offsets, series_idx, month_index, count = _flatten(month_indexes, counts)
    year, month = np.divmod(month_index, 12)
    is_year_start = np.append(True, (np.diff(series_idx) != 0) | (np.diff(year) != 0))
    year_row = np.cumsum(is_year_start) - 1
    observed = np.zeros((year_row[-1] + 1, 12))
    observed[year_row, month] = count
    row_offsets = year_row[offsets]
    year_totals = observed.sum(axis=1, keepdims=True)

    def prepend_january(log_factors: np.ndarray) -> np.ndarray:
        return np.pad(log_factors, ((0, 0), (1, 0)))

    def derivatives(log_factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = np.exp(prepend_january(log_factors))[series_idx[is_year_start]] * (
            observed > 0
        )
        shares = weights / weights.sum(axis=1, keepdims=True)
        fitted = shares * year_totals
        gradient = np.add.reduceat(observed - fitted, row_offsets)
        covariance = fitted[:, :, None] * (np.eye(12) - shares[:, None, :])
        return gradient[:, 1:], np.add.reduceat(covariance, row_offsets)[:, 1:, 1:]

    def step_norm(step: np.ndarray) -> np.ndarray:
        return np.ptp(prepend_january(step), axis=1)

    factors = np.exp(
        prepend_january(
            _maximize_newton(np.zeros((len(offsets), 11)), derivatives, step_norm)
        )
    )
    return pd.Series(list(factors / factors.mean(axis=1, keepdims=True)))
