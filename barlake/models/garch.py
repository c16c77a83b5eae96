"""Per-ticker GARCH(1,1) model of volatility clustering (Bollerslev, 1986).

Let e be the demeaned returns and v the mean of e squared. The conditional variance h is
initialised to v and updated as ``v * (1 - alpha - beta) + alpha * e**2 + beta * h``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from barlake.operators.recurrences import linear_recurrence
from barlake.similarity.vectors import return_vectors, has_variance

# Upper bound on alpha + beta, which keeps the variance mean-reverting.
MAX_PERSISTENCE = 0.999

_COARSE_GRID = (24, 14)
_FINE_GRID = 5
_REFINEMENTS = 4


class _GarchFit(NamedTuple):
    log_likelihood: float
    alpha: float
    beta: float
    next_volatility: float


def fit_volatility_models(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit ``alpha`` and ``beta`` by maximum likelihood, and forecast the next day's volatility."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [_fit_garch(series.values.to_numpy()) for series in batch["returns"]]
            metadata = {name: batch[name] for name in ("ticker", "return_count")}
            yield pa.record_batch(
                {**metadata, **dict(zip(_GarchFit._fields, np.transpose(fits)))}
            )

    vectors_df = return_vectors(returns, min_returns).filter(has_variance())
    fit_schema = ", ".join(f"{name} double" for name in _GarchFit._fields)
    return (
        vectors_df.select(
            "ticker", size("returns").cast("long").alias("return_count"), "returns"
        )
        .mapInArrow(fit_batches, f"ticker string, return_count bigint, {fit_schema}")
        .select(
            "ticker",
            "return_count",
            "alpha",
            "beta",
            "log_likelihood",
            "next_volatility",
        )
    )


def _fit_garch(returns: np.ndarray) -> _GarchFit:
    """Fit one return series with a coarse-to-fine grid search over the feasible parameters.

    The likelihood is often multimodal, so a single-start optimiser could stop at a local maximum.
    """
    squared_residuals = (returns - returns.mean()) ** 2
    axes = [np.linspace(0, 1, num_points) for num_points in _COARSE_GRID]
    radius = 1 / (np.array(_COARSE_GRID) - 1)
    for _ in range(_REFINEMENTS + 1):
        best_fit, centre = _grid_search(squared_residuals, *axes)
        axes = np.linspace(centre - radius, centre + radius, _FINE_GRID).T.clip(0, 1)
        radius /= 2
    return best_fit


def _grid_search(
    squared_residuals: np.ndarray, beta_axis: np.ndarray, alpha_axis: np.ndarray
) -> tuple[_GarchFit, np.ndarray]:
    """Return the maximum-likelihood fit on a unit-square grid, and its grid coordinates.

    ``beta_axis`` maps to beta, with finer steps near the upper bound. ``alpha_axis`` sets alpha's
    share of the remaining persistence. For a fixed beta the variance is linear in alpha, so each
    grid row needs only one pass over the series.
    """
    long_run_variance = squared_residuals.mean()
    beta = np.minimum(1 - (1 - MAX_PERSISTENCE) ** beta_axis**1.5, MAX_PERSISTENCE)
    alpha = np.outer(np.nextafter(MAX_PERSISTENCE, 0) - beta, alpha_axis**2).clip(min=0)
    shock_sums = linear_recurrence(
        np.append(0, squared_residuals - long_run_variance), beta[:, None]
    )
    variance = long_run_variance + alpha[:, :, None] * shock_sums[:, None, :]
    fitted_variance = variance[:, :, :-1]
    log_likelihood = -0.5 * (
        np.log(fitted_variance) + squared_residuals / fitted_variance
    ).sum(axis=2)
    row, column = np.unravel_index(log_likelihood.argmax(), log_likelihood.shape)
    forecast = np.sqrt(variance[row, column, -1])
    fit = _GarchFit(
        log_likelihood[row, column], alpha[row, column], beta[row], forecast
    )
    return fit, np.array([beta_axis[row], alpha_axis[column]])
