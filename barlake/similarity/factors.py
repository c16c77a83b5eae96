"""Distributed computation of the first principal component of returns.

The date-by-ticker matrix X grows linearly with the number of tickers, and X'X quadratically. The
date-by-date Gram matrix XX' has the same nonzero eigenvalues, so it is used instead: executors
multiply their tickers by a basis of date vectors, and only fixed-size sums reach the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, stddev_samp, when

from barlake.similarity.vectors import split_into_panels, return_vectors
from barlake.sources.scratch import create_empty_df, materialize

_MAX_BASIS_ENTRIES = 2_000_000
_MAX_PASSES = 200
_TOLERANCE = 1e-11


def compute_principal_component(
    returns: DataFrame, min_returns: int = 60, basis_entries: int = _MAX_BASIS_ENTRIES
) -> DataFrame:
    """Compute the first principal component's ``loading`` per ticker and its ``explained_share``.

    Returns are standardised per ticker, and missing returns are treated as 0. The loading vector
    has unit length and a non-negative sum.
    """
    value = col("daily_return")
    ticker_window = Window.partitionBy("ticker")
    z_score = when(
        F.min(value).over(ticker_window) < F.max(value).over(ticker_window),
        (value - avg(value).over(ticker_window))
        / stddev_samp(value).over(ticker_window),
    )
    standardised_returns = returns.withColumn("daily_return", z_score).dropna()
    vectors = materialize(
        return_vectors(standardised_returns, min_returns), "standard-returns"
    )
    day_counts = (
        vectors.select(explode("days").alias("day")).groupBy("day").count().toArrow()
    )
    if day_counts.num_rows == 0:
        return create_empty_df(
            returns.sparkSession,
            "ticker string, loading double, explained_share double",
        )
    days = np.sort(day_counts["day"].to_numpy())
    # The sum of squares of n standardised returns is n - 1.
    total_sum_sq = day_counts["count"].to_numpy().sum() - vectors.count()
    eigenvalue, eigenvector = _compute_leading_eigenpair(
        vectors, days, max(basis_entries // len(days), 2)
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for panel in split_into_panels(pa.table(batch)):
                loading = (
                    panel.values
                    @ eigenvector[days.searchsorted(panel.days)]
                    / np.sqrt(eigenvalue)
                )
                yield pa.record_batch(
                    {"ticker": batch["ticker"].take(panel.rows), "loading": loading}
                )

    loadings = vectors.mapInArrow(compute_loadings, "ticker string, loading double")
    return loadings.withColumn("explained_share", lit(float(eigenvalue / total_sum_sq)))


def _compute_leading_eigenpair(
    vectors: DataFrame, days: np.ndarray, basis_size: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of XX' and its eigenvector by subspace iteration.

    If ``basis_size`` is at least the number of dates, the first iteration is exact.
    """
    random_matrix = np.random.default_rng(0).standard_normal(
        (len(days), min(basis_size, len(days)))
    )
    basis = np.linalg.qr(random_matrix).Q
    for _ in range(_MAX_PASSES):
        product, day_sums = _multiply_gram_matrix(vectors, days, basis)
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ coefficients[:, -1]
        if (
            np.linalg.norm(product @ coefficients[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, (
                eigenvector if eigenvector @ day_sums >= 0 else -eigenvector
            )
        basis = np.linalg.qr(product).Q
    raise ArithmeticError("No single factor stands out; allow a wider basis")


def _multiply_gram_matrix(
    vectors: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the product of XX' and ``basis``, and the per-date sums of X across tickers."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(days), basis.shape[1] + 1))
        for batch in batches:
            for panel in split_into_panels(pa.table(batch)):
                day_idx = days.searchsorted(panel.days)
                sums[day_idx, :-1] += panel.values.T @ (panel.values @ basis[day_idx])
                sums[day_idx, -1] += panel.values.sum(axis=0)
        yield pa.record_batch({"day": days, "sums": list(sums)})

    totals = (
        vectors.mapInArrow(compute_partial_sums, "day int, sums array<double>")
        .groupBy("day")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
        .sort_by("day")
    )
    sums = np.stack(totals["sums"].to_numpy())
    return sums[:, :-1], sums[:, -1]
