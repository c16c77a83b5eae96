"""Compute anomaly scores for bars relative to each ticker's baseline."""

import operator
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lag,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from barlake.functions.time import is_session_start
from barlake.operators.relational import broadcast_if_small
from barlake.operators.slices import Slices
from barlake.sources.scratch import materialize

# Minimum scale for each feature. The floor prevents a constant or very short history from
# making ordinary moves look extreme.
_MIN_FEATURE_SCALES = {"return": 2e-4, "range": 2e-4, "body": 2e-4, "volume": 0.2}

# Interdecile range (P90 - P10) of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563

# Bars with any absolute scaled feature above this are excluded from the mean and covariance.
_NORMAL_LIMIT = 15.0
_RIDGE = 0.05


def anomaly_scores(
    bars: DataFrame, slices: Slices, threshold: float = 8.0
) -> DataFrame:
    """Compute ``anomaly_score``, ``main_cause`` and ``is_anomaly`` for each bar.

    Return, high-low range, open-close body and log volume are scaled per ticker using robust
    quantiles. The score is the Mahalanobis distance of these features from their distribution
    across all tickers, so it also detects multivariate outliers. Session-opening bars include
    the overnight move and are modelled separately.
    """
    features = materialize(
        slices.look_back(bars, 1, _with_anomaly_features).select(
            "ticker", "date", "opens", *_MIN_FEATURE_SCALES
        ),
        "bar-measures",
    )
    deciles = (
        percentile_approx(name, [0.1, 0.5, 0.9], 500).alias(f"{name}_deciles")
        for name in _MIN_FEATURE_SCALES
    )
    ticker_stats = materialize(features.groupBy("ticker").agg(*deciles), "ticker-norms")
    scaled_features = features.join(
        broadcast_if_small(ticker_stats, ticker_stats.count()), "ticker"
    ).select("ticker", "date", "opens", *map(_robust_scale, _MIN_FEATURE_SCALES))
    distances = _fit_mahalanobis_distances(scaled_features)
    score = when(col("opens"), distances[True]).otherwise(distances[False])
    deviations = (
        struct(F.abs(name).alias("size"), lit(name).alias("name"))
        for name in _MIN_FEATURE_SCALES
    )
    return scaled_features.select(
        "ticker",
        "date",
        score.alias("anomaly_score"),
        greatest(*deviations)["name"].alias("main_cause"),
    ).withColumn("is_anomaly", col("anomaly_score") > threshold)


def _with_anomaly_features(bars: DataFrame, series: WindowSpec) -> DataFrame:
    close = col("close")
    return bars.withColumns(
        {
            "opens": coalesce(is_session_start(series), lit(True)),
            "return": coalesce(log(close / lag(close).over(series)), lit(0.0)),
            "range": (col("high") - col("low")) / close,
            "body": (close - col("open")) / close,
            "volume": log1p("volume"),
        }
    )


def _robust_scale(name: str) -> Column:
    p10, median, p90 = (col(f"{name}_deciles")[i] for i in range(3))
    scale = greatest((p90 - p10) / _DECILE_RANGE, lit(_MIN_FEATURE_SCALES[name]))
    return ((col(name) - median) / scale).alias(name)


def _fit_mahalanobis_distances(scaled_features: DataFrame) -> dict[bool, Column]:
    """Fit Mahalanobis distance expressions, keyed by whether the bar opens a session."""
    feature_cols = [col(name) for name in _MIN_FEATURE_SCALES]
    num_features = len(feature_cols)
    moments = {
        is_opening: (np.zeros(num_features), np.eye(num_features))
        for is_opening in (False, True)
    }
    inlier_stats = (
        scaled_features.filter(greatest(*map(F.abs, feature_cols)) <= _NORMAL_LIMIT)
        .groupBy("opens")
        .agg(
            array(*map(avg, feature_cols)),
            array(*(covar_pop(x, y) for x, y in product(feature_cols, feature_cols))),
        )
    )
    for is_opening, mean, covariance in inlier_stats.collect():
        moments[is_opening] = (
            np.array(mean),
            np.reshape(covariance, (num_features, num_features)),
        )

    def mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
        whitening = np.linalg.inv(
            np.linalg.cholesky(covariance + _RIDGE * np.eye(num_features))
        )
        centred = [
            feature - centre for feature, centre in zip(feature_cols, mean.tolist())
        ]
        whitened = (sum(map(operator.mul, centred, row)) for row in whitening.tolist())
        return sqrt(sum(component**2 for component in whitened))

    return {
        is_opening: mahalanobis_distance(*params)
        for is_opening, params in moments.items()
    }
