"""K-means clustering of tickers by return, volatility and trading volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_samp,
    struct,
    when,
)

from barlake.market.index import is_plausible_return
from barlake.operators.series import with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.plans.concurrency import run_concurrently
from barlake.sources.scratch import materialize

FEATURES = ("mean_return", "volatility", "log_volume")


def segment_tickers(
    daily_bars: DataFrame,
    num_segments: int = 5,
    min_returns: int = 60,
    num_restarts: int = 12,
) -> DataFrame:
    """Return each ticker's features and ``segment``, from k-means on the standardised features.

    A single k-means run often converges to a poor local optimum, so ``num_restarts`` models are
    fitted concurrently, each on all tickers, and the one with the lowest training cost is used.
    """
    valid_return = when(is_plausible_return(), col("daily_return"))
    profiles_df = materialize(
        with_returns(daily_bars, DAILY_SLICES)
        .groupBy("ticker")
        .agg(
            when(count(valid_return) >= min_returns, avg(valid_return)).alias(
                "mean_return"
            ),
            stddev_samp(valid_return).alias("volatility"),
            log1p(avg("volume")).alias("log_volume"),
        )
        .dropna(),
        "ticker-profiles",
    )
    # Cap the number of segments at the number of distinct feature vectors.
    num_segments = len(profiles_df.select(*FEATURES).distinct().take(num_segments))
    if num_segments < 2:
        return profiles_df.withColumn("segment", lit(0))
    scaled_df = profiles_df.withColumn(
        "features", array_to_vector(_standardise_features(profiles_df))
    )
    fit_jobs = (
        partial(
            KMeans(k=num_segments, seed=seed, tol=0.005, predictionCol="segment").fit,
            scaled_df,
        )
        for seed in range(num_restarts)
    )
    models = run_concurrently(daily_bars.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select("ticker", *FEATURES, "segment")


def _standardise_features(profiles_df: DataFrame) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    moments = (
        struct(avg(name), when(F.min(name) < F.max(name), stddev_samp(name)))
        for name in FEATURES
    )
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, profiles_df.agg(*moments).first())
    )
    return array(*z_scores)
