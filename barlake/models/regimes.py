"""Detection of calm and stressed market regimes."""

import logging

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from barlake.market.index import is_plausible_return
from barlake.operators.series import with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_SIGNALS = ("index_volatility", "herding", "typical_move")


def market_regimes(daily_bars: DataFrame, recent_days: int = 10) -> DataFrame:
    """Label each trading date ``calm`` or ``stressed`` and add its ``stress_probability``.

    Computes three rolling signals over the last ``recent_days`` dates: equal-weighted index
    volatility, absolute net breadth (``herding``), and mean absolute return. A two-component
    Gaussian mixture is fitted to them, and the more volatile component is the stressed regime.

    The regime is ``unknown`` for dates without signals, and for all dates if signals never vary.
    """
    valid_return = when(is_plausible_return(), col("daily_return"))
    daily_stats_df = (
        with_returns(daily_bars, DAILY_SLICES)
        .groupBy("date")
        .agg(
            count(valid_return).alias("members"),
            avg(valid_return).alias("market_return"),
            avg(signum(valid_return)).alias("net_breadth"),
            avg(F.abs(valid_return)).alias("mean_move"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    window = Window.orderBy("date").rowsBetween(1 - recent_days, 0)

    def rolling_weighted_mean(metric: Column) -> Column:
        """Return a rolling mean weighted by ticker count, to downweight thinly traded holidays."""
        weight = col("members")
        return try_divide(
            F.sum(metric * weight).over(window), F.sum(weight).over(window)
        )

    signals = (
        sqrt(rolling_weighted_mean(col("market_return") ** 2)),
        rolling_weighted_mean(F.abs("net_breadth")),
        rolling_weighted_mean(col("mean_move")),
    )
    signals_df = daily_stats_df.withColumns(dict(zip(_SIGNALS, signals))).drop(
        "mean_move"
    )
    scored_df = _with_stress_probability(materialize(signals_df, "market-days"))
    p_stress = col("stress_probability")
    regime = (
        when(p_stress > 0.5, "stressed")
        .when(p_stress <= 0.5, "calm")
        .otherwise("unknown")
    )
    return scored_df.withColumn("regime", regime)


def _with_stress_probability(signals_df: DataFrame) -> DataFrame:
    valid_df = signals_df.dropna(subset=_SIGNALS)
    if valid_df.select(*_SIGNALS).distinct().count() < 2:
        log.warning(
            "No two dates have different signals, so regimes cannot be told apart"
        )
        return signals_df.withColumn("stress_probability", lit(None).cast("double"))
    # A square root transform makes the right-skewed signals approximately normal.
    sqrt_df = valid_df.select(
        "date", array_to_vector(array(*map(sqrt, _SIGNALS))).alias("raw")
    )
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    features_df = scaler.fit(sqrt_df).transform(sqrt_df)
    model = GaussianMixture(k=2, tol=0.1, seed=0).fit(features_df)
    stressed_index = max(range(2), key=lambda i: model.gaussians[i].mean[0])
    probabilities_df = model.transform(features_df).select(
        "date",
        vector_to_array("probability")[stressed_index].alias("stress_probability"),
    )
    return signals_df.join(probabilities_df, "date", "left")
