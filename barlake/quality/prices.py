"""Price anomaly checks for bars that pass cleaning."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    max_by,
    median,
    try_divide,
    when,
)

from barlake.functions.prices import PRICE_COLUMNS
from barlake.operators.medians import large_group_medians
from barlake.operators.series import with_returns
from barlake.operators.slices import Running, Slices
from barlake.sources.scratch import materialize


def find_ohlc_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated OHLC consistency rule."""
    open_, high, low, close = map(col, PRICE_COLUMNS)
    rules = {
        "nonpositive_price": least(open_, high, low) <= 0,
        "high_below_low": high < low,
        "open_outside_range": (high >= low) & ~open_.between(low, high),
        "close_outside_range": (high >= low) & ~close.between(low, high),
    }
    violation_labels = [when(is_violated, name) for name, is_violated in rules.items()]
    violation = explode(array_compact(array(*violation_labels))).alias("violation")
    invalid_bars = bars.filter(coalesce(*violation_labels).isNotNull())
    return invalid_bars.select("ticker", "date", violation, *PRICE_COLUMNS)


def find_stale_runs(bars: DataFrame, slices: Slices, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with an identical close.

    A run qualifies as soon as it reaches ``min_bars`` bars, so a bounded lookback is enough. The
    bar at that point holds the run's count and volume so far; each later bar adds only its own.
    """

    def flag_stale_bars(df: DataFrame, window: WindowSpec) -> DataFrame:
        def matches_lagged_close(offset: int) -> Column:
            return col("close").eqNullSafe(lag("close", offset).over(window))

        in_run = reduce(
            operator.and_, map(matches_lagged_close, range(1, min_bars)), lit(True)
        )
        is_new_run = ~matches_lagged_close(min_bars)
        lagged_volumes = [
            lag("volume", offset).over(window) for offset in range(1, min_bars)
        ]
        return df.withColumns(
            {
                "in_run": in_run,
                "opened_at": when(is_new_run, lag("date", min_bars - 1).over(window)),
                "run_bars": when(is_new_run, min_bars).otherwise(1),
                "run_volume": col("volume")
                + when(in_run & is_new_run, sum(lagged_volumes)).otherwise(0),
            }
        )

    closes = slices.tag(bars.select("ticker", "date", "close", "volume"))
    stale_bars = slices.settled(
        slices.look_back(closes, min_bars, flag_stale_bars).filter("in_run")
    )
    return (
        slices.running(stale_bars, {"start_date": Running.max(col("opened_at"))})
        .groupBy("ticker", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.max("close").alias("close"),
            F.sum("run_bars").alias("bar_count"),
            F.sum("run_volume").alias("total_volume"),
        )
    )


def find_return_outliers(
    bars: DataFrame, slices: Slices, threshold: float = 10.0
) -> DataFrame:
    """Find returns over ``threshold`` median absolute deviations (MAD) from the ticker's median.

    Both the median and the MAD are exact. A ticker with a MAD of zero has no outliers.
    """
    deviation = col("bar_return") - col("centre")

    def compute_returns(df: DataFrame, series_slices: Slices) -> DataFrame:
        returns = with_returns(df, series_slices).withColumnRenamed(
            "daily_return", "bar_return"
        )
        return returns.select("ticker", "date", "bar_return").dropna()

    ticker_window = Window.partitionBy("ticker")
    returns_with_stats = (
        compute_returns(slices.short(bars), Slices())
        .withColumn("centre", median("bar_return").over(ticker_window))
        .withColumn("spread", median(F.abs(deviation)).over(ticker_window))
    )
    if slices.is_cut:
        long_series = materialize(
            compute_returns(slices.long(bars), slices), "long-returns"
        )
        for name, value in (
            ("centre", col("bar_return")),
            ("spread", F.abs(deviation)),
        ):
            values = long_series.select("ticker", value.alias("value"))
            medians = materialize(
                large_group_medians(values, "ticker", "value", name), name
            )
            # Safe to broadcast: there is one median per long series, and Slices caps their number.
            long_series = long_series.join(broadcast(medians), "ticker")
        returns_with_stats = returns_with_stats.unionByName(long_series)
    score = try_divide(deviation, "spread").alias("score")
    return returns_with_stats.select("ticker", "date", "bar_return", score).filter(
        F.abs("score") > threshold
    )


def compare_with_daily(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate clean intraday bars by UTC day and reconcile with the provider's daily bars."""
    trade_day = col("date").cast("date").alias("trade_day")
    intraday_rollup = intraday.groupBy("ticker", trade_day).agg(
        count("*").alias("intraday_bars"),
        max_by("close", "date").alias("intraday_close"),
        F.sum("volume").alias("intraday_volume"),
    )
    provider_daily = daily.select(
        "ticker",
        trade_day,
        col("close").alias("daily_close"),
        col("volume").alias("daily_volume"),
    )
    status = (
        when(col("daily_close").isNull(), "no_daily_bar")
        .when(col("daily_close") != col("intraday_close"), "close_differs")
        .when(col("daily_volume") != col("intraday_volume"), "volume_differs")
        .otherwise("match")
    )
    return intraday_rollup.join(
        provider_daily, ["ticker", "trade_day"], "left"
    ).withColumn("status", status)
