"""Aggregate clean bars by calendar period and rank tickers by monthly return."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    trunc,
)

from barlake.functions.prices import open_to_close_return
from barlake.functions.time import (
    MINUTES_PER_DAY,
    floor_micros,
    from_micros,
    month_start,
    to_micros,
    year_month,
)
from barlake.operators.relational import top_n_per_group

TOP_N = 3

# Target intervals for resampling five-minute bars, mapped to their lengths in minutes.
COARSER_INTERVALS = {"15m": 15, "30m": 30, "60m": 60, "90m": 90, "1d": MINUTES_PER_DAY}


def monthly_summary(bars: DataFrame) -> DataFrame:
    """Aggregate bars by ticker and month. The input must include ``daily_return``.

    ``monthly_return`` is measured from the month's first open to its last close, so it excludes
    the gap from the previous month, which ``avg_daily_return`` includes. ``trading_days`` counts
    bars regardless of their interval.
    """
    return _aggregate_by_month(bars, _period_aggregates())


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Compute only the monthly measures used for ranking; ``daily_return`` is not required."""
    return _aggregate_by_month(
        bars, [*_open_close_aggregates(), F.count("*").alias("trading_days")]
    )


def summarize_by_period(
    bars: DataFrame, grains: Sequence[str] = ("week", "quarter", "year")
) -> DataFrame:
    """Compute the monthly summary's measures for other calendar periods. Weeks start on Monday."""
    unknown_grains = set(grains) - {"week", "month", "quarter", "year"}
    if unknown_grains:
        raise ValueError(
            f"Unknown calendar period: {', '.join(sorted(unknown_grains))}"
        )
    day = col("date").cast("date")
    periods = (
        struct(lit(grain).alias("grain"), trunc(day, grain).alias("period_start"))
        for grain in grains
    )
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(*_period_aggregates())
        .withColumn("period_return", open_to_close_return(col("open"), col("close")))
    )


def top_performers(
    monthly: DataFrame, count: int = TOP_N, place: str | None = None
) -> DataFrame:
    """Return each month's top ``count`` summary rows by return, breaking ties by ticker."""
    return top_n_per_group(
        monthly, ["year_month"], [desc("monthly_return"), "ticker"], count, place
    )


def bar_merge_aggregates(
    time_col: str = "date", bar_count: Column | None = None
) -> list[Column]:
    """Build the OHLCV aggregates that merge bars; pass ``bar_count`` for pre-aggregated input."""
    return [
        min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_col).alias("close"),
        F.sum("volume").alias("volume"),
        (F.count("*") if bar_count is None else F.sum(bar_count)).alias("bar_count"),
    ]


def roll_up(bars: DataFrame, minutes: int, start_col: str) -> DataFrame:
    """Aggregate each ticker's bars into buckets of ``minutes``, aligned to UTC midnight."""
    _validate_bar_minutes(minutes)
    bucket = floor_micros(to_micros(col("date")), minutes)
    aggregated_df = bars.groupBy("ticker", bucket.alias(start_col)).agg(
        *bar_merge_aggregates()
    )
    return aggregated_df.withColumn(start_col, from_micros(col(start_col)))


def resample(
    bars: DataFrame, intervals: Mapping[str, int] = COARSER_INTERVALS
) -> DataFrame:
    """Resample bars to multiple intervals, given as a mapping of name to length in minutes.

    Bars are pre-aggregated to the greatest common divisor of the intervals, so only those
    buckets are replicated for each interval.
    """
    for minutes in intervals.values():
        _validate_bar_minutes(minutes)
    base_bars = roll_up(bars, math.gcd(*intervals.values()), "date")
    buckets = (
        struct(
            lit(name).alias("bar_interval"),
            floor_micros(col("micros"), minutes).alias("bucket_start"),
        )
        for name, minutes in intervals.items()
    )
    return (
        base_bars.withColumn("micros", to_micros(col("date")))
        .select("*", inline(array(*buckets)))
        .groupBy("ticker", "bar_interval", "bucket_start")
        .agg(*bar_merge_aggregates(bar_count=col("bar_count")))
        .withColumn("bucket_start", from_micros(col("bucket_start")))
    )


def _validate_bar_minutes(minutes: int) -> None:
    if minutes < 1 or MINUTES_PER_DAY % minutes:
        raise ValueError(f"A day does not divide into bars of {minutes} minutes")


def _aggregate_by_month(bars: DataFrame, measures: list[Column]) -> DataFrame:
    return (
        bars.groupBy("ticker", month_start(col("date")).alias("year_month"))
        .agg(*measures)
        .withColumn("year_month", year_month(col("year_month")))
        .withColumn("monthly_return", open_to_close_return(col("open"), col("close")))
    )


def _open_close_aggregates() -> list[Column]:
    return [
        min_by("open", "date").alias("open"),
        max_by("close", "date").alias("close"),
    ]


def _period_aggregates() -> list[Column]:
    return [
        *_open_close_aggregates(),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        avg("volume").alias("avg_volume"),
        F.sum("volume").alias("total_volume"),
        avg("daily_return").alias("avg_daily_return"),
        stddev_samp("daily_return").alias("volatility"),
        F.count("*").alias("trading_days"),
    ]
