"""Risk indicators: volatility, drawdown and tail risk."""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    lag,
    log,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from barlake.functions.prices import FLOAT_TOLERANCE, change
from barlake.operators.series import bar_return, with_rolling_stats, with_returns
from barlake.operators.slices import DAILY_SLICES, Running, Slices

TRADING_DAYS_PER_YEAR = 252


def volatility_bands(
    bars: DataFrame, slices: Slices, length: int = 30, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands and rolling return volatility over the last ``length`` bars.

    Both use the sample standard deviation, and are null until they have ``length`` values.
    """

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        returns = df.withColumn("return", bar_return(window))
        return with_rolling_stats(returns, window, ["close", "return"], length)

    middle_band = col("close_mean")
    band_offset = num_stddevs * col("close_stddev")
    return slices.look_back(
        bars.select("ticker", "date", "close"), length, add_rolling_stats
    ).select(
        "ticker",
        "date",
        "close",
        (middle_band + band_offset).alias("upper_band"),
        (middle_band - band_offset).alias("lower_band"),
        col("return_stddev").alias("rolling_volatility"),
    )


def realized_volatility(bars: DataFrame, slices: Slices) -> DataFrame:
    """Compute the root sum of squared intraday log returns for each ticker and UTC day."""
    day = col("trade_day")
    log_return = col("move")

    def add_log_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        log_ratio = log(col("close") / lag("close").over(window))
        return df.withColumn("move", when(lag(day).over(window) == day, log_ratio))

    bars_with_day = bars.withColumn("trade_day", col("date").cast("date"))
    return (
        slices.look_back(bars_with_day, 1, add_log_returns)
        .groupBy("ticker", "trade_day")
        .agg(
            count("*").alias("bar_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown(bars: DataFrame, slices: Slices) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates.

    Ties resolve to the earliest drawdown. A ticker with no drawdown has null dates, and one that
    has not regained its peak has a null ``recovery_date``.
    """
    date = col("date")
    close = col("close")
    worst = col("worst")
    closes = slices.tag(bars.select("ticker", "date", "close"))
    with_peak = slices.running(closes, {"peak": Running.max(close)})
    drawdown = struct(change(close, col("peak")).alias("depth"), "date", "peak")
    with_max_drawdown = slices.overall(with_peak, {"worst": F.min(drawdown)})
    trough_date = when(worst["depth"] < 0, worst["date"])
    at_or_above_peak = close >= worst["peak"]
    return with_max_drawdown.groupBy("ticker").agg(
        F.min(worst["depth"]).alias("max_drawdown"),
        F.max(when(at_or_above_peak & (date < trough_date), date)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(when(at_or_above_peak & (date > trough_date), date)).alias(
            "recovery_date"
        ),
    )


def risk_return_profile(daily_bars: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute each ticker's annualised return and volatility, Sharpe ratio and tail risk.

    The tail is the lowest ``1 / tail_divisor`` of a ticker's returns, with at least one value.
    ``value_at_risk`` is its highest return and ``expected_shortfall`` its mean. Tickers with
    fewer than two returns are excluded.
    """
    daily_return = col("daily_return")
    ticker_window = Window.partitionBy("ticker")
    tail_size = ceil(count("*").over(ticker_window) / tail_divisor)
    in_tail = row_number().over(ticker_window.orderBy(daily_return)) <= tail_size
    annual_return = avg(daily_return) * TRADING_DAYS_PER_YEAR
    volatility = stddev_samp(daily_return) * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        with_returns(daily_bars, DAILY_SLICES)
        .filter(daily_return.isNotNull())
        .withColumn("tail", when(in_tail, daily_return))
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            annual_return.alias("annual_return"),
            volatility.alias("annual_volatility"),
            when(volatility >= FLOAT_TOLERANCE, annual_return / volatility).alias(
                "sharpe_ratio"
            ),
            F.max("tail").alias("value_at_risk"),
            avg("tail").alias("expected_shortfall"),
        )
        .filter(col("return_count") >= 2)
    )
