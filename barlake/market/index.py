"""Daily market-wide aggregates and per-ticker regressions against the market.

Only tables with one row per date are broadcast or used in unpartitioned windows, because their
size is bounded by the number of dates regardless of the number of tickers.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    product,
    try_divide,
    var_pop,
    when,
)

from barlake.functions.prices import FLOAT_TOLERANCE
from barlake.operators.series import daily_window, with_moving_averages, with_returns
from barlake.operators.slices import DAILY_SLICES

# Larger absolute daily returns are treated as stock splits or data errors.
MAX_PLAUSIBLE_RETURN = 0.25


def is_plausible_return() -> Column:
    """Check whether ``daily_return`` is within the plausible range; null if the return is null."""
    return F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN


def get_plausible_returns(daily_bars: DataFrame) -> DataFrame:
    """Return ``daily_return`` per ticker and date, excluding first bars and implausible returns."""
    returns = with_returns(daily_bars, DAILY_SLICES)
    return returns.filter(is_plausible_return()).select(
        "ticker", "date", "daily_return"
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute the constituent count (``members``) and mean return for each date."""
    return returns.groupBy("date").agg(
        count("*").alias("members"), avg("daily_return").alias("market_return")
    )


def equal_weight_index(returns: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute daily market returns and compound them into an index level starting from ``base``."""
    level = base * product(1 + col("market_return")).over(_cumulative_date_window())
    return market_returns(returns).withColumn("index_level", level)


def breadth(daily_bars: DataFrame) -> DataFrame:
    """Count tickers advancing, declining, unchanged and above their 30-bar average per date."""
    close = col("close")
    previous_close = col("previous_close")
    daily_counts = (
        with_moving_averages(daily_bars, DAILY_SLICES, (30,))
        .withColumn("previous_close", lag("close").over(daily_window()))
        .groupBy("date")
        .agg(
            count("*").alias("tickers"),
            count_if(close > previous_close).alias("advancing"),
            count_if(close < previous_close).alias("declining"),
            count_if(close == previous_close).alias("unchanged"),
            count_if(close > (1 + FLOAT_TOLERANCE) * col("ma_30")).alias("above_ma_30"),
        )
    )
    net_advances = col("advancing") - col("declining")
    return daily_counts.withColumn(
        "advance_decline_line", F.sum(net_advances).over(_cumulative_date_window())
    )


def betas(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each ticker's returns on market returns to get OLS beta, alpha and R-squared.

    All three are null if the market return is constant over the ticker's dates. ``r_squared`` is
    also null if the ticker's return is constant.
    """
    ticker_return = col("daily_return")
    market_return = col("market_return")
    market_varies = F.min(market_return) < F.max(market_return)
    ticker_varies = F.min(ticker_return) < F.max(ticker_return)
    beta = when(
        market_varies,
        try_divide(covar_pop(ticker_return, market_return), var_pop(market_return)),
    )
    r_squared = try_divide(
        beta * covar_pop(ticker_return, market_return), var_pop(ticker_return)
    )
    return (
        returns.join(broadcast(market_returns(returns)), "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            (avg(ticker_return) - beta * avg(market_return)).alias("alpha"),
            when(ticker_varies, r_squared).alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )


def _cumulative_date_window() -> WindowSpec:
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
