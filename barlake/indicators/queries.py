"""Queries that compute indicators for every ticker in the input tables under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from barlake.indicators import calendars, risk, smoothing, trend, volume
from barlake.sources.inputs import DAILY_INTERVAL, Inputs


def calendar_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices to every calendar day to align tickers with different holidays."""
    return calendars.fill_calendar(Inputs(spark, data_dir).daily_bars())


def trailing_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return over every lookback period supported by download requests."""
    return calendars.trailing_returns(Inputs(spark, data_dir).daily_bars())


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intraday bars where a fast moving average crosses a slow one."""
    return trend.find_crossovers(*Inputs(spark, data_dir).intraday_series())


def trend_rule_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only 7/30-bar moving average crossover strategy against buy-and-hold."""
    return trend.trend_rule_returns(Inputs(spark, data_dir).daily_bars())


def yearly_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low for each daily bar, and flag new highs and lows."""
    inputs = Inputs(spark, data_dir)
    return trend.rolling_price_range(
        inputs.daily_bars(), total=inputs.bronze(DAILY_INTERVAL).count()
    )


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily peaks and troughs, each confirmed by a 10% reversal."""
    return trend.find_swing_points(Inputs(spark, data_dir).daily_bars())


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and signal line for each intraday bar."""
    return smoothing.macd(*Inputs(spark, data_dir).intraday_series())


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range for each daily bar."""
    return smoothing.rsi_atr(Inputs(spark, data_dir).daily_bars())


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday rolling volatility and Bollinger Bands (30 bars, 2 standard deviations)."""
    return risk.volatility_bands(*Inputs(spark, data_dir).intraday_series())


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily realized volatility from its intraday log returns."""
    return risk.realized_volatility(*Inputs(spark, data_dir).intraday_series())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date from its intraday bars."""
    return risk.max_drawdown(*Inputs(spark, data_dir).intraday_series())


def risk_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised return and volatility, Sharpe ratio and tail risk from daily bars."""
    return risk.risk_return_profile(Inputs(spark, data_dir).daily_bars())


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's running volume-weighted average price (VWAP) for each intraday bar."""
    return volume.running_vwap(*Inputs(spark, data_dir).intraday_series())


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a ticker's volume exceeded three times its trailing average."""
    return volume.unusual_volume(Inputs(spark, data_dir).daily_bars())
