"""Summary, report and chart queries for the listed tickers, run directly against ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import charts, reports, summaries
from barlake.operators.series import with_moving_averages, with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.sources.inputs import Inputs
from barlake.sources.scratch import materialize


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC, volume, mean daily return, volatility and return per ticker and month."""
    bars = Inputs(spark, data_dir).listed_daily_bars()
    return summaries.monthly_summary(with_returns(bars, DAILY_SLICES))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tickers by return for each month."""
    return summaries.top_performers(monthly_summary(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest price rows, computing moving averages only for their tickers."""
    bars = Inputs(spark, data_dir).listed_daily_bars()
    latest_bars = reports.get_latest_bars(bars.select("ticker", "date")).collect()
    filtered_bars = bars.filter(
        bars["ticker"].isin([bar["ticker"] for bar in latest_bars])
    )
    return reports.latest_prices(
        with_moving_averages(
            with_returns(filtered_bars, DAILY_SLICES), DAILY_SLICES, (7, 30)
        )
    )


def latest_monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six latest rows of the monthly summary."""
    return reports.latest_monthly_rows(monthly_summary(spark, data_dir))


def latest_month_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top performers for the latest month in the data."""
    monthly = summaries.monthly_returns(Inputs(spark, data_dir).listed_daily_bars())
    return reports.latest_month_top_performers(summaries.top_performers(monthly))


def price_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closes and 30-bar moving average in date order, for a line chart."""
    bars = Inputs(spark, data_dir).listed_daily_bars()
    return charts.price_trend_series(
        with_moving_averages(bars, DAILY_SLICES, (30,)), DAILY_SLICES
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's percent returns in 40 equal-width bins over its own range."""
    bars = Inputs(spark, data_dir).listed_daily_bars()
    return charts.return_histogram(with_returns(bars, DAILY_SLICES), DAILY_SLICES)


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent returns by ticker for the latest twelve months, for a heat map."""
    monthly = summaries.monthly_returns(Inputs(spark, data_dir).listed_daily_bars())
    return charts.monthly_return_matrix(materialize(monthly, "monthly-returns"))


def monthly_volume_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average volume in millions by month and ticker for the latest six months."""
    monthly = monthly_summary(spark, data_dir).select(
        "ticker", "year_month", "avg_volume"
    )
    return charts.monthly_volume_matrix(materialize(monthly, "monthly-volumes"))


def period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly summary's measures by week, quarter and year for all tickers."""
    return summaries.summarize_by_period(
        with_returns(Inputs(spark, data_dir).daily_bars(), DAILY_SLICES)
    )


def resample_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tickers' intraday bars to the coarser intervals."""
    return summaries.resample(Inputs(spark, data_dir).intraday_bars())


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every ticker's intraday closes to at most 2,000 points, preserving shape."""
    return charts.downsample(*Inputs(spark, data_dir).intraday_series())
