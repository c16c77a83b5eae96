"""Market-wide reports built from the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from barlake.market import benchmark, index, rankings
from barlake.operators.series import with_returns
from barlake.operators.summaries import monthly_returns
from barlake.sources.inputs import Inputs
from barlake.sources.scratch import materialize


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers advancing, declining and above their 30-bar moving average each day."""
    return index.breadth(Inputs(spark, data_dir).daily_bars())


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted benchmark index from all tickers' daily returns."""
    return index.equal_weight_index(
        index.get_plausible_returns(Inputs(spark, data_dir).daily_bars())
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weighted market."""
    return index.betas(
        index.get_plausible_returns(Inputs(spark, data_dir).daily_bars())
    )


def benchmark_relative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday close relative to the as-of price of the ticker with the most bars."""
    bars = Inputs(spark, data_dir).intraday_bars()
    closes = materialize(bars.select("ticker", "date", "close"), "closes")
    return benchmark.relative_prices(closes, benchmark.most_active_ticker(closes))


def top_performer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly top-three appearances and longest streaks for listed tickers."""
    bars = Inputs(spark, data_dir).listed_daily_bars()
    return rankings.top_streaks(monthly_returns(bars))


def point_in_time_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top listed performers as of each month end with their final ranks."""
    return rankings.ranking_at_month_end(Inputs(spark, data_dir).listed_daily_bars())


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure momentum as the next-month performance of each monthly return quintile."""
    bars = Inputs(spark, data_dir).daily_bars()
    return rankings.momentum_quintiles(monthly_returns(bars))
