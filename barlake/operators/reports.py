"""Summary reports generated after a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, inline, struct

LATEST_PRICE_ROWS = 5
LATEST_MONTHLY_ROWS = 6


def get_latest_bars(bars: DataFrame, count: int = LATEST_PRICE_ROWS) -> DataFrame:
    """Return the latest ``count`` bars across all tickers, breaking ties by ticker."""
    return bars.orderBy(desc("date"), "ticker").limit(count)


def latest_prices(enriched: DataFrame, count: int = LATEST_PRICE_ROWS) -> DataFrame:
    """Return the latest price rows with their 7 and 30-bar moving averages and daily return."""
    prices = enriched.select("ticker", "date", "close", "ma_7", "ma_30", "daily_return")
    return get_latest_bars(prices, count)


def latest_monthly_rows(
    monthly: DataFrame, count: int = LATEST_MONTHLY_ROWS
) -> DataFrame:
    """Return the latest monthly summary rows. ``count`` limits rows, not months."""
    return monthly.orderBy(desc("year_month"), "ticker").limit(count)


def get_latest_month(monthly: DataFrame) -> DataFrame:
    """Return one row with the maximum ``year_month``, which is null for empty input."""
    return monthly.agg(F.max("year_month").alias("year_month"))


def latest_month_top_performers(top: DataFrame) -> DataFrame:
    """Return the top performers for the latest month.

    Every month in the summary has a small, non-empty set of top performers. Collecting them per
    month and taking the top-1 avoids a second scan to find the latest month.
    """
    performers = collect_list(struct("ticker", "year_month", "monthly_return"))
    performers_by_month = top.groupBy("year_month").agg(performers.alias("leaders"))
    return (
        performers_by_month.orderBy(desc("year_month"))
        .limit(1)
        .select(inline("leaders"))
    )
