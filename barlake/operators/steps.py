"""Run individual refresh steps against the input tables in ``data_dir``.

Use these to inspect a single step's output when debugging an unexpected result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from barlake.functions import time
from barlake.operators import charts, cleaning, frames, normalize, reports, tickers
from barlake.operators.queries import monthly_summary
from barlake.operators.series import with_moving_averages, with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.sources.inputs import DAILY_INTERVAL, INTRADAY_INTERVAL, Inputs
from barlake.sources.providers import RecordedProvider
from barlake.sources.scratch import materialize


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty download with its ingestion time and snapshot date."""
    tagged_df = _read_tagged_responses(Inputs(spark, data_dir))
    return tagged_df.select(
        "request_id", "ticker", "bar_interval", "ingested_at", "snapshot"
    )


def flatten_provider_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each download to one row per bar, before same-day reruns overwrite earlier runs."""
    return frames.flatten(_read_tagged_responses(Inputs(spark, data_dir)))


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily snapshots with the declared bronze schema."""
    return Inputs(spark, data_dir).bronze(DAILY_INTERVAL)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw provider field name with its normalized column name and usage count."""
    responses = Inputs(spark, data_dir).responses()
    headers = responses.select("request_id", "ticker", "header.field").distinct()
    field_counts = (
        headers.select(explode("field").alias("field")).groupBy("field").count()
    )
    normalized_name = frames.to_column_name(col("field"))
    return field_counts.select(
        "field", normalized_name.alias("name"), col("count").alias("uses")
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the intraday snapshots' timezone-aware timestamps to naive UTC in ``date``."""
    raw_df = Inputs(spark, data_dir).raw(INTRADAY_INTERVAL)
    return normalize.normalize_time(normalize.normalize_names(raw_df))


def restrict_to_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily snapshots to tickers on the watchlist."""
    inputs = Inputs(spark, data_dir)
    return tickers.restrict_to_tickers(
        inputs.bronze(DAILY_INTERVAL), inputs.watchlist()
    )


def dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily bars, keeping the earliest record even if it is invalid."""
    return cleaning.deduplicate_bars(scan_bronze(spark, data_dir))


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deduplicated bars that are missing any OHLCV value."""
    return cleaning.drop_incomplete(dedup_snapshots(spark, data_dir))


def filter_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep complete, deduplicated bars with a positive close and non-negative volume."""
    return cleaning.drop_implausible(drop_incomplete_bars(spark, data_dir))


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean intraday closes with a chronological row number per ticker in ``position``."""
    bars, slices = Inputs(spark, data_dir).intraday_series()
    return slices.numbered(bars.select("ticker", "date", "close"), "position")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add close-to-close returns to the listed tickers' daily closes."""
    return with_returns(_read_daily_closes(Inputs(spark, data_dir)), DAILY_SLICES)


def return_percent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percent returns for each listed ticker, excluding its first bar."""
    return charts.percent_returns(daily_return(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 7, 30 and 90-bar moving averages to the listed tickers' daily closes."""
    return with_moving_averages(
        _read_daily_closes(Inputs(spark, data_dir)), DAILY_SLICES
    )


def union_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched daily prices for all listed tickers without writing a layer."""
    bars = Inputs(spark, data_dir).listed_daily_bars().drop(*cleaning.ARRIVAL_COLUMNS)
    return with_moving_averages(with_returns(bars, DAILY_SLICES), DAILY_SLICES)


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listed tickers that have a clean daily bar, in binary sort order."""
    return tickers.distinct_tickers(
        _read_daily_closes(Inputs(spark, data_dir))
    ).orderBy("ticker")


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC month of each clean intraday bar."""
    bars = Inputs(spark, data_dir).intraday_bars()
    return bars.select(
        "ticker", "date", time.year_month(col("date")).alias("year_month")
    )


def monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's first open, last close, maximum high and minimum low."""
    return _select_monthly_measures(spark, data_dir, "open", "close", "high", "low")


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's mean and total volume."""
    return _select_monthly_measures(spark, data_dir, "avg_volume", "total_volume")


def monthly_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each month's daily returns."""
    return _select_monthly_measures(spark, data_dir, "avg_daily_return", "volatility")


def monthly_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in each month."""
    return _select_monthly_measures(spark, data_dir, "trading_days")


def monthly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from each month's first open to its last close."""
    return _select_monthly_measures(spark, data_dir, "monthly_return")


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month in the monthly summary."""
    return reports.get_latest_month(_select_monthly_measures(spark, data_dir))


def last_n_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows for the latest twelve months."""
    monthly = materialize(monthly_summary(spark, data_dir), "monthly-summary")
    return charts.last_n_months(monthly, charts.RETURN_MONTHS)


def _read_tagged_responses(inputs: Inputs) -> DataFrame:
    responses = RecordedProvider(inputs.responses()).answer(
        frames.calls(inputs.requests())
    )
    return frames.tag_lineage(responses.filter(frames.has_bars()))


def _read_daily_closes(inputs: Inputs) -> DataFrame:
    return inputs.listed_daily_bars().select("ticker", "date", "close")


def _select_monthly_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return monthly_summary(spark, data_dir).select("ticker", "year_month", *measures)
