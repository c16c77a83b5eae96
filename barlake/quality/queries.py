"""Data quality reports on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake.operators.normalize import conform_bronze
from barlake.quality import bronze, coverage, prices, rejects, revisions
from barlake.sources.inputs import DAILY_INTERVAL, INTRADAY_INTERVAL, Inputs
from barlake.sources.scratch import materialize, scratch_path


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write intraday bronze without redundant duplicates and report the savings per snapshot."""
    raw = Inputs(spark, data_dir).raw(INTRADAY_INTERVAL)
    return bronze.compact(raw, scratch_path(spark, "compacted-bronze"))


def approx_bronze_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much intraday bronze growth comes from new bars versus snapshot overlap."""
    return bronze.growth(Inputs(spark, data_dir).bronze(INTRADAY_INTERVAL))


def late_bar_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday bars that first arrived after newer bars were already stored."""
    return bronze.find_late_arrivals(Inputs(spark, data_dir).bronze(INTRADAY_INTERVAL))


def quarantine_rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine intraday rows that fail cleaning and return them with their rejection reasons."""
    raw = Inputs(spark, data_dir).raw(INTRADAY_INTERVAL)
    _, rejected = rejects.quarantine(raw, scratch_path(spark, "quarantine"))
    return conform_bronze(rejected).select(
        "ticker", "snapshot", "row_pos", "date", "reason", "hides_valid_copy"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver, per bronze table and ticker."""
    inputs = Inputs(spark, data_dir)

    def reconcile_source(source: str, interval: str) -> DataFrame:
        row_counts = rejects.reconcile(inputs.bronze(interval), inputs.watchlist())
        return row_counts.select(lit(source).alias("source"), "*")

    return reconcile_source("daily", DAILY_INTERVAL).union(
        reconcile_source("intraday", INTRADAY_INTERVAL)
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the provider's full version history of each daily bar."""
    history = revisions.revision_history(Inputs(spark, data_dir).bronze(DAILY_INTERVAL))
    return materialize(history, "revision-history")


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the provider revised or rescaled a ticker's daily history."""
    restatements = revisions.detect_restatements(
        Inputs(spark, data_dir).bronze(DAILY_INTERVAL)
    )
    return restatements.drop("settled_ratio")


def rebased_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for splits and dividends between snapshots to remove spurious returns."""
    return revisions.rebase_history(Inputs(spark, data_dir).bronze(DAILY_INTERVAL))


def ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage and freshness of each listed ticker's clean daily history."""
    inputs = Inputs(spark, data_dir)
    return coverage.compute_freshness(inputs.bronze(DAILY_INTERVAL), inputs.watchlist())


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in daily histories, distinguishing rejected days from days never received."""
    return coverage.find_trading_gaps(Inputs(spark, data_dir).bronze(DAILY_INTERVAL))


def ohlc_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday bars with inconsistent OHLC prices that pass cleaning and distort summaries."""
    return prices.find_ohlc_violations(Inputs(spark, data_dir).intraday_bars())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged intraday closes, which suggest a trading halt or a stale feed."""
    return prices.find_stale_runs(*Inputs(spark, data_dir).intraday_series())


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each ticker's intraday returns, such as those from bad ticks or splits."""
    return prices.find_return_outliers(*Inputs(spark, data_dir).intraday_series())


def daily_intraday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile intraday bars, aggregated by day, with the provider's daily bars."""
    inputs = Inputs(spark, data_dir)
    return prices.compare_with_daily(inputs.intraday_bars(), inputs.daily_bars())
