"""Batch job entry points, each run on a new lake using the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.functions.prices import OHLCV_COLUMNS
from barlake.operators import frames
from barlake.operators.cleaning import clean_bars, get_latest_snapshot
from barlake.operators.tickers import distinct_tickers, find_missing_tickers_by_layer
from barlake.plans import gold, silver
from barlake.plans.dashboard import count_ticker_contributions, write_dashboard
from barlake.plans.ingest import import_snapshots, ingest
from barlake.plans.refresh import RefreshReport, refresh
from barlake.plans.withdrawal import withdraw_snapshots
from barlake.sources import schemas
from barlake.sources.inputs import DAILY_INTERVAL, INTRADAY_INTERVAL, Inputs
from barlake.sources.lake import (
    ENRICHED_PRICES,
    GOLD_DATASETS,
    MONTHLY_SUMMARY,
    TOP_PERFORMERS,
    Lake,
)
from barlake.sources.providers import RecordedProvider
from barlake.sources.scratch import scratch_path
from barlake.sources.table import Scope

BEST_AND_WORST_DAYS_SQL = """
    WITH extremes AS (
        SELECT ticker, left(CAST(CAST(date AS DATE) AS STRING), 7) AS year_month,
               max(daily_return) AS best_return, min(daily_return) AS worst_return
        FROM enriched_prices
        WHERE ticker IN (SELECT ticker FROM top_performers)
        GROUP BY ALL
    ), field AS (
        SELECT year_month, count(*) AS tickers_ranked FROM monthly_summary GROUP BY ALL
    )
    SELECT ticker, year_month, monthly_return, best_return, worst_return, tickers_ranked
    FROM top_performers JOIN extremes USING (ticker, year_month) JOIN field USING (year_month)
"""


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded downloads and return the resulting bronze rows for all intervals."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark, inputs.layout())
    ingest(lake, inputs.requests(), RecordedProvider(inputs.responses()))
    return lake.all_bronze().select(
        "bar_interval",
        "ticker",
        "snapshot",
        "row_pos",
        "date",
        *OHLCV_COLUMNS,
        "ingested_at"
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each requested download and whether it needs a retry on restart."""
    inputs = Inputs(spark, data_dir)
    outcomes = frames.with_request_outcomes(
        frames.calls(inputs.requests()), inputs.responses()
    )
    return frames.with_retry_flag(outcomes).select(
        "request_id", "ticker", "bar_interval", "outcome", "bar_count", "needs_retry"
    )


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed tickers that are missing from the provider, bronze or silver."""
    inputs = Inputs(spark, data_dir)
    bronze = inputs.bronze(DAILY_INTERVAL)
    layers = {
        "provider": inputs.responses().filter(frames.has_bars()),
        "bronze": bronze,
        "silver": clean_bars(bronze),
    }
    return find_missing_tickers_by_layer(inputs.watchlist(), layers)


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily snapshots into bronze and return the stored rows."""
    return (
        _create_bronze_lake(Inputs(spark, data_dir), DAILY_INTERVAL)
        .bronze(DAILY_INTERVAL)
        .read()
    )


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily silver for the listed tickers and return the stored rows."""
    lake = _create_silver_lake(Inputs(spark, data_dir), DAILY_INTERVAL)
    return (
        lake.silver(DAILY_INTERVAL).read().select(schemas.names(schemas.SILVER_SCHEMA))
    )


def build_silver_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild intraday silver for the listed tickers and return the stored rows."""
    lake = _create_silver_lake(Inputs(spark, data_dir), INTRADAY_INTERVAL)
    return (
        lake.silver(INTRADAY_INTERVAL)
        .read()
        .select(schemas.names(schemas.SILVER_SCHEMA))
    )


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest snapshot day to listed tickers only and return silver for all tickers."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_before_latest_snapshot(inputs)
    bronze = inputs.bronze(DAILY_INTERVAL)
    silver.build_silver(lake, DAILY_INTERVAL, bronze, inputs.watchlist())
    return lake.silver(DAILY_INTERVAL).read()


def scan_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver for all tickers and read back only the listed ones."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake(inputs, DAILY_INTERVAL)
    bronze = inputs.bronze(DAILY_INTERVAL)
    silver.build_silver(lake, DAILY_INTERVAL, bronze, distinct_tickers(bronze))
    return lake.silver(DAILY_INTERVAL).read(Scope(inputs.watchlist()))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold datasets from daily silver and return the stored enriched prices."""
    lake = _create_gold_lake(Inputs(spark, data_dir), DAILY_INTERVAL)
    return lake.read_gold(ENRICHED_PRICES).select(
        schemas.names(schemas.ENRICHED_SCHEMA)
    )


def build_gold_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold datasets from intraday silver and return the stored enriched prices."""
    lake = _create_gold_lake(Inputs(spark, data_dir), INTRADAY_INTERVAL)
    return lake.read_gold(ENRICHED_PRICES).select(
        schemas.names(schemas.ENRICHED_SCHEMA)
    )


def write_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold datasets from daily silver and return the stored monthly summary."""
    return _create_gold_lake(Inputs(spark, data_dir), DAILY_INTERVAL).read_gold(
        MONTHLY_SUMMARY
    )


def scan_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold datasets from daily silver and return the stored top performers."""
    return _create_gold_lake(Inputs(spark, data_dir), DAILY_INTERVAL).read_gold(
        TOP_PERFORMERS
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily gold as SQL tables and return their row counts."""
    lake = _create_gold_lake(Inputs(spark, data_dir), DAILY_INTERVAL)
    return lake.warehouse.row_counts(gold.publish_gold(lake).datasets)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish intraday gold as SQL tables and return their row counts."""
    lake = _create_gold_lake(Inputs(spark, data_dir), INTRADAY_INTERVAL)
    return lake.warehouse.row_counts(gold.publish_gold(lake).datasets)


def sql_query(
    spark: SparkSession, data_dir: str, statement: str = BEST_AND_WORST_DAYS_SQL
) -> DataFrame:
    """Query the published daily tables, by default for top performers' best and worst returns."""
    lake = _create_gold_lake(Inputs(spark, data_dir), DAILY_INTERVAL)
    if not gold.publish_gold(lake).datasets:
        # Gold is not written when there are no bars, so publish empty tables to query.
        for name in GOLD_DATASETS:
            lake.warehouse.publish(name, lake.read_gold(name))
    return lake.warehouse.sql(statement)


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart datasets from daily gold and return data point counts per ticker."""
    lake = _create_gold_lake(Inputs(spark, data_dir), DAILY_INTERVAL)
    return count_ticker_contributions(
        write_dashboard(lake, DAILY_INTERVAL, scratch_path(spark, "dashboard"))
    )


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a daily lake from the recorded downloads and return its published summary."""
    inputs = Inputs(spark, data_dir)
    lake = _create_bronze_lake(inputs, DAILY_INTERVAL)
    _refresh_from_recorded_responses(inputs, lake, DAILY_INTERVAL)
    return _read_published_table(lake, MONTHLY_SUMMARY)


def refresh_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a daily lake and return the stored report of tickers skipped by each stage."""
    inputs = Inputs(spark, data_dir)
    lake = _create_bronze_lake(inputs, DAILY_INTERVAL)
    return _refresh_from_recorded_responses(inputs, lake, DAILY_INTERVAL).skips.read()


def snapshot_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw every daily snapshot with a non-positive close and return the changed bars."""
    inputs = Inputs(spark, data_dir)
    interval = DAILY_INTERVAL
    lake = _create_bronze_lake(inputs, interval)
    _refresh_from_recorded_responses(
        inputs, lake, interval, "bronze_to_silver", "silver_to_gold"
    )
    invalid_bars = lake.bronze(interval).read().filter(col("close") <= 0)
    return withdraw_snapshots(lake, interval, invalid_bars, inputs.watchlist())


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover an intraday refresh that was interrupted after its first gold write.

    The restart needs only the last two stages. Returns the published top performers.
    """
    inputs = Inputs(spark, data_dir)
    interval = INTRADAY_INTERVAL
    lake = _create_bronze_lake(inputs, interval)
    _refresh_from_recorded_responses(
        inputs, lake, interval, "bronze_to_silver", "silver_to_gold", "load_db"
    )

    _refresh_from_recorded_responses(
        inputs, lake, interval, "ingest", "bronze_to_silver"
    )
    gold.write_enriched_prices(lake, interval, inputs.watchlist())

    _refresh_from_recorded_responses(
        inputs, lake, interval, "silver_to_gold", "load_db"
    )
    top = _read_published_table(lake, TOP_PERFORMERS)
    return top.select("ticker", "year_month", "monthly_return", "trading_days")


def watchlist_change_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the watchlist in a lake of all tickers and return row counts per layer.

    Tickers removed from the watchlist keep their silver history but are dropped from gold.
    """
    inputs = Inputs(spark, data_dir)
    interval = DAILY_INTERVAL
    lake = _create_lake_before_latest_snapshot(inputs)
    watchlist = inputs.watchlist()
    gold.build_gold(lake, interval, distinct_tickers(lake.silver(interval).read()))

    silver.build_silver(lake, interval, inputs.bronze(interval), watchlist)
    gold.build_gold(lake, interval, watchlist)
    return gold.count_layer_rows_by_ticker(lake, interval, watchlist)


def _create_lake(inputs: Inputs, interval: str) -> Lake:
    return Lake.fresh(inputs.spark, inputs.layout(interval))


def _create_bronze_lake(inputs: Inputs, interval: str) -> Lake:
    lake = _create_lake(inputs, interval)
    import_snapshots(lake, interval, inputs.raw(interval))
    return lake


def _create_silver_lake(inputs: Inputs, interval: str) -> Lake:
    lake = _create_lake(inputs, interval)
    silver.build_silver(lake, interval, inputs.raw(interval), inputs.watchlist())
    return lake


def _create_gold_lake(inputs: Inputs, interval: str) -> Lake:
    lake = _create_silver_lake(inputs, interval)
    gold.build_gold(lake, interval, inputs.watchlist())
    return lake


def _create_lake_before_latest_snapshot(inputs: Inputs) -> Lake:
    """Create a lake with daily silver for all tickers, excluding the latest snapshot day."""
    lake = _create_lake(inputs, DAILY_INTERVAL)
    bronze = inputs.bronze(DAILY_INTERVAL)
    prior_snapshots = bronze.filter(col("snapshot") != get_latest_snapshot(bronze))
    silver.build_silver(lake, DAILY_INTERVAL, prior_snapshots, distinct_tickers(bronze))
    return lake


def _refresh_from_recorded_responses(
    inputs: Inputs, lake: Lake, interval: str, *stages: str
) -> RefreshReport:
    return refresh(
        lake,
        inputs.watchlist(),
        interval=interval,
        stages=stages,
        provider=RecordedProvider(inputs.responses()),
        requests=inputs.requests(),
    )


def _read_published_table(lake: Lake, name: str) -> DataFrame:
    """Read a published table, or an empty gold dataset if there were no bars to publish."""
    return lake.warehouse.table(name) if lake.has_gold(name) else lake.read_gold(name)
