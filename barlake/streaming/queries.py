"""Streaming jobs backfilled from ``data_dir``. Each returns the table it maintains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barlake.incremental import views
from barlake.incremental.journal import BarJournal
from barlake.incremental.silver import MergedSilver
from barlake.sources import schemas
from barlake.sources.inputs import DAILY_INTERVAL, INTRADAY_INTERVAL, Inputs
from barlake.sources.lake import Lake
from barlake.sources.scratch import scratch_path
from barlake.streaming.follow import follow_bronze, follow_responses
from barlake.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream provider responses into bronze and return a summary of each resulting snapshot."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark, inputs.layout())
    build_writer = partial(follow_responses, requests=inputs.requests(), lake=lake)
    replay(
        inputs.responses(),
        scratch_path(spark, "stream"),
        build_writer,
        ["request_id", "ticker"],
    )
    return (
        lake.all_bronze()
        .groupBy("bar_interval", "ticker", "snapshot", "request_id")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping and late-arriving raw rows into intraday silver for watchlist tickers."""
    inputs = Inputs(spark, data_dir)
    silver = _create_store(inputs, MergedSilver, INTRADAY_INTERVAL)
    _replay_bronze(inputs, silver, [], inputs.watchlist())
    return silver.read().select(schemas.names(schemas.SILVER_SCHEMA))


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars by event time, updating any hour that receives late rows."""
    return _replay_into_view(Inputs(spark, data_dir), BarJournal, views.HourlyBars)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ticker's latest close, return and moving averages."""
    return _replay_into_view(Inputs(spark, data_dir), MergedSilver, views.LatestPrices)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each intraday bar that moves 2% or more from the previous bar."""
    return _replay_into_view(Inputs(spark, data_dir), MergedSilver, views.PriceAlerts)


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's activity to show trading hours, halts and feed outages."""
    return _replay_into_view(Inputs(spark, data_dir), BarJournal, views.TradingSessions)


def stream_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top three watchlist tickers per month as daily snapshots arrive."""
    inputs = Inputs(spark, data_dir)
    top_df = _replay_into_view(
        inputs, BarJournal, views.TopPerformers, DAILY_INTERVAL, inputs.watchlist()
    )
    return top_df.select(
        "year_month", "place", "ticker", "monthly_return", "trading_days"
    )


def _create_store(
    inputs: Inputs, store_type: type[views.BarStore], interval: str
) -> views.BarStore:
    path = scratch_path(inputs.spark, "bars")
    return store_type(inputs.spark, path, interval, inputs.layout(interval))


def _replay_into_view(
    inputs: Inputs,
    store_type: type[views.BarStore],
    view_type: type[views.View],
    interval: str = INTRADAY_INTERVAL,
    tickers: DataFrame | None = None,
) -> DataFrame:
    view = view_type(
        _create_store(inputs, store_type, interval), scratch_path(inputs.spark, "views")
    )
    _replay_bronze(inputs, view.store, [view], tickers)
    return view.table.read()


def _replay_bronze(
    inputs: Inputs,
    store: views.BarStore,
    derived_views: list[views.View],
    tickers: DataFrame | None,
) -> None:
    build_writer = partial(
        follow_bronze, store=store, views=derived_views, tickers=tickers
    )
    stream_dir = scratch_path(inputs.spark, "stream")
    replay(
        inputs.bronze(store.interval), stream_dir, build_writer, ["ticker", "snapshot"]
    )
