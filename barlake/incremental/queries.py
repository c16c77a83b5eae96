"""Daily merge queries over ``data_dir``: load the historical snapshots, then merge the latest."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barlake.functions.prices import OHLCV_COLUMNS
from barlake.functions.time import year_month
from barlake.incremental.corrections import CORRECTIONS_WIN
from barlake.incremental.silver import MergedSilver, merge_action
from barlake.incremental.views import MonthlyGold, View, merge_and_refresh_views
from barlake.operators.cleaning import get_latest_snapshot
from barlake.operators.tickers import restrict_to_tickers
from barlake.sources import schemas
from barlake.sources.inputs import DAILY_INTERVAL, INTRADAY_INTERVAL, Inputs
from barlake.sources.scratch import scratch_path


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily silver for the watchlist, with each row's action from the latest merge."""
    inputs = Inputs(spark, data_dir)
    silver = _create_silver_table(inputs, DAILY_INTERVAL)
    latest_snapshot = _merge_newest_last(
        inputs.bronze(DAILY_INTERVAL), silver, inputs.watchlist()
    )
    return silver.read().select(
        *schemas.names(schemas.SILVER_SCHEMA),
        merge_action(latest_snapshot).alias("merge_action")
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday monthly summary, with counts of bars inserted by the latest snapshot."""
    inputs = Inputs(spark, data_dir)
    silver = _create_silver_table(inputs, INTRADAY_INTERVAL)
    gold = MonthlyGold(silver, scratch_path(spark, "gold"))
    bronze_df = inputs.bronze(INTRADAY_INTERVAL)
    latest_snapshot = _merge_newest_last(bronze_df, silver, inputs.watchlist(), [gold])
    insert_counts_df = (
        silver.read()
        .filter(col("snapshot") == latest_snapshot)
        .groupBy("ticker", year_month(col("date")).alias("year_month"))
        .agg(count("*").alias("new_bars"))
    )
    return (
        gold.summary.read()
        .join(insert_counts_df, ["ticker", "year_month"], "left")
        .fillna(0, "new_bars")
    )


def silver_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday silver with the latest valid version of each bar."""
    inputs = Inputs(spark, data_dir)
    silver = replace(
        _create_silver_table(inputs, INTRADAY_INTERVAL), policy=CORRECTIONS_WIN
    )
    _merge_newest_last(inputs.bronze(INTRADAY_INTERVAL), silver)
    return silver.read().select(
        "ticker", "date", *OHLCV_COLUMNS, "snapshot", "daily_return", "status"
    )


def _create_silver_table(inputs: Inputs, interval: str) -> MergedSilver:
    path = scratch_path(inputs.spark, "silver")
    return MergedSilver(inputs.spark, path, interval, inputs.layout(interval))


def _merge_newest_last(
    bronze_df: DataFrame,
    silver: MergedSilver,
    tickers: DataFrame | None = None,
    views: Sequence[View] = (),
) -> str | None:
    """Merge the historical snapshots, then merge the latest snapshot and return its tag."""
    latest_snapshot = get_latest_snapshot(bronze_df)
    source_df = (
        bronze_df if tickers is None else restrict_to_tickers(bronze_df, tickers)
    )
    merge_and_refresh_views(
        source_df.filter(col("snapshot") < latest_snapshot), silver, views
    )
    merge_and_refresh_views(
        source_df.filter(col("snapshot") == latest_snapshot), silver, views
    )
    return latest_snapshot
