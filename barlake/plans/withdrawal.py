"""Remove invalid snapshots so that deduplication can select later versions of their bars."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lit, when

from barlake.operators.cleaning import deduplicate_bars
from barlake.operators.slices import Slices, get_slices
from barlake.operators.tickers import restrict_to_tickers
from barlake.plans.concurrency import run_concurrently
from barlake.plans.gold import build_gold, clear_gold
from barlake.plans.ingest import SNAPSHOT_KEY
from barlake.plans.outcome import SkipReport
from barlake.plans.silver import clean_history
from barlake.sources.lake import Lake
from barlake.sources.scratch import (
    create_empty_df,
    materialize,
    use_small_splits,
    write_and_read,
)
from barlake.sources.table import Scope

_BAR_KEY = ["ticker", "date"]
_CHANGES_SCHEMA = (
    "ticker string, date timestamp_ntz, change string, "
    "old_close double, new_close double, new_return double"
)


def withdraw_snapshots(
    lake: Lake, interval: str, snapshots: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Delete ``(ticker, snapshot)`` pairs from bronze, rebuild downstream and return the changes.

    Silver is rebuilt only for listed tickers with a withdrawn snapshot. A bar's ``change`` is
    ``deleted``, ``inserted``, ``replaced`` if it now comes from another snapshot, or otherwise
    ``return_repaired`` if the previous close changed. The change log is stored with the reports.

    Bronze is updated last, so an interrupted withdrawal can be completed by rerunning it, and
    rerunning a completed one is a no-op.
    """
    bronze = lake.bronze(interval)
    silver = lake.silver(interval)
    with lake.working(), use_small_splits(lake.spark):
        existing_keys = (
            bronze.read(Scope.of(snapshots, *SNAPSHOT_KEY))
            .select(SNAPSHOT_KEY)
            .distinct()
        )
        withdrawn = Scope(materialize(existing_keys, "withdrawn"))
        if withdrawn.keys.isEmpty():
            return create_empty_df(lake.spark, _CHANGES_SCHEMA)
        affected = Scope.of(restrict_to_tickers(withdrawn.keys, tickers), "ticker")
        bronze_bars = bronze.read(affected)
        slices = get_slices(bronze_bars, interval)
        history = clean_history(
            withdrawn.outside(bronze_bars, bronze.partitioning), slices
        )
        silver.declare(history.schema)
        withdrawn_bars = withdrawn.inside(
            deduplicate_bars(bronze_bars), bronze.partitioning
        ).select(_BAR_KEY)

        before = materialize(
            silver.read(affected).select(*_BAR_KEY, "close"), "old-closes"
        )
        silver.replace(history, affected)
        report = SkipReport.new(lake)
        changes = _changes(before, silver.read(affected), withdrawn_bars, slices)
        changes, gold_result = run_concurrently(
            lake.spark,
            partial(write_and_read, changes, f"{report.path}-changes"),
            partial(build_gold, lake, interval, tickers, report),
        )
        if not gold_result.datasets:
            clear_gold(lake)
        bronze.replace(create_empty_df(lake.spark, bronze_bars.schema), withdrawn)
    return changes


def _changes(
    before: DataFrame, after: DataFrame, withdrawn_bars: DataFrame, slices: Slices
) -> DataFrame:
    def select_closes(bars: DataFrame, prefix: str) -> DataFrame:
        return slices.look_back(
            bars.select(*_BAR_KEY, "close"),
            1,
            lambda df, window: df.withColumn(
                f"{prefix}_previous", lag("close").over(window)
            ),
        ).withColumnRenamed("close", f"{prefix}_close")

    change_type = (
        when(col("new_close").isNull(), "deleted")
        .when(col("old_close").isNull(), "inserted")
        .when(col("ousted"), "replaced")
        .when(~col("old_previous").eqNullSafe(col("new_previous")), "return_repaired")
    )
    new_return = (col("new_close") / col("new_previous") - 1).alias("new_return")
    return (
        select_closes(before, "old")
        .join(select_closes(after, "new"), _BAR_KEY, "full")
        .join(withdrawn_bars.withColumn("ousted", lit(True)), _BAR_KEY, "left")
        .select(
            *_BAR_KEY, change_type.alias("change"), "old_close", "new_close", new_return
        )
        .dropna(subset=["change"])
    )
