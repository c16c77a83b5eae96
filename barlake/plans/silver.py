"""Rebuild clean price histories from raw snapshots."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barlake.operators.cleaning import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    clean_bars,
    deduplicate_within_partitions,
)
from barlake.operators.normalize import conform_bronze
from barlake.operators.pieces import Pieces
from barlake.operators.relational import get_sort_partition_count
from barlake.operators.series import with_returns
from barlake.operators.slices import SLICE_COL, Slices, get_slices
from barlake.operators.tickers import (
    distinct_tickers,
    restrict_to_tickers,
    find_missing_tickers,
)
from barlake.plans.concurrency import run_concurrently
from barlake.plans.outcome import NO_BRONZE, JobResult, SkipReport
from barlake.sources.lake import Lake
from barlake.sources.scratch import one_file_per_task, materialize, use_small_splits
from barlake.sources.table import Scope

STAGE = "bronze_to_silver"

_TASK_COL = "_task"


def build_silver(
    lake: Lake,
    interval: str,
    raw: DataFrame,
    tickers: DataFrame,
    report: SkipReport | None = None,
) -> JobResult:
    """Overwrite each listed ticker's silver history with the cleaned bars from its snapshots.

    If cleaning drops all of a ticker's bars, its existing rows are deleted. Unlisted tickers and
    listed tickers without snapshots are unchanged; the latter are recorded in ``report`` (created
    if omitted).
    """
    report = report or SkipReport.new(lake)
    bronze = conform_bronze(raw)
    silver = lake.silver(interval)
    listed_bars = restrict_to_tickers(bronze, tickers)
    with lake.working(), use_small_splits(lake.spark):
        bronze_tickers = materialize(
            distinct_tickers(listed_bars), "tickers-with-bronze"
        )
        missing = find_missing_tickers(tickers, bronze_tickers).withColumn(
            "cause", lit(NO_BRONZE)
        )
        history = clean_history(
            listed_bars, get_slices(bronze, interval), lake.layout.ticker_buckets
        )
        with one_file_per_task(lake.spark):
            _, skipped = run_concurrently(
                lake.spark,
                partial(
                    silver.replace, history, Scope(bronze_tickers), is_grouped=True
                ),
                partial(report.add, STAGE, missing),
            )
    return JobResult({interval: silver.read()}, *skipped)


def clean_history(bronze: DataFrame, slices: Slices, num_buckets: int = 1) -> DataFrame:
    """Build silver rows from ``bronze``, cleaning each bar once even if its series is sliced.

    Full rows are shuffled once. Each partition then holds consecutive bars for each of its
    tickers, so returns and averages need no further shuffle. The short series in a partition all
    belong to the same ticker bucket.
    """
    num_partitions = (
        math.ceil(
            get_sort_partition_count(bronze.sparkSession, bronze.count()) / num_buckets
        )
        * num_buckets
    )
    tagged = slices.tag(deduplicate_within_partitions(bronze.drop("request_id")))
    partitioned = (
        tagged.withColumn(_TASK_COL, slices.task(num_partitions))
        .drop(SLICE_COL)
        .repartitionById(num_partitions, _TASK_COL)
    )
    cleaned = clean_bars(partitioned, [*BAR_KEY, _TASK_COL]).drop(
        *ARRIVAL_COLUMNS, _TASK_COL
    )
    bars = materialize(cleaned, "clean-bars", compact=True)
    return with_returns(bars, Pieces.find(bars) or slices)
