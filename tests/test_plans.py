"""Test the physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from barlake.indicators import queries as indicators
from barlake.market import queries as market
from barlake.operators import queries
from barlake.operators.cleaning import deduplicate_bars
from barlake.operators.relational import BROADCAST_ROWS_SETTING, join_lookup
from barlake.operators.slices import Slices
from barlake.operators.tickers import restrict_to_tickers, to_ticker_df
from barlake.plans.silver import clean_history
from barlake.quality import queries as quality
from barlake.sources.inputs import INTRADAY_INTERVAL, Inputs
from barlake.sources.partitioning import ByTicker
from barlake.sources.table import Scope
from tests.awkward_tables import EDGE_CASE_TICKERS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_sample_data_dir,
    settings,
)

BUCKETS = ByTicker(8)
NO_BROADCAST_AND_TINY_PARTITIONS = {
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single)", plan))


@pytest.mark.parametrize(
    "query",
    [
        queries.monthly_summary,
        queries.price_trend_series,
        queries.return_histogram,
        queries.period_summaries,
        indicators.yearly_price_range,
        indicators.max_drawdown,
        indicators.price_swings,
    ],
)
def test_query_shuffles_once_to_deduplicate_and_once_downstream(spark, query):
    plan = get_executed_plan(query(spark, get_sample_data_dir("sf0.001")))
    assert count_shuffles(plan) == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_unused_columns_are_pruned_from_scan_and_shuffle(spark):
    plan = get_executed_plan(
        queries.price_trend_series(spark, get_sample_data_dir("sf0.001"))
    )
    assert "ingested_at" not in plan
    assert "volume" not in plan[: plan.index("Partial")]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "query",
    [
        indicators.volatility_bands,
        indicators.intraday_vwap,
        quality.late_bar_arrivals,
        market.benchmark_relative_prices,
    ],
)
def test_windows_over_long_series_are_partitioned_by_slice(spark, query):
    plan = get_executed_plan(query(spark, get_sample_data_dir("sf0.001")))
    assert re.search(r"Exchange hashpartitioning\([^)]*_slice", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("query", [indicators.max_drawdown, indicators.ema_macd])
def test_sliced_queries_reuse_materialized_clean_bars(spark, query):
    result = query(spark, get_sample_data_dir("sf0.001"))
    assert result.inputFiles() and not any(
        "bronze" in file for file in result.inputFiles()
    )
    assert get_executed_plan(result).count("FileScan") <= 4


@pytest.mark.usefixtures("tiny_slices")
def test_silver_rebuild_cleans_each_series_once(spark):
    bronze = Inputs(spark, get_sample_data_dir("sf0.001")).bronze(INTRADAY_INTERVAL)
    slices = Slices.plan(bronze)
    sliced = clean_history(bronze, slices)
    assert sliced.inputFiles() and not any(
        "bronze" in file for file in sliced.inputFiles()
    )
    assert get_executed_plan(sliced).count("FileScan") <= 2
    assert_same_rows(sliced, clean_history(bronze, Slices()).toArrow())


@pytest.mark.parametrize(
    "padding, broadcast_rows, method",
    [
        (0, 500, r"PushedFilters: \[In\(ticker"),
        (300, 500, "BroadcastHashJoin"),
        (300, 0, "SortMergeJoin"),
    ],
)
def test_ticker_filter_matches_exactly_and_selects_strategy_by_list_size(
    spark, awkward_data, padding, broadcast_rows, method
):
    bars = spark.read.parquet(f"{awkward_data}/bronze_daily.parquet").select("ticker")
    tickers_df = to_ticker_df(
        spark, [*EDGE_CASE_TICKERS, None, "7", *["UNKNOWN"] * padding]
    )
    broadcast_conf = {
        BROADCAST_ROWS_SETTING: broadcast_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf):
        filtered_df = restrict_to_tickers(bars, tickers_df)
        assert re.search(method, get_executed_plan(filtered_df))
        assert {ticker for (ticker,) in filtered_df.collect()} == set(EDGE_CASE_TICKERS)


def select_ticker_subset(bars):
    return bars.select("ticker").where("ticker < '5'").distinct()


@pytest.mark.parametrize(
    "job",
    [
        lambda bars: deduplicate_bars(
            restrict_to_tickers(bars, select_ticker_subset(bars))
        ),
        lambda bars: deduplicate_bars(
            Scope.of(select_ticker_subset(bars), "ticker").inside(bars, BUCKETS)
        ),
        lambda bars: join_lookup(bars, bars.groupBy("ticker").count(), ["ticker"]),
    ],
    ids=["ticker list", "scope of a table", "facts per ticker"],
)
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, job):
    row_id = col("id")
    ticker = when(row_id % 2 == 0, 0).otherwise(row_id % 997).cast("string")
    with settings(spark, NO_BROADCAST_AND_TINY_PARTITIONS):
        bars = spark.range(0, 60_000, 1, 8).select(
            ticker, xxhash64(row_id), row_id, row_id
        )
        assert "skew=true" in get_executed_plan(
            job(bars.toDF("ticker", "date", "snapshot", "row_pos"))
        )
