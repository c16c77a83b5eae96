"""Test that a refresh keeps shuffle and storage costs low and matches standard window results."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from barlake import STAGES, Layout, refresh
from barlake.operators.cleaning import ARRIVAL_COLUMNS
from barlake.operators.pieces import Pieces
from barlake.operators.relational import BROADCAST_ROWS_SETTING
from barlake.operators.series import with_moving_averages, with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.operators.tickers import restrict_to_tickers, to_ticker_df
from barlake.plans.gold import write_enriched_prices
from barlake.plans.ingest import import_snapshots
from barlake.sources.lake import ENRICHED_PRICES
from tests.builders import DAY, make_df, make_bar_series
from tests.support import rows, settings, get_shuffled_columns, get_column_size_bytes

FIVE_MINUTES = DAY / 288


def make_skewed_bars(spark):
    rng = Random(1)
    lengths = {"LONG": 3000, "MIDDLE": 95, "SHORT": 8, "SINGLE": 1}
    closes = {
        name: [rng.uniform(1, 9) for _ in range(count)]
        for name, count in lengths.items()
    }
    return make_bar_series(spark, closes, FIVE_MINUTES)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("layout", [Layout(1, "year"), Layout(6, "month")])
def test_refresh_shuffles_full_rows_once_and_stores_them_compactly(
    spark, lake, monkeypatch, layout
):
    lake = replace(lake, layout=layout)
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args)

    bars = make_skewed_bars(spark).withColumn("adj.close", lit(0.5)).coalesce(1)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr("barlake.sources.table._ROWS_WORTH_A_FILE", 1000)
    import_snapshots(lake, "5m", bars)
    refresh(
        lake, ["LONG", "MIDDLE", "SHORT", "SINGLE"], interval="5m", stages=STAGES[1:]
    )

    assert sum("ingested_at" in columns for columns in shuffles) == 1
    assert (
        get_column_size_bytes(f"{lake.warehouse_path}/{ENRICHED_PRICES}", "date")
        < bars.count()
    )
    expected = with_moving_averages(
        with_returns(bars.drop(*ARRIVAL_COLUMNS), DAILY_SLICES), DAILY_SLICES
    )
    published = lake.warehouse.table(ENRICHED_PRICES)
    assert published.dtypes == expected.dtypes and rows(published) == rows(expected)


def test_pieces_lookback_spans_small_files_splits_and_batches(spark, tmp_path):
    bars = make_skewed_bars(spark).coalesce(1)
    for start, end in [(3050, 4000), (0, 1), (1, 20), (20, 45), (45, 3050)]:
        chunk_df = bars.filter(col("row_pos").between(start, end - 1))
        chunk_df.write.option("parquet.block.size", 4096).mode("append").parquet(
            str(tmp_path)
        )
    stored_df = spark.read.parquet(str(tmp_path))
    window_sizes = (1, 7, 30, 90)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with settings(spark, small_split_conf):
        pieces = Pieces.find(stored_df)
        assert pieces.shared.filter("_offset > 0").count() > 1
        assert rows(with_returns(stored_df, pieces)) == rows(
            with_returns(stored_df, DAILY_SLICES)
        )
        averages = with_moving_averages(stored_df, pieces, window_sizes)
        assert rows(averages) == rows(
            with_moving_averages(stored_df, DAILY_SLICES, window_sizes)
        )


def test_gold_is_correct_when_ticker_files_have_overlapping_time_ranges(spark, lake):
    bars = make_skewed_bars(spark)
    silver = lake.silver("5m")
    for remainder in (0, 1):
        silver.append(bars.filter(col("row_pos") % 2 == remainder))
    assert Pieces.find(silver.read()) is None
    enriched = write_enriched_prices(lake, "5m", to_ticker_df(spark, ["LONG"]))
    assert rows(enriched) == rows(
        with_moving_averages(bars.filter("ticker = 'LONG'"), DAILY_SLICES)
    )


def test_ticker_list_above_broadcast_limit_does_not_shuffle_bars(spark, lake):
    bars = make_df(
        spark, "ticker string, close double", [("A", 1.0), ("OFF", 2.0), (None, 3.0)]
    )
    tickers_df = to_ticker_df(spark, ["A", "A", *map(str, range(300))])
    lake.silver("1d").append(make_bar_series(spark, {"A": range(1, 8), "OFF": [1]}))
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        filtered_df = restrict_to_tickers(bars, tickers_df)
        assert not any(
            "close" in columns for columns in get_shuffled_columns(filtered_df)
        )
        assert rows(filtered_df) == [("A", 1)]
        enriched = write_enriched_prices(lake, "1d", tickers_df)
    assert rows(enriched, "ticker", "ma_7") == [("A", None)] * 6 + [("A", 4)]
