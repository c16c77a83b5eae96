"""Tests for client downloads on executors and importing snapshot files written by other tools."""

import math
import os
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from barlake import ClientProvider
from barlake.operators.tickers import to_ticker_df
from barlake.plans.ingest import import_snapshots, ingest, build_requests
from barlake.sources import snapshots
from barlake.sources.snapshots import read_dated_snapshots, read_snapshot_files
from tests.builders import at
from tests.support import rows


def make_fake_provider(close: float, call_log: Path | None = None) -> ClientProvider:
    """Create a fake market data provider with MultiIndex columns and timezone-aware timestamps."""

    def download(ticker, period, interval):
        if call_log:
            with call_log.open("a") as log:
                log.write(f"{ticker} {period} {interval}\n")
        if ticker == "CRASH" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        if ticker == "DOWN":
            raise TimeoutError("no answer")
        if ticker == "GONE":
            return pd.DataFrame()
        fields = ["Close", "High", "Low", "Open", "Volume", "Adj Close", "Snapshot"]
        index = pd.DatetimeIndex(
            ["2024-01-31 23:30", None], tz="US/Eastern", name="Datetime"
        )
        data = [[close, 3, 1, 2, 70, 0.5, 1], [close, 3, 1, 2, math.nan, 0.5, 1]]
        return pd.DataFrame(data, index, pd.MultiIndex.from_product([fields, [ticker]]))

    return ClientProvider(download, concurrency=2)


def run(lake, tickers, run_time, provider):
    tickers_df = to_ticker_df(lake.spark, tickers)
    return ingest(
        lake,
        build_requests(tickers_df, "5d", "5m", datetime.fromisoformat(run_time)),
        provider,
    )


def test_each_ticker_is_fetched_once_and_failures_are_reported(lake, tmp_path):
    call_log = tmp_path / "calls"
    tickers = ["007", "007", None, "DOWN", "GONE"]
    result = run(
        lake, tickers, "2024-02-01T20:00:00.5-05:00", make_fake_provider(2.5, call_log)
    )
    stored_df = result.datasets["5m"]
    assert rows(
        stored_df, "ticker", "row_pos", "date", "close", "volume", "adj_close"
    ) == [
        ("007", 0, at("2024-02-01 04:30"), 2.5, 70, 0.5),
        ("007", 1, None, 2.5, None, 0.5),
    ]
    assert set(rows(stored_df, "snapshot", "ingested_at", "provider_snapshot")) == {
        ("20240202", "2024-02-02T01:00:00.500000", 1)
    }
    assert rows(result.skipped, "ticker", "cause", "error_text") == [
        ("DOWN", "failed", "TimeoutError: no answer"),
        ("GONE", "empty", None),
    ]
    assert sorted(call_log.read_text().splitlines()) == [
        "007 5d 5m",
        "DOWN 5d 5m",
        "GONE 5d 5m",
    ]


def test_worker_crash_does_not_drop_or_duplicate_rows(lake):
    tickers = ["CRASH", *(f"T{i}" for i in range(9))]
    stored_df = run(
        lake, tickers, "2024-02-01T10:00", make_fake_provider(1.0)
    ).datasets["5m"]
    assert rows(stored_df.groupBy("ticker").count()) == [
        (ticker, 2) for ticker in tickers
    ]


def test_ingest_keeps_latest_run_per_ticker_and_day(lake):
    run(lake, ["AAA", "BBB"], "2024-02-01T10:00", make_fake_provider(1.0))
    run(lake, ["AAA"], "2024-02-01T12:00", make_fake_provider(2.0))
    run(lake, ["AAA"], "2024-02-01T11:00", make_fake_provider(3.0))
    run(lake, ["AAA"], "2024-02-02T10:00", make_fake_provider(4.0))
    assert rows(
        lake.bronze("5m").read().where("row_pos = 0"), "ticker", "snapshot", "close"
    ) == [
        ("AAA", "20240201", 2.0),
        ("AAA", "20240202", 4.0),
        ("BBB", "20240201", 1.0),
    ]


def test_snapshot_files_written_by_pandas_are_imported(lake, tmp_path):
    folder = tmp_path / "old bronze" / "^IDX [1]"
    folder.mkdir(parents=True)
    bar = {
        "Open": 1.0,
        "High": 2.0,
        "Low": 1,
        "Close": 2.0,
        "ticker": "^IDX",
        "ingested_at": "",
    }
    tz_naive = pd.to_datetime(["2024-03-10 02:30", "2024-03-11 00:00"])
    tz_aware = pd.to_datetime(["2024-03-12 09:30-04:00"] * 2)
    pd.DataFrame({"Date": tz_naive, **bar, "Volume": [5, 2**60 + 1]}).to_parquet(
        folder / "^IDX_20240311.parquet"
    )
    pd.DataFrame(
        {"Datetime": tz_aware, "VOLUME": [6.9, None], **bar, "Stock Splits": 2.0}
    ).to_parquet(folder / "^IDX_20240312.parquet")
    for _ in range(2):
        import_snapshots(
            lake, "1d", read_dated_snapshots(lake.spark, str(folder.parent))
        )
    stored_df = lake.bronze("1d").read()
    assert rows(stored_df, "snapshot", "row_pos", "date", "volume", "stock_splits") == [
        ("20240311", 0, at("2024-03-10 02:30"), 5, None),
        ("20240311", 1, at("2024-03-11"), 2**60 + 1, None),
        ("20240312", 0, at("2024-03-12 13:30"), 6, 2.0),
        ("20240312", 1, at("2024-03-12 13:30"), None, 2.0),
    ]


def test_many_files_are_read_in_bounded_groups(spark, tmp_path, monkeypatch):
    for i in range(12):
        (folder := tmp_path / f"T{i % 3}").mkdir(exist_ok=True)
        bars = pa.table({"Date": [at("2024-01-01")], "Volume": [i]})
        pq.write_table(bars, folder / f"{i}.parquet")
    # Simulate a temporary file left by an incomplete write.
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "_temporary" / "half.parquet").write_bytes(b"")
    scanned_groups = []
    original_scan = snapshots._scan
    monkeypatch.setattr(
        snapshots,
        "_scan",
        lambda *args: scanned_groups.append(args[-1]) or original_scan(*args),
    )
    combined_df = read_snapshot_files(spark, str(tmp_path), group_files=3)
    assert rows(combined_df, "volume") == list(zip(range(12)))
    assert len(scanned_groups) > 1 and sum(map(len, scanned_groups)) == 12


def test_reader_keeps_first_duplicate_column_and_supports_all_time_types(
    spark, tmp_path
):
    def write_snapshot(name, timestamps, *column_names):
        columns = [timestamps, *([float(i)] for i in range(len(column_names)))]
        pq.write_table(
            pa.table(columns, names=["Date", *column_names]),
            tmp_path / f"{name}.parquet",
        )

    write_snapshot("spelling", ["2024-01-01T01:00+01:00"], "Adj Close", "adj_close")
    write_snapshot("case", [at("2024-01-02").date()], "ADJ CLOSE", "adj close")
    write_snapshot(
        "repeat",
        pa.array([at("2024-01-03")], pa.timestamp("ns")),
        "adj_close",
        "adj_close",
    )
    timestamp_col = expr("TIMESTAMP '2024-01-04 00:00:00Z'").alias("Datetime")
    spark.range(1).select(timestamp_col).write.parquet(str(tmp_path / "from spark"))
    assert rows(read_snapshot_files(spark, str(tmp_path)), "date", "adj_close") == [
        (at("2024-01-01"), 0),
        (at("2024-01-02"), 0),
        (at("2024-01-03"), 0),
        (at("2024-01-04"), None),
    ]
    with pytest.raises(PySparkException, match="No snapshot day"):
        read_dated_snapshots(spark, str(tmp_path)).collect()
