"""Tests for shuffle counts when merging late-arriving bars with auto-broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrameWriter

from barlake import Layout
from barlake.incremental import views
from barlake.incremental.corrections import CORRECTIONS_WIN
from barlake.incremental.journal import BarJournal
from barlake.incremental.silver import MergedSilver
from tests.builders import bronze, copy
from tests.support import rows, settings, get_shuffled_columns

LAYOUT = Layout(2, "month")

# One shuffle of all bars, plus two of only the first bar per ticker and period.
SILVER_SHUFFLES = 3

# Shuffles with any of these columns contain view output rather than bars.
VIEW_COLUMNS = {"ma_2", "bar_return"}


@pytest.fixture
def shuffles_of_bars(spark, monkeypatch):
    """Return a function that counts the shuffles of bar data during an upsert.

    It seeds the store with two bars, then measures a batch with one update and one insert.
    """
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args)

    def count_shuffles(store, *downstream_views):
        def merge_batch(snapshot, closes):
            batch = (
                copy("AAA", f"2024-02-01 {time}", closes[time], snapshot)
                for time in closes
            )
            views.merge_and_refresh_views(bronze(spark, batch), store, downstream_views)

        merge_batch("20240302", {"10:00": 10, "10:10": 40})
        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            merge_batch("20240301", {"10:00": 5, "10:05": 20})
        non_view_shuffles = (
            set(columns) for columns in shuffles if VIEW_COLUMNS.isdisjoint(columns)
        )
        return sum({"date", "close"} <= columns for columns in non_view_shuffles)

    return count_shuffles


def test_hourly_bars_shuffle_prices_once(spark, tmp_path, shuffles_of_bars):
    journal = BarJournal(spark, str(tmp_path / "bars"), "5m", LAYOUT)
    hourly = views.HourlyBars(journal, str(tmp_path))
    assert shuffles_of_bars(journal, hourly) == 1
    assert rows(journal.read(), "close") == [(5,), (20,), (40,)]
    assert rows(hourly.table.read(), "close", "bar_count") == [(40, 3)]


def test_top_performers_shuffle_prices_once(spark, tmp_path, shuffles_of_bars):
    journal = BarJournal(spark, str(tmp_path / "bars"), "1d", LAYOUT)
    top_performers = views.TopPerformers(journal, str(tmp_path))
    assert shuffles_of_bars(journal, top_performers) == 1
    assert rows(top_performers.table.read(), "monthly_return", "trading_days") == [
        (3, 3)
    ]


def test_sessions_shuffle_prices_once(spark, tmp_path, shuffles_of_bars):
    journal = BarJournal(spark, str(tmp_path / "bars"), "5m", LAYOUT)
    sessions = views.TradingSessions(journal, str(tmp_path))
    assert shuffles_of_bars(journal, sessions) == 1
    assert rows(sessions.table.read(), "close", "bar_count") == [(40, 3)]


def test_silver_shuffles_most_prices_once(spark, tmp_path, shuffles_of_bars):
    silver = MergedSilver(spark, str(tmp_path), "5m", LAYOUT)
    assert shuffles_of_bars(silver) == SILVER_SHUFFLES
    assert rows(silver.read(), "close", "daily_return") == [(5, None), (20, 3), (40, 1)]


def test_latest_prices_view_adds_one_shuffle(spark, tmp_path, shuffles_of_bars):
    silver = MergedSilver(spark, str(tmp_path / "bars"), "5m", LAYOUT)
    latest_prices = views.LatestPrices(silver, str(tmp_path), lengths=(2,))
    assert shuffles_of_bars(silver, latest_prices) == SILVER_SHUFFLES + 1
    assert rows(latest_prices.table.read(), "close", "ma_2") == [(40, 30)]


def test_price_alerts_view_adds_one_shuffle(spark, tmp_path, shuffles_of_bars):
    silver = MergedSilver(spark, str(tmp_path / "bars"), "5m", LAYOUT)
    alerts = views.PriceAlerts(silver, str(tmp_path))
    assert shuffles_of_bars(silver, alerts) == SILVER_SHUFFLES + 1
    assert rows(alerts.table.read(), "close", "bar_return") == [(20, 3), (40, 1)]


def test_corrections_shuffle_most_prices_once(spark, tmp_path, shuffles_of_bars):
    silver = MergedSilver(spark, str(tmp_path), "5m", LAYOUT, CORRECTIONS_WIN)
    assert shuffles_of_bars(silver) == SILVER_SHUFFLES
    assert rows(silver.read(), "close", "status") == [
        (10, "corrected"),
        (20, "same"),
        (40, "same"),
    ]
