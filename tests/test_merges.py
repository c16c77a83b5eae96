"""Tests that incremental merges and streams match a full rebuild regardless of arrival order."""

from dataclasses import dataclass, field
from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from barlake import Layout
from barlake.definitions import load_sql_definitions
from barlake.incremental import views
from barlake.incremental.arrivals import EARLIEST_WINS
from barlake.incremental.corrections import CORRECTIONS_WIN, corrected_bars
from barlake.incremental.journal import BarJournal
from barlake.incremental.silver import MergedSilver
from barlake.incremental.views import merge_and_refresh_views
from barlake.operators.cleaning import clean_bars
from barlake.operators.series import with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.sources import schemas
from barlake.streaming.follow import follow_bronze
from tests.awkward_tables import write_tables
from tests.builders import DAY, START, at, bronze, copy
from tests.support import assert_same_rows, rows, run_sql, list_data_files

EARLIER_SNAPSHOT = "20240101"


@pytest.fixture
def silver(spark, tmp_path):
    return MergedSilver(spark, str(tmp_path / "silver"), "5m", Layout(8, "day"))


@pytest.mark.parametrize(
    "policy, rebuild", [(EARLIEST_WINS, clean_bars), (CORRECTIONS_WIN, corrected_bars)]
)
def test_each_incremental_merge_matches_full_rebuild(spark, tmp_path, policy, rebuild):
    rng = Random(3)
    records = [
        copy(
            f"T{rng.randrange(40)}",
            START + rng.randrange(16) * DAY / 2 * 9,
            rng.choice([None, *range(1, 3)]),
            f"202406{rng.randrange(10, 30)}",
            row_pos=i,
        )
        for i in range(600)
    ]
    silver = MergedSilver(spark, str(tmp_path), "5m", Layout(3, "month"), policy)
    for start, end in [
        (0, 300),
        (300, 400),
        (300, 400),
        (400, 450),
        (450, 450),
        (450, 600),
    ]:
        silver.merge(bronze(spark, records[start:end]))
        rebuilt_df = with_returns(rebuild(bronze(spark, records[:end])), DAILY_SLICES)
        assert_same_rows(silver.read().select(rebuilt_df.columns), rebuilt_df)


def test_live_feed_views_match_sql_definitions_after_each_batch(spark, tmp_path):
    """Each batch adds two new days and revises the preceding day, leaving older days unchanged."""
    rng, path = Random(5), str(tmp_path / "views")
    silver = MergedSilver(spark, str(tmp_path / "silver"), "5m", Layout(1, "month"))
    downstream_views = {
        "stream_trading_sessions": views.TradingSessions(silver, path),
        "stream_latest_prices": views.LatestPrices(silver, path),
        "stream_price_alerts": views.PriceAlerts(silver, path),
    }
    # Per ticker: (fraction of half-hour bars delivered per batch, invalid fraction, replica ID).
    ticker_profiles = list(product([1, 0.9, 0.3, 0.01], [0, 0.004, 0.5], range(3)))
    ingested_records = []
    for day in range(27, 39, 2):
        batch = [
            copy(
                str(profile),
                START + half_hour * DAY / 48,
                None if rng.random() < profile[1] else rng.uniform(100, 103),
                row_pos=rng.getrandbits(60),
            )
            for profile in ticker_profiles
            for half_hour in range(48 * day, 48 * (day + 3))
            if rng.random() < profile[0]
        ]
        merge_and_refresh_views(
            bronze(spark, batch), silver, list(downstream_views.values())
        )
        ingested_records += ({**row, "datetime": row["date"]} for row in batch)
        data_dir = write_tables(tmp_path, {"bronze_intraday": ingested_records})
        for name, view in downstream_views.items():
            assert_same_rows(
                view.table.read(), run_sql(load_sql_definitions()[name], data_dir)
            )


def test_merging_new_bars_does_not_read_or_rewrite_older_partitions(
    spark, silver, tmp_path
):
    silver.merge(bronze(spark, [copy("AAA", "2023-01-05 10:00", 10)]))
    old_files = {file for file in list_data_files(tmp_path) if "=2023" in str(file)}
    for file in old_files:
        # Corrupt the file so that the merge fails if it reads it.
        file.write_bytes(b"not parquet")
    stale = silver.merge(bronze(spark, [copy("AAA", "2024-02-01 10:00", 15)]))
    assert rows(silver.read(stale), "close", "daily_return") == [(15, 0.5)]
    assert old_files and old_files <= list_data_files(tmp_path)


def make_bars_per_ticker(*, snapshot="20240301", minutes=(0, 10, 20)):
    return [
        copy(f"T{i}", f"2024-02-01 10:{minute:02d}", 10 + minute, snapshot)
        for i in range(30)
        for minute in minutes
    ]


@pytest.mark.parametrize("store_type", [MergedSilver, BarJournal])
def test_later_duplicates_write_no_files_and_replay_is_idempotent(
    spark, tmp_path, store_type
):
    store = store_type(spark, str(tmp_path / "store"), "5m", Layout(2, "day"))
    downstream_views = [views.HourlyBars(store, str(tmp_path / "views"))]
    initial_df = bronze(
        spark, [*make_bars_per_ticker(), copy("BAD", "2024-02-01", None)]
    )
    merge_and_refresh_views(initial_df, store, downstream_views)
    initial_files = list_data_files(tmp_path)
    duplicates = [
        *make_bars_per_ticker(snapshot="20240302"),
        copy("BAD", "2024-02-01", 5, "20240302"),
    ]
    merge_and_refresh_views(bronze(spark, duplicates), store, downstream_views)
    assert list_data_files(tmp_path) == initial_files

    bar_files = set(store.read().inputFiles())
    merge_and_refresh_views(initial_df, store, downstream_views)
    assert set(store.read().inputFiles()) == bar_files and store.read().count() == 90


def test_new_bars_are_appended_and_late_bar_rewrites_only_its_bucket(spark, silver):
    silver.merge(bronze(spark, make_bars_per_ticker()))
    initial_files = list_data_files(silver.bars.path)
    silver.merge(
        bronze(spark, make_bars_per_ticker(snapshot="20240302", minutes=(10, 20, 30)))
    )
    files_after_append = list_data_files(silver.bars.path)
    assert (
        initial_files < files_after_append
        and len({file.parent for file in files_after_append}) == 8
    )

    silver.merge(bronze(spark, [copy("T0", "2024-02-01 10:05", 5)]))
    assert (
        len(
            {
                file.parent
                for file in files_after_append ^ list_data_files(silver.bars.path)
            }
        )
        == 1
    )
    returns = rows(silver.read().filter("ticker = 'T0'"), "date", "daily_return")
    assert [value for _, value in returns][:4] == [None, -0.5, 3, 0.5]
    assert silver.read().count() == 121


def test_views_reflect_late_bar_and_its_retraction(spark, silver, tmp_path):
    path = str(tmp_path / "views")
    hourly = views.HourlyBars(silver, path)
    alerts = views.PriceAlerts(silver, path)
    sessions = views.TradingSessions(silver, path)
    gold = views.MonthlyGold(silver, path, count=1)
    latest_prices = views.LatestPrices(silver, path, lengths=(3,))

    def merge_and_read_views(*records):
        merge_and_refresh_views(
            bronze(spark, records),
            silver,
            [hourly, alerts, sessions, gold, latest_prices],
        )
        return {
            "hourly": rows(hourly.table.read(), "ticker", "bar_count"),
            "alerts": rows(alerts.table.read(), "date"),
            "sessions": rows(sessions.table.read(), "ticker", "bar_count"),
            "top": rows(gold.table.read(), "year_month", "ticker"),
            "board": rows(latest_prices.table.read(), "ticker", "ma_3"),
        }

    baseline = merge_and_read_views(
        copy("AAA", "2024-01-31 23:20", 100),
        copy("AAA", "2024-02-01 00:20", 103),
        copy("BBB", "2024-01-02 10:00", 101),
    )
    assert baseline == {
        "hourly": [("AAA", 1), ("AAA", 1), ("BBB", 1)],
        "alerts": [(at("2024-02-01 00:20"),)],
        "sessions": [("AAA", 1), ("AAA", 1), ("BBB", 1)],
        "top": [("2024-01", "BBB"), ("2024-02", "AAA")],
        "board": [("AAA", None), ("BBB", None)],
    }
    assert merge_and_read_views(
        copy("AAA", "2024-01-31 23:50", 101.5), copy("CCC", "2023-12-01", 5)
    ) == {
        "hourly": [("AAA", 1), ("AAA", 2), ("BBB", 1), ("CCC", 1)],
        "alerts": [],
        "sessions": [("AAA", 3), ("BBB", 1), ("CCC", 1)],
        "top": [("2023-12", "CCC"), ("2024-01", "AAA"), ("2024-02", "AAA")],
        "board": [("AAA", 101.5), ("BBB", None), ("CCC", None)],
    }
    assert baseline == merge_and_read_views(
        copy("AAA", "2024-01-31 23:50", None, EARLIER_SNAPSHOT),
        copy("CCC", "2023-12-01", 0, EARLIER_SNAPSHOT),
    )


def test_latest_prices_lookback_spans_long_gaps(spark, silver, tmp_path):
    latest_prices = views.LatestPrices(silver, str(tmp_path), lengths=(3,))
    history = {"2019-05-01": 100, "2021-01-01": 1, "2023-12-31": 2}
    silver.merge(
        bronze(spark, (copy("AAA", day, close) for day, close in history.items()))
    )
    merge_and_refresh_views(
        bronze(spark, [copy("AAA", "2024-02-01", 6)]), silver, [latest_prices]
    )
    assert rows(latest_prices.table.read()) == [("AAA", at("2024-02-01"), 6, 2, 3)]


def test_corrections_are_independent_of_snapshot_arrival_order(spark, tmp_path):
    closes = {
        "20240103": (1, 5, None, 7),
        "20240102": (1, 2, 3, 8),
        "20240101": (None, 2, 3, 7),
    }
    silver = MergedSilver(spark, str(tmp_path), "1d", policy=CORRECTIONS_WIN)
    for snapshot in [*closes, "20240103"]:
        daily_closes = enumerate(closes[snapshot])
        records = (
            copy("AAA", START + day * DAY, close, snapshot)
            for day, close in daily_closes
        )
        silver.merge(bronze(spark, records))
    assert [
        row[1:] for row in rows(silver.read(), "date", "close", "snapshot", "status")
    ] == [
        (1, "20240103", "recovered"),
        (5, "20240103", "corrected"),
        (3, "20240102", "same"),
        (7, "20240103", "same"),
    ]
    assert silver.rejected.read().count() == 2


@dataclass(frozen=True)
class FailOnceHourlyBars(views.HourlyBars):
    """Hourly bars view that fails on its second refresh, after the store has merged the batch."""

    attempts: list = field(default_factory=list)

    def refresh(self, stale):
        self.attempts.append(stale)
        if len(self.attempts) == 2:
            raise ConnectionError("lost")
        super().refresh(stale)


@pytest.mark.parametrize("store_type", [MergedSilver, BarJournal])
def test_stream_resumes_after_mid_batch_failure(spark, tmp_path, store_type):
    store = store_type(spark, str(tmp_path / "bars"), "5m", Layout(8, "day"))
    landing_dir = str(tmp_path / "landing")
    hourly = FailOnceHourlyBars(store, str(tmp_path))
    for ts in ("2024-02-01 10:05", "2024-02-02 10:00", "2024-02-01 10:00"):
        bronze(spark, [copy("AAA", ts, 10)]).write.mode("append").parquet(landing_dir)

    def run_stream():
        reader = spark.readStream.schema(schemas.BRONZE_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        writer = follow_bronze(
            reader.parquet(landing_dir), str(tmp_path / "offsets"), store, [hourly]
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(StreamingQueryException, match="lost"):
        run_stream()
    run_stream()
    assert len(hourly.attempts) == 4
    assert rows(hourly.table.read(), "hour_start", "volume") == [
        (at("2024-02-01 10:00"), 200),
        (at("2024-02-02 10:00"), 100),
    ]
