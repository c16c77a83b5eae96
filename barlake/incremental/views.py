"""Materialized views over a bar store, refreshed incrementally after each merged batch."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    to_date,
    when,
)

from barlake.functions.time import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    SESSION_GAP_MINUTES,
    first_day_of,
    floor_micros,
    to_micros,
)
from barlake.incremental.journal import BarJournal
from barlake.incremental.silver import MergedSilver
from barlake.operators.relational import top_n_per_group
from barlake.operators.series import MOVING_AVERAGE_WINDOWS
from barlake.operators.summaries import (
    TOP_N,
    monthly_returns,
    monthly_summary,
    roll_up,
    top_performers,
)
from barlake.plans.concurrency import run_concurrently
from barlake.sources.partitioning import ByTime, Partitioning
from barlake.sources.scratch import (
    preferred_settings,
    short_lived_intermediates,
    use_small_splits,
)
from barlake.sources.table import PERIOD_COL, PartitionedTable, Scope, period_start

BarStore = MergedSilver | BarJournal

# Late-arriving rows cause repeated rewrites of the same periods, so stronger compression pays off.
_MERGE_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class View(ABC):
    """A materialized view of the bars in ``store``, stored under ``path``."""

    store: BarStore
    path: str

    @property
    @abstractmethod
    def table(self) -> PartitionedTable:
        """The table that backs this view."""

    @abstractmethod
    def refresh(self, stale_scope: Scope) -> None:
        """Refresh the view for the ``stale_scope`` returned by a merge. Idempotent."""

    def _stored(
        self, name: str, partitioning: Partitioning, *sort_cols: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.store.spark, f"{self.path}/{name}", partitioning, sort_cols
        )

    def _stored_by_time(self, name: str, time_col: str) -> PartitionedTable:
        path = f"{self.path}/{name}"
        return PartitionedTable.over_time(
            self.store.spark, path, self.store.layout, time_col
        )


def merge_and_refresh_views(
    raw_df: DataFrame, store: BarStore, views: Sequence[View] = ()
) -> None:
    """Merge raw rows into a store and refresh its views. Safe to retry after an interruption."""
    spark = store.spark
    with short_lived_intermediates(spark), use_small_splits(spark):
        with preferred_settings(spark, _MERGE_SETTINGS):
            stale_scope = store.merge(raw_df)
            pending = [
                view
                for view in views
                if not (stale_scope.is_empty and view.table.exists())
            ]
            run_concurrently(
                spark, *(partial(view.refresh, stale_scope) for view in pending)
            )


@dataclass(frozen=True)
class HourlyBars(View):
    """One bar per ticker and UTC hour, including incomplete hours."""

    @property
    def table(self) -> PartitionedTable:
        return self._stored_by_time("hourly_bars", "hour_start")

    def refresh(self, stale_scope: Scope) -> None:
        hourly_bars = roll_up(self.store.near(stale_scope), 60, "hour_start")
        self.table.revise(
            stale_scope.inside(hourly_bars, self.table.partitioning), stale_scope
        )


@dataclass(frozen=True)
class PriceAlerts(View):
    """Bars whose absolute return is at least ``threshold``. Late data can retract an alert."""

    store: MergedSilver
    threshold: float = 0.02

    @property
    def table(self) -> PartitionedTable:
        return self._stored_by_time("price_alerts", "date")

    def refresh(self, stale_scope: Scope) -> None:
        returns = self.store.read(stale_scope).select(
            "ticker",
            "date",
            "close",
            "previous_close",
            col("daily_return").alias("bar_return"),
        )
        self.table.replace(
            returns.filter(F.abs("bar_return") >= self.threshold), stale_scope
        )


@dataclass(frozen=True)
class LatestPrices(View):
    """Each ticker's latest bar by event time, with its return and moving averages."""

    store: MergedSilver
    lengths: Sequence[int] = MOVING_AVERAGE_WINDOWS

    @property
    def table(self) -> PartitionedTable:
        return self._stored("latest_prices", self.store.layout.by_ticker(), "ticker")

    def refresh(self, stale_scope: Scope) -> None:
        lookback = max(self.lengths)
        recent_bars = self.store.near(
            self.store.coverage.newest_periods(stale_scope, lookback)
        )
        ranked = top_n_per_group(
            recent_bars, ["ticker"], [desc("date")], lookback, "age"
        )
        latest = (
            max_by(name, "date").alias(name)
            for name in ("date", "close", "daily_return")
        )
        averages = (
            when(
                F.count("*") >= length, avg(when(col("age") <= length, col("close")))
            ).alias(f"ma_{length}")
            for length in self.lengths
        )
        prices = ranked.groupBy("ticker").agg(*latest, *averages)
        scope = stale_scope.tickers()
        self.table.replace(scope.inside(prices, self.table.partitioning), scope)


@dataclass(frozen=True)
class TradingSessions(View):
    """Each ticker's bars grouped into sessions with no gap longer than ``gap_minutes``.

    A session can span years, so it is stored in segments of at most one day. A merge recomputes
    only the segments in the affected periods, then rebuilds sessions from segments, not bars.
    """

    gap_minutes: int = SESSION_GAP_MINUTES

    @property
    def table(self) -> PartitionedTable:
        return self._stored_by_time("sessions", "session_end")

    @property
    def pieces(self) -> PartitionedTable:
        """The table of session segments, split at each UTC midnight."""
        return self._stored_by_time("session_pieces", "session_end")

    def refresh(self, stale_scope: Scope) -> None:
        new_segments = stale_scope.inside(
            self._pieces_of(self.store.near(stale_scope)), self.pieces.partitioning
        )
        self.pieces.replace(new_segments, stale_scope)
        self.table.declare(new_segments.schema)

        # Sessions that ended more than the session gap before the first stale day are unaffected.
        gap_days = timedelta(days=math.ceil(self.gap_minutes / MINUTES_PER_DAY))
        affected = stale_scope.tickers(since=stale_scope.first_day - gap_days)
        (min_start,) = (
            self.table.read(affected).agg(F.min(to_date("session_start"))).first()
        )
        segments = self.pieces.read(
            stale_scope.tickers(min(min_start or date.max, affected.since))
        )
        sessions = self._join_up(segments, "ticker")
        self.table.replace(affected.inside(sessions, self.table.partitioning), affected)

    def _pieces_of(self, bars: DataFrame) -> DataFrame:
        timestamp = col("date")
        bar_segments = bars.withColumns(
            {
                "session_start": timestamp,
                "session_end": timestamp,
                "bar_count": lit(1),
                "day": timestamp.cast("date"),
                "span": floor_micros(to_micros(timestamp), self.gap_minutes),
            }
        )
        # A gap-sized time bucket cannot contain a session break, so pre-aggregate before sorting.
        time_buckets = _merge_session_segments(bar_segments, "ticker", "day", "span")
        return self._join_up(time_buckets, "ticker", "day").drop("day")

    def _join_up(self, segments: DataFrame, *keys: str) -> DataFrame:
        """Merge consecutive segments in each group that are at most ``gap_minutes`` apart."""
        window = Window.partitionBy(*keys).orderBy("session_start")
        gap = to_micros(col("session_start")) - to_micros(
            lag("session_end").over(window)
        )
        session_id = count_if(gap > self.gap_minutes * MICROS_PER_MINUTE).over(window)
        sessionized = segments.withColumn("session", session_id)
        return _merge_session_segments(sessionized, *keys, "session").drop("session")


@dataclass(frozen=True)
class TopPerformers(View):
    """The top ``count`` tickers by return in each month, with their rank in ``place``."""

    count: int = TOP_N

    @property
    def summary(self) -> PartitionedTable:
        """The monthly summary table, with one row per ticker and month that has bars."""
        grain = "year" if self.store.layout.grain == "year" else "month"
        partitioning = ByTime("year_month", grain, first_day_of)
        table = self._stored("monthly_summary", partitioning, "ticker", "year_month")
        return replace(table, buckets=self.store.layout.within_period())

    @property
    def table(self) -> PartitionedTable:
        partitioning = ByTime("year_month", "year", first_day_of)
        return self._stored("top_performers", partitioning, "year_month", "place")

    def refresh(self, stale_scope: Scope) -> None:
        month = period_start(col(PERIOD_COL), "month")
        if stale_scope.grain != "month":
            stale_scope = Scope.of(stale_scope.keys, "ticker", month, grain="month")
        summary = self._summarise(self.store.near(stale_scope))
        self.summary.revise(
            stale_scope.inside(summary, self.summary.partitioning), stale_scope
        )
        months = Scope.of(stale_scope.keys, month, grain="month")
        self.table.replace(
            top_performers(self.summary.read(months), self.count, "place"), months
        )

    def _summarise(self, bars: DataFrame) -> DataFrame:
        return monthly_returns(bars)


@dataclass(frozen=True)
class MonthlyGold(TopPerformers):
    """A top performers view whose ``summary`` includes all gold-layer metrics."""

    store: MergedSilver

    def _summarise(self, bars: DataFrame) -> DataFrame:
        return monthly_summary(bars)


def _merge_session_segments(segments: DataFrame, *keys: str) -> DataFrame:
    return segments.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("bar_count").alias("bar_count"),
        F.sum("volume").alias("volume"),
        min_by("open", "session_start").alias("open"),
        max_by("close", "session_start").alias("close"),
    )
