"""An index of the periods in which each ticker has bars, used to avoid scans during merges."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from barlake.incremental.arrivals import Arrivals
from barlake.operators.relational import stack
from barlake.operators.slices import is_intraday
from barlake.sources.partitioning import Grain
from barlake.sources.scratch import materialize, materialize_with_metrics
from barlake.sources.table import (
    PERIOD_COL,
    PartitionedTable,
    Scope,
    collect_partition_keys,
    period_start,
)

SCHEMA = (
    f"ticker string, {PERIOD_COL} date, bar_count bigint, "
    "bar_before struct<date: timestamp_ntz, close: double, snapshot: string>"
)
KEY = ["ticker", PERIOD_COL]


def merge_grain(interval: str) -> Grain:
    """Return the grain at which a ticker is recomputed: day for intraday bars, otherwise month."""
    return "day" if is_intraday(interval) else "month"


@dataclass(frozen=True)
class Coverage:
    """An index of the bar count and preceding bar for each ticker and non-empty period.

    Each ticker also has a sentinel row dated 9999-12-31, whose ``bar_before`` is its latest bar.
    The bar preceding any period can therefore be found by scanning forward, across a gap of any
    length, so a merge never reads data older than its earliest input row.
    """

    table: PartitionedTable
    grain: Grain

    def stale_periods(self, arrivals: Arrivals) -> tuple[DataFrame, Scope]:
        """Return the periods to recompute, along with their scope.

        These are the periods with incoming rows and the one after each, whose first return may
        change. ``lead_in`` is the bar preceding the period, or null if that bar's period is stale.
        """
        counts_df = self._by_period(arrivals.copies).agg(count("*").alias("new_rows"))
        stored_df = self.table.read(
            Scope(counts_df).tickers(since=arrivals.scope.first_day)
        )
        sentinel_df = counts_df.select("ticker", _sentinel_period().alias(PERIOD_COL))
        has_new_rows = col("new_rows") > 0
        is_stale = col("stale")
        is_stored = col("bar_count") > 0
        preceding_window = _ticker_period_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        follows_stale = last(when(is_stored, is_stale), ignorenulls=True).over(
            preceding_window
        )
        periods_df = (
            stack(counts_df, stored_df, sentinel_df)
            .repartition("ticker")
            .groupBy(KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("new_rows", "bar_count", "bar_before")
                )
            )
            .fillna(0, ["new_rows", "bar_count"])
            .withColumn(
                "stale",
                has_new_rows
                | lag(has_new_rows, 1, False).over(_ticker_period_window()),
            )
            .withColumn(
                "lead_in", when(~follows_stale.eqNullSafe(True), col("bar_before"))
            )
            .filter(is_stale)
            .select(*KEY, "lead_in")
        )
        buckets = self.table.buckets
        periods_df, metrics = materialize_with_metrics(
            periods_df,
            "stale-periods",
            cells=collect_partition_keys(col(PERIOD_COL), buckets),
        )
        scope = Scope(
            periods_df.select(KEY), self.grain, cells={buckets: metrics["cells"]}
        )
        return periods_df, scope

    def entries(self, periods_df: DataFrame, bars_df: DataFrame) -> DataFrame:
        """Build the index rows for the stale periods. ``bars_df`` must include all their bars."""
        stats_df = self._by_period(bars_df).agg(
            count("*").alias("bar_count"),
            F.max(struct("date", "close", "snapshot")).alias("last_bar"),
        )
        stale_stats_df = stats_df.join(periods_df, KEY, "left_semi")
        sentinel_df = periods_df.filter(col(PERIOD_COL) == _sentinel_period()).select(
            *KEY, lit(0).alias("bar_count")
        )
        preceding_bars_df = periods_df.dropna(subset=["lead_in"]).select(
            "ticker",
            to_date("lead_in.date").alias(PERIOD_COL),
            col("lead_in").alias("last_bar"),
        )
        entries_df = stack(stale_stats_df, sentinel_df, preceding_bars_df).select(
            *KEY,
            "bar_count",
            lag("last_bar").over(_ticker_period_window()).alias("bar_before"),
        )
        return materialize(entries_df.dropna(subset=["bar_count"]), "coverage")

    def newest_periods(self, stale_scope: Scope, num_bars: int) -> Scope:
        """Return the smallest scope covering the last ``num_bars`` bars of each stale ticker.

        The search starts at the oldest stale period. The lookback is extended, at least doubling
        each time, only while some ticker has too few bars and older ones exist.
        """
        start_date = stale_scope.first_day
        while True:
            periods_df = self.table.read(stale_scope.tickers(start_date))
            needs_more_bars = F.sum("bar_count") < num_bars
            preceding_date = when(
                needs_more_bars, min_by(to_date("bar_before.date"), PERIOD_COL)
            ).alias("older")
            (required_date,) = (
                periods_df.groupBy("ticker")
                .agg(preceding_date)
                .agg(F.min("older"))
                .first()
            )
            if required_date is None:
                break
            start_date = required_date.replace(day=1)
            start_date -= min(stale_scope.first_day - start_date, start_date - date.min)
        latest_first_window = Window.partitionBy("ticker").orderBy(desc(PERIOD_COL))
        newer_bar_count = F.sum("bar_count").over(latest_first_window) - col(
            "bar_count"
        )
        lookback_df = periods_df.withColumn("newer", newer_bar_count).filter(
            col("newer") < num_bars
        )
        return Scope(lookback_df.select(KEY), self.grain)

    def _by_period(self, df: DataFrame) -> GroupedData:
        return df.groupBy("ticker", period_start(to_date("date"), self.grain))


def _sentinel_period() -> Column:
    return expr("DATE '9999-12-31'")


def _ticker_period_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy(PERIOD_COL)
