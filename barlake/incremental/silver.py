"""An incrementally merged silver table that matches a full rebuild regardless of merge order."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, collect_set, lag, struct, when
from pyspark.sql.types import StructType

from barlake.functions.prices import change
from barlake.incremental import coverage
from barlake.incremental.arrivals import (
    EARLIEST_WINS,
    DEDUP_KEY,
    IS_STORED_COL,
    MERGE_PARTITION_KEY,
    IS_VALID_COL,
    Arrivals,
    MergePolicy,
    get_merge_candidates,
)
from barlake.incremental.coverage import Coverage, merge_grain
from barlake.operators.cleaning import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    deduplicate_bars,
    drop_null_keys,
)
from barlake.operators.normalize import conform_bronze
from barlake.operators.relational import stack
from barlake.plans.concurrency import run_concurrently
from barlake.sources.partitioning import Layout
from barlake.sources.scratch import materialize_with_metrics
from barlake.sources.table import PERIOD_COL, PartitionedTable, Scope

_PREVIOUS_BAR_COLUMNS = ("previous_close", "previous_snapshot", "daily_return")
_VERSION_KEY = ["ticker", "date", *ARRIVAL_COLUMNS]
_LINK_COL = "_link"
_ADDED_COL = "_added"


@dataclass(frozen=True)
class MergedSilver:
    """Clean bars with returns, stored by period and ticker, plus two auxiliary tables for merges.

    Each bar records its source snapshot, so incoming versions are compared with the stored one
    without rereading older snapshots. Superseded versions are dropped first. The periods of the
    remaining rows are recomputed, and only partitions where a stored bar changes are rewritten.
    """

    spark: SparkSession
    path: str
    interval: str
    layout: Layout = Layout()
    policy: MergePolicy = EARLIEST_WINS

    @property
    def bars(self) -> PartitionedTable:
        """The clean bars, with ``daily_return`` and the previous bar's close and snapshot."""
        return self._table("bars", "date")

    @property
    def rejected(self) -> PartitionedTable:
        """The version key of each bar's first invalid row, kept as it still masks later ones."""
        return self._table("rejected", "date")

    @property
    def coverage(self) -> Coverage:
        """The index of periods in which each ticker has bars."""
        return Coverage(self._table("coverage", PERIOD_COL), merge_grain(self.interval))

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read the clean bars and their returns, optionally restricted to ``scope``."""
        return self.bars.read(scope)

    def near(self, scope: Scope) -> DataFrame:
        """Read all clean bars in the periods and ticker buckets that ``scope`` overlaps."""
        return self.bars.near(scope)

    def merge(self, raw_df: DataFrame) -> Scope:
        """Merge raw rows and return the tickers and periods that were recomputed.

        This is idempotent: merging the same rows again changes nothing and returns the same scope.
        An interrupted merge must be retried before any other merge runs.
        """
        incoming_df = drop_null_keys(conform_bronze(raw_df))
        self._declare(incoming_df)
        arrivals = Arrivals.of(
            incoming_df, [self.bars, self.rejected], self.policy, self.coverage.grain
        )
        if arrivals.scope.is_empty:
            return arrivals.scope
        periods_df, stale_scope = self.coverage.stale_periods(arrivals)
        coverage_df = self._renew_bars(
            incoming_df, periods_df, stale_scope, arrivals.contested
        )

        write_tasks = [partial(self.coverage.table.replace, coverage_df, stale_scope)]
        if arrivals.has_unusable:
            invalid_df = arrivals.copies.filter(~col(IS_VALID_COL)).select(_VERSION_KEY)
            rejected_df = stack(invalid_df, self.rejected.read(stale_scope))
            write_tasks.append(
                partial(
                    self.rejected.replace, deduplicate_bars(rejected_df), stale_scope
                )
            )
        run_concurrently(self.spark, *write_tasks)
        return stale_scope

    def _renew_bars(
        self,
        incoming_df: DataFrame,
        periods_df: DataFrame,
        stale_scope: Scope,
        conflict_partitions: list[str],
    ) -> DataFrame:
        """Recompute and write the bars in the stale periods, and return their coverage entries.

        The previous bar is looked up within each period. The first bar of a period takes it from
        the new coverage entries if the period is stale, and otherwise keeps its stored value.
        """
        partition_name = self.bars.folder_name()
        stored_prev_bar = col(IS_STORED_COL)
        prev_bar = col(_LINK_COL)
        stored_marker = _link(col("previous_close"), col("previous_snapshot"))
        candidates_df = get_merge_candidates(
            self.bars,
            stale_scope,
            stack(incoming_df, self.rejected.around(stale_scope)),
            stored_marker,
        )
        resolved_df = self.policy.resolve(
            candidates_df.drop(*_PREVIOUS_BAR_COLUMNS), DEDUP_KEY
        )
        period_window = Window.partitionBy(*MERGE_PARTITION_KEY).orderBy("date")
        lagged_bar = lag(_link(col("close"), col("snapshot"))).over(period_window)
        change_columns = {
            _ADDED_COL: stored_prev_bar.isNull(),
            "_moved": stored_prev_bar != prev_bar,
            IS_STORED_COL: when(prev_bar.isNull(), stored_prev_bar),
        }
        bars_df, metrics = materialize_with_metrics(
            resolved_df.withColumn(_LINK_COL, lagged_bar).withColumns(change_columns),
            "merged-bars",
            compact=True,
            moved=collect_set(when(col("_moved"), partition_name)),
            gaining=collect_set(when(col(_ADDED_COL), partition_name)),
        )

        coverage_df = self.coverage.entries(periods_df, bars_df)
        preceding_bar = _link(
            col("bar_before.close"), col("bar_before.snapshot")
        ).alias(_LINK_COL)
        preceding_bars_df = coverage_df.select(
            "ticker", col(PERIOD_COL).alias("_period"), preceding_bar
        )
        first_bars_df = (
            bars_df.filter(prev_bar.isNull())
            .drop(_LINK_COL)
            .join(preceding_bars_df, ["ticker", "_period"], "left")
        )
        first_bars_df, first_bar_metrics = materialize_with_metrics(
            first_bars_df.withColumn(
                _LINK_COL, coalesce(prev_bar, stored_prev_bar)
            ).hint("rebalance", "_folder", "_bucket"),
            "first-bars",
            moved=collect_set(when(stored_prev_bar != prev_bar, partition_name)),
        )

        merged_df = _with_previous_bar_columns(
            stack(bars_df.filter(prev_bar.isNotNull()), first_bars_df), prev_bar
        )
        partitions_to_rewrite = {
            *conflict_partitions,
            *metrics["moved"],
            *first_bar_metrics["moved"],
        }
        self.bars.renew(
            merged_df,
            stale_scope,
            col(_ADDED_COL),
            partitions_to_rewrite,
            metrics["gaining"],
        )
        return coverage_df

    def _declare(self, incoming_df: DataFrame) -> None:
        if self.coverage.table.exists():
            return
        placeholder_bar = _link(col("close"), col("snapshot"))
        self.bars.declare(
            _with_previous_bar_columns(
                self.policy.resolve(incoming_df, BAR_KEY), placeholder_bar
            ).schema
        )
        self.rejected.declare(incoming_df.select(_VERSION_KEY).schema)
        self.coverage.table.declare(StructType.fromDDL(coverage.SCHEMA))

    def _table(self, name: str, time_column: str) -> PartitionedTable:
        return PartitionedTable.over_time(
            self.spark, f"{self.path}/{name}", self.layout, time_column
        )


def merge_action(latest_snapshot: str | None) -> Column:
    """Label a stored bar as inserted, updated or unchanged by the merge of ``latest_snapshot``."""
    return (
        when(col("snapshot") == latest_snapshot, "inserted")
        .when(col("previous_snapshot") == latest_snapshot, "updated")
        .otherwise("unchanged")
    )


def _link(close: Column, snapshot: Column) -> Column:
    """Build the struct that holds the previous bar's close and snapshot."""
    return struct(close.alias("close"), snapshot.alias("snapshot"))


def _with_previous_bar_columns(bars_df: DataFrame, prev_bar: Column) -> DataFrame:
    values = (
        prev_bar["close"],
        prev_bar["snapshot"],
        change(col("close"), prev_bar["close"]),
    )
    return bars_df.withColumns(dict(zip(_PREVIOUS_BAR_COLUMNS, values)))
