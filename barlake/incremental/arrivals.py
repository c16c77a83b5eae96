"""Pre-filter a raw batch before a merge, since most rows are duplicates that have no effect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    first,
    struct,
    to_date,
    when,
)

from barlake.functions.prices import is_valid_bar
from barlake.operators.cleaning import ARRIVAL_COLUMNS, BAR_KEY, clean_bars
from barlake.operators.relational import stack, get_sort_partition_count
from barlake.sources.partitioning import Grain
from barlake.sources.scratch import materialize_with_metrics
from barlake.sources.table import (
    PartitionedTable,
    Scope,
    collect_partition_keys,
    period_start,
)

IS_VALID_COL = "_usable"
IS_STORED_COL = "_stored"

# Identifies one ticker and period. The leading columns co-locate the rows of a table partition.
MERGE_PARTITION_KEY = ("_folder", "_bucket", "ticker", "_period")
DEDUP_KEY = (*MERGE_PARTITION_KEY, "date")


def arrival_order(row: Column | None = None) -> Column:
    """Build the arrival sort key from the ``row`` struct, or from the current row if omitted."""
    return struct(
        *(name if row is None else row[name].alias(name) for name in ARRIVAL_COLUMNS)
    )


@dataclass(frozen=True)
class MergePolicy:
    """Conflict resolution rules for multiple versions of a bar.

    ``resolve`` reduces the versions sharing a key to one bar, and must give the same result when
    its input includes its own earlier output. ``loses`` uses an incoming version's arrival order
    and ``IS_VALID_COL`` to decide whether a stored row supersedes it. It must not be true for the
    stored version itself, so that an interrupted merge can be retried.
    """

    resolve: Callable[[DataFrame, Sequence[str]], DataFrame]
    loses: Callable[[Column], Column]


EARLIEST_WINS = MergePolicy(
    clean_bars, lambda stored: arrival_order() > arrival_order(stored)
)


@dataclass(frozen=True)
class Arrivals:
    """Incoming bar versions that may change a table, their scope, and whether any is invalid.

    ``copies`` holds the bar key, arrival columns and ``IS_VALID_COL``, but no prices. ``contested``
    lists the partitions with conflicts against stored bars, and ``gaining`` those with new keys.
    """

    copies: DataFrame
    scope: Scope
    has_unusable: bool
    contested: list[str]
    gaining: list[str]

    @classmethod
    def of(
        cls,
        incoming_df: DataFrame,
        tables: Sequence[PartitionedTable],
        policy: MergePolicy,
        grain: Grain,
    ) -> "Arrivals":
        """Find the incoming versions that are not superseded by any row in ``tables``.

        The first table must be the bars table. Only the affected partitions are scanned, and only
        a few columns are read from either side of the join.
        """
        period = period_start(to_date("date"), grain)
        buckets = tables[0].buckets
        incoming_scope = Scope(incoming_df.select("ticker", period), grain)
        keys_df = incoming_df.select(
            *BAR_KEY, *ARRIVAL_COLUMNS, is_valid_bar().alias(IS_VALID_COL)
        )
        candidates_df = keys_df
        scans = [table.around(incoming_scope) for table in tables]
        union_schema_df = stack(*scans).limit(0)
        for index, scan_df in enumerate(scans):
            alias = f"_held_{index}"
            stored_df = stack(union_schema_df, scan_df).select(struct("*").alias(alias))
            stored = col(alias)
            candidates_df = candidates_df.join(
                stored_df, [stored[key] == col(key) for key in BAR_KEY], "left"
            )
            candidates_df = candidates_df.filter(
                stored["date"].isNull() | ~policy.loses(stored)
            )
        stored_bar = col("_held_0")
        partition_name = tables[0].folder_name()
        is_conflict = when(
            stored_bar["date"].isNotNull(), arrival_order() != arrival_order(stored_bar)
        )
        versions_df, metrics = materialize_with_metrics(
            candidates_df.select(*keys_df.columns, is_conflict.alias("_challenges")),
            "arrivals",
            compact=True,
            cells=collect_partition_keys(period, buckets),
            unusable=count_if(~col(IS_VALID_COL)),
            contested=collect_set(when(col("_challenges"), partition_name)),
            gaining=collect_set(when(col("_challenges").isNull(), partition_name)),
        )
        periods_df = Scope.of(versions_df, "ticker", period).keys
        scope = Scope(periods_df, grain, cells={buckets: metrics["cells"]})
        return cls(
            versions_df,
            scope,
            metrics["unusable"] > 0,
            metrics["contested"],
            metrics["gaining"],
        )


def get_merge_candidates(
    table: PartitionedTable, scope: Scope, versions_df: DataFrame, marker: Column
) -> DataFrame:
    """Union stored bars with ``versions_df`` for the periods and ticker buckets in ``scope``.

    The result is range-partitioned by ``MERGE_PARTITION_KEY``. This is the only shuffle of price
    data that a merge needs: deduplication, previous-bar lookups and writes all reuse it.
    ``IS_STORED_COL`` holds a stored bar's ``marker`` on every version of that bar, and is null for
    bars that are not stored yet.
    """
    combined_df = stack(
        table.around(scope).withColumn(IS_STORED_COL, marker), versions_df
    )
    combined_df = scope.in_cells(combined_df, table.partitioning, table.buckets)
    period = period_start(to_date("date"), scope.grain)
    partition_start = period_start(period, table.partitioning.grain)
    partition_columns = {
        "_folder": partition_start,
        "_bucket": table.buckets.number(),
        "_period": period,
    }
    bar_window = Window.partitionBy(*DEDUP_KEY).orderBy(*ARRIVAL_COLUMNS)
    unbounded_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        combined_df.withColumns(partition_columns)
        .repartitionByRange(
            get_sort_partition_count(table.spark, combined_df.count()),
            *MERGE_PARTITION_KEY,
        )
        .withColumn(
            IS_STORED_COL, first(IS_STORED_COL, ignorenulls=True).over(unbounded_window)
        )
    )
