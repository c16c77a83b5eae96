"""Exact window functions over series that are too long for one task.

A window partitioned by ticker assigns each ticker to one task, and one intraday ticker can hold
a third of all rows. ``Slices`` splits only these skewed series into ranges of similar size,
evaluates the window on each range in parallel, and passes each range the state it needs from
preceding ones. Short series are not split, and without any long series the plan is a plain window.
Slice boundaries affect only load balancing, never results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barlake.operators.relational import (
    MAX_KEYS_IN_FILTER,
    top_n_per_group,
    with_binary_search,
)
from barlake.sources.scratch import materialize

SLICE_COL = "_slice"
ALL_TICKERS_COL = "_all_tickers"
SLICE_ROWS_SETTING = "spark.barlake.sliceRows"

# Slice size grows to keep the count within this limit, which bounds every broadcast in this module.
MAX_SLICES = 2**17

_DEFAULT_SLICE_ROWS = 50_000
_MIN_ROWS_PER_TASK = 2_000
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Running:
    """A running aggregate and the function that merges partial results of adjacent ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False

    @classmethod
    def sum(cls, value: Column) -> "Running":
        """Create a running sum."""
        return cls(
            value, F.sum, lambda acc, current: coalesce(acc + current, acc, current)
        )

    @classmethod
    def max(cls, value: Column) -> "Running":
        """Create a running maximum."""
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: Column) -> "Running":
        """Create a running minimum."""
        return cls(value, F.min, least)

    @classmethod
    def latest(cls, value: Column) -> "Running":
        """Create an aggregate that forward-fills the latest non-null value."""
        return cls(
            value,
            lambda column: last(column, ignorenulls=True),
            lambda acc, current: coalesce(current, acc),
            needs_order=True,
        )

    def total(self, sort_key: Column) -> Column:
        """Return the aggregate over an entire group of unsorted rows."""
        if self.needs_order:
            return max_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.aggregate(self.value)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the series of each ``key``, sorted by the non-null ``order`` columns."""

    key: str = "ticker"
    order: tuple[str, ...] = ("date",)
    cuts: DataFrame | None = None
    long_keys: tuple = ()
    most_cuts: int = 0

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        key: str = "ticker",
        order: tuple[str, ...] = ("date",),
        row_count: int | None = None,
    ) -> "Slices":
        """Choose slice boundaries from a bounded sample, as a range partitioner does.

        This scans the key and order columns, so pass materialized rows. The boundaries apply to any
        derived DataFrame, such as a raw table's clean bars. Pass ``row_count`` to skip the count.
        """
        unsplit = cls(key, order)
        row_count = rows.count() if row_count is None else row_count
        rows_per_slice = get_rows_per_slice(rows.sparkSession, row_count)
        if row_count <= rows_per_slice:
            return unsplit
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        samples_df = (
            rows.sample(step / rows_per_slice, seed=0)
            .groupBy(key)
            .agg(sort_array(collect_set(unsplit._position())).alias("marks"))
        )
        boundaries = F.filter(
            "marks",
            lambda _, n: (n > 0) & (n % step == 0) & (n + step // 2 <= size("marks")),
        )
        boundaries_df = samples_df.select(key, boundaries.alias("_cuts")).filter(
            size("_cuts") > 0
        )
        boundaries_table = boundaries_df.toArrow()
        if boundaries_table.num_rows == 0:
            return unsplit
        return cls(
            key,
            order,
            cuts=rows.sparkSession.createDataFrame(
                boundaries_table, boundaries_df.schema
            ),
            long_keys=tuple(boundaries_table[key].to_pylist()),
            most_cuts=max(map(len, boundaries_table["_cuts"])),
        )

    @property
    def is_cut(self) -> bool:
        """Whether any series is long enough to be split."""
        return self.cuts is not None

    @property
    def parts(self) -> list[str]:
        """The partition columns that identify a slice in tagged rows."""
        return [self.key, SLICE_COL] if self.is_cut else [self.key]

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID. Operators on tagged rows preserve it and share one shuffle."""
        if not self.is_cut or SLICE_COL in rows.columns:
            return rows
        return with_binary_search(
            rows.join(broadcast(self.cuts), self.key, "left"),
            SLICE_COL,
            self.most_cuts,
            lambda n: get("_cuts", n - 1) <= self._position(),
        ).drop("_cuts")

    def task(self, num_tasks: int) -> Column:
        """Return each tagged row's task ID, giving each task a contiguous range of a series.

        The key's hash determines a series' first task, and the longest series spans all tasks.
        """
        task_id = pmod(xxhash64(self.key), num_tasks)
        if self.is_cut:
            task_id += floor(
                col(SLICE_COL).cast("long") * num_tasks / (self.most_cuts + 1)
            )
        return (task_id % num_tasks).cast("int")

    def long(self, rows: DataFrame) -> DataFrame:
        """Filter to the series that are split. A short key list is pushed down to the file scan."""
        if len(self.long_keys) <= MAX_KEYS_IN_FILTER:
            return rows.filter(col(self.key).isin(*self.long_keys))
        return rows.join(broadcast(self.cuts.select(self.key)), self.key, "left_semi")

    def short(self, rows: DataFrame) -> DataFrame:
        """Filter to the series that are not split."""
        if not self.is_cut:
            return rows
        return rows.join(broadcast(self.cuts.select(self.key)), self.key, "left_anti")

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize a costly result if it has split series, which later operators read twice."""
        return materialize(rows, "between-windows") if self.is_cut else rows

    def look_back(
        self,
        rows: DataFrame,
        lookback: int,
        derive_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``derive_fn`` to add columns that depend on at most ``lookback`` preceding rows.

        Each slice is padded with the ``lookback`` rows before it, which are dropped afterwards.
        """
        window = Window.partitionBy(*self.parts).orderBy(*self.order)
        if not self.is_cut:
            return derive_fn(rows, window)
        tagged_df = self.tag(rows).withColumn("_borrowed", lit(False))
        lookback_df = self._lead_ins(rows, lookback).withColumn("_borrowed", lit(True))
        derived_df = derive_fn(tagged_df.unionByName(lookback_df), window)
        return self._as_given(
            derived_df.filter(~col("_borrowed")).drop("_borrowed"), rows
        )

    def running(
        self,
        rows: DataFrame,
        columns: Mapping[str, Running],
        restart: Sequence[str] = (),
        include_current: bool = True,
    ) -> DataFrame:
        """Add cumulative aggregates over each series.

        The aggregates reset whenever a ``restart`` column, such as the day, changes.
        """
        window = (
            Window.partitionBy(*self.parts, *restart)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        )
        slice_aggs = {
            name: agg.aggregate(agg.value).over(window) for name, agg in columns.items()
        }
        if not self.is_cut:
            return rows.withColumns(slice_aggs)
        carryover_df = broadcast(self._carried(rows, columns, restart))
        merged_aggs = {
            name: agg.combine(col("_carried")[name], col(name))
            for name, agg in columns.items()
        }
        joined_df = (
            self.tag(rows)
            .withColumns(slice_aggs)
            .join(carryover_df, [*self.parts, *restart], "left")
        )
        return self._as_given(joined_df.withColumns(merged_aggs).drop("_carried"), rows)

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        return self.running(rows, {output_col: Running.sum(lit(1))})

    def overall(self, rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add aggregates over the whole series to each of its rows."""
        slice_window = Window.partitionBy(*self.parts)
        slice_aggs = {name: agg.over(slice_window) for name, agg in aggregates.items()}
        if not self.is_cut:
            return rows.withColumns(slice_aggs)
        totals_df = (
            self.long(rows).groupBy(self.key).agg(_struct(aggregates).alias("_overall"))
        )
        series_aggs = {
            name: coalesce(col("_overall")[name], name) for name in aggregates
        }
        joined_df = (
            self.tag(rows)
            .withColumns(slice_aggs)
            .join(broadcast(totals_df), self.key, "left")
        )
        return self._as_given(joined_df.withColumns(series_aggs).drop("_overall"), rows)

    def _lead_ins(self, rows: DataFrame, lookback: int) -> DataFrame:
        """Return the ``lookback`` rows before each slice, with its ID; they may span slices."""
        desc_order = [desc(name) for name in self.order]
        trailing_df = top_n_per_group(
            self.tag(self.long(rows)), self.parts, desc_order, lookback
        )
        window = Window.partitionBy(self.key)
        last_target_slice = coalesce(
            lead(SLICE_COL, lookback).over(window.orderBy(*self.order)),
            F.max(SLICE_COL).over(window),
        )
        return (
            trailing_df.withColumn("_last", last_target_slice)
            .filter(col("_last") > col(SLICE_COL))
            .withColumn(SLICE_COL, explode(sequence(col(SLICE_COL) + 1, "_last")))
            .drop("_last")
        )

    def _carried(
        self, rows: DataFrame, columns: Mapping[str, Running], restart: Sequence[str]
    ) -> DataFrame:
        """Aggregate the slices preceding each slice, returning at most one row per boundary."""
        totals_df = (
            self.tag(self.long(rows))
            .groupBy(*self.parts, *restart)
            .agg(
                *(
                    agg.total(self._position()).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        window = Window.partitionBy(self.key, *restart).orderBy(SLICE_COL)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = {
            name: agg.aggregate(col(name)).over(preceding)
            for name, agg in columns.items()
        }
        has_prev_slice = row_number().over(window) > 1
        return totals_df.select(
            *self.parts,
            *restart,
            when(has_prev_slice, _struct(carryover)).alias("_carried"),
        ).filter(col("_carried").isNotNull())

    def _position(self) -> Column:
        return struct(*self.order) if len(self.order) > 1 else col(self.order[0])

    @staticmethod
    def _as_given(result_df: DataFrame, rows: DataFrame) -> DataFrame:
        return result_df if SLICE_COL in rows.columns else result_df.drop(SLICE_COL)


# Clean daily or coarser bars need no splitting: each ticker has at most one row per day.
DAILY_SLICES = Slices()


def with_global_key(rows: DataFrame) -> DataFrame:
    """Add ``ALL_TICKERS_COL``, a key with the same value for all tickers.

    A literal would be constant-folded, leaving joins on the key without an equi-join condition.
    """
    return rows.withColumn(ALL_TICKERS_COL, col("ticker").isNotNull().cast("int"))


def get_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target slice size for an input of ``row_count`` rows."""
    configured_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
    rows_per_core = max(
        row_count // spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_TASK
    )
    return max(min(configured_rows, rows_per_core), row_count // MAX_SLICES, 1)


def is_intraday(interval: str) -> bool:
    """Return whether a provider interval is under a day, unlike ``1d``, ``1wk`` or ``3mo``."""
    return not interval.endswith(("d", "wk", "mo"))


def get_slices(rows: DataFrame, interval: str) -> Slices:
    """Return the slices for stored bars at the given provider interval."""
    return Slices.plan(rows) if is_intraday(interval) else DAILY_SLICES


def _struct(columns: Mapping[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))
