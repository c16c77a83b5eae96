"""Relational operators that tolerate data skew."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lit, row_number, when

BROADCAST_ROWS_SETTING = "spark.barlake.broadcastRows"
TASK_ROWS_SETTING = "spark.barlake.taskRows"

# Match up to this many keys with a filter, which enables data skipping; above that, use a join.
MAX_KEYS_IN_FILTER = 256

_DEFAULT_BROADCAST_ROWS = 500_000
_DEFAULT_TASK_ROWS = 500_000
_MIN_ROWS_PER_CORE = 20_000


def stack(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in ``rank_col`` if given.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    ``n`` rows per group regardless of group size.
    """
    row_num_col = rank_col or "_place"
    window = Window.partitionBy(*keys).orderBy(*order)
    top_df = df.withColumn(row_num_col, row_number().over(window)).filter(
        col(row_num_col) <= n
    )
    return top_df if rank_col else top_df.drop(row_num_col)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, onto a possibly skewed ``df``.

    Adaptive query execution broadcasts ``lookup_df`` if it is small and otherwise splits the
    skewed partitions of ``df``. Splitting requires both join inputs to come directly from a
    shuffle, which the rebalance hint ensures when ``lookup_df`` is aggregated on the join keys.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow join input if small; otherwise rebalance it to allow a skew join.

    Unlike ``join_lookup``, this avoids shuffling the other side when ``lookup_df`` is small.
    """
    is_small = can_broadcast(lookup_df.sparkSession, row_count)
    return broadcast(lookup_df) if is_small else lookup_df.hint("rebalance")


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows fit within the broadcast threshold."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def get_sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds the rows per task when sorting ``row_count`` rows.

    Spark sizes tasks by compressed bytes, but bars need many times that space during a sort.
    """
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    min_partitions = min(
        row_count // _MIN_ROWS_PER_CORE, spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(row_count / max_task_rows), min_partitions, 1)


def ticker_join_condition(left: Column, right: Column) -> Column:
    """Build a ticker equality condition for a join that may be skewed.

    Spark does not split a skewed join whose partitioning a later window or aggregate relies on.
    Casting to binary hides that partitioning, so downstream operators cannot rely on it.
    """
    return left.cast("binary") == right.cast("binary")


def with_binary_search(
    df: DataFrame,
    output_col: str,
    upper_bound: int,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add the largest ``n`` from 1 to ``upper_bound`` satisfying ``predicate(n)``, or 0 if none.

    ``predicate`` must also hold for all smaller values. The binary search is unrolled into one
    projection per step, which keeps it within whole-stage codegen.
    """
    result_df = df.withColumn(output_col, lit(0))
    for power in reversed(range(upper_bound.bit_length())):
        probe = col(output_col) + 2**power
        step = when((probe <= upper_bound) & predicate(probe), probe).otherwise(
            col(output_col)
        )
        result_df = result_df.withColumn(output_col, step)
    return result_df
