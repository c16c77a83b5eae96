"""Compute running totals over ordered rows that span multiple partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from barlake.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum of each expression in ``value_cols``, named by its key.

    Sums are grouped by the ``within`` columns, which must be non-null, and ``order_by`` must be
    unique within a group. Rows are range-partitioned to spread skewed groups across tasks. Each
    partition computes local running sums and adds an offset from the preceding partitions' totals
    (one row per task). The partitioned data is materialized because range boundaries are sampled.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    keys = [*within, "_range"]
    frame_start = Window.unboundedPreceding
    preceding_window = (
        Window.partitionBy(*within).orderBy("_range").rowsBetween(frame_start, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(frame_start, Window.currentRow)
    )
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in value_cols.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in value_cols
            }
        )
    )
    totals = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in value_cols.items()
    }
    return partitioned_df.join(offsets, keys).withColumns(totals).drop("_range")
