"""Exact medians of groups that are too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, median

from barlake.operators.slices import Slices


def large_group_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key, ignoring nulls.

    Large groups are range-partitioned by value. Row counts identify the ranges that contain the
    median, and only their distinct values are sorted. For even-sized groups, the two middle
    values are averaged. ``df`` is scanned several times, so materialize it first.
    """
    slices = Slices.plan(df, key, (value_col,))
    small_group_medians = (
        slices.short(df).groupBy(key).agg(median(value_col).alias(output_col))
    )
    if not slices.is_cut:
        return small_group_medians
    large_groups_df = slices.long(df).select(key, value_col)
    preceding_count = col("before")
    count = col("count")
    midpoint = col("half")
    contains_median = (preceding_count <= midpoint) & (
        preceding_count + count >= midpoint
    )

    window = Window.partitionBy(key)
    median_ranges_df = (
        slices.tag(large_groups_df)
        .groupBy(slices.parts)
        .agg(
            F.count("*").alias("count"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .withColumn("before", F.sum(count).over(window.orderBy("low")) - count)
        .withColumn("half", F.sum(count).over(window) / 2)
        .filter(contains_median)
        .groupBy(key, "half")
        .agg(
            F.min(preceding_count).alias("below"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    # Safe to broadcast: there is one row per sliced group, and Slices caps the number of those.
    return (
        large_groups_df.join(broadcast(median_ranges_df), key)
        .filter(col(value_col).between(col("low"), col("high")))
        .groupBy(key, "half", "below", value_col)
        .count()
        .withColumn(
            "before",
            col("below") + F.sum(count).over(window.orderBy(value_col)) - count,
        )
        .filter(contains_median)
        .groupBy(key)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias(output_col))
        .union(small_group_medians)
    )
