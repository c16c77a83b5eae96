"""Track the provider's revisions to daily bars across snapshots.

A ticker has one snapshot and one daily bar per day, so after deduplication the number of
calendar days bounds the size of every window and median in this module.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    median,
    product,
    row_number,
    struct,
    when,
)

from barlake.functions.columns import nan_to_null
from barlake.functions.prices import OHLCV_COLUMNS, PRICE_COLUMNS, change
from barlake.functions.time import snapshot_day
from barlake.operators.cleaning import clean_bars, drop_null_keys
from barlake.operators.relational import top_n_per_group
from barlake.operators.series import daily_window


def revision_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every bar across snapshots, including invalid bars.

    A version spans successive snapshots with the same prices and volume; ``copies`` counts
    those snapshots. ``valid_to`` is null for the current version.
    """
    bar_window = Window.partitionBy("ticker", "date")
    ordered_window = bar_window.orderBy("snapshot")
    ohlcv = struct(*OHLCV_COLUMNS)
    snapshot_bars = _deduplicate_within_snapshots(bronze).withColumns(
        {name: nan_to_null(col(name)) for name in PRICE_COLUMNS}
    )
    version_starts = snapshot_bars.withColumns(
        {
            "repeats": ohlcv.eqNullSafe(lag(ohlcv).over(ordered_window)),
            "copy_no": row_number().over(ordered_window),
            "all_copies": count("*").over(bar_window),
        }
    ).filter(~col("repeats"))
    next_version_start = coalesce(
        lead("copy_no").over(ordered_window), col("all_copies") + 1
    )
    return version_starts.select(
        "ticker",
        "date",
        row_number().over(ordered_window).alias("version_no"),
        *OHLCV_COLUMNS,
        col("snapshot").alias("valid_from"),
        lead("snapshot").over(ordered_window).alias("valid_to"),
        (next_version_start - col("copy_no")).alias("copies"),
    )


def detect_restatements(bronze: DataFrame) -> DataFrame:
    """Compare the closes in each snapshot with those in the ticker's previous snapshot.

    ``price_ratio`` is the median ratio of new to old close on overlapping dates: 1 unless a split
    or dividend rescaled history. ``settled_ratio`` excludes dates on or after the older snapshot's
    date, because those bars may not have been final.
    """
    bar_window = Window.partitionBy("ticker", "date").orderBy("snapshot")
    close = col("close")
    old_close = col("old_close")
    is_final = col("date").cast("date") < snapshot_day(col("old_snapshot"))
    overlap_stats = (
        _deduplicate_within_snapshots(bronze)
        .filter(nan_to_null(close) > 0)
        .withColumn("old_close", lag("close").over(bar_window))
        .withColumn("old_snapshot", lag("snapshot").over(bar_window))
        .groupBy("ticker", "snapshot", "old_snapshot")
        .agg(
            count("*").alias("bars"),
            count_if(close != old_close).alias("changed"),
            median(close / old_close).alias("ratio"),
            median(when(is_final, close / old_close)).alias("settled"),
        )
    )
    previous_snapshot = lag("snapshot").over(
        Window.partitionBy("ticker").orderBy("snapshot")
    )
    snapshot_pairs = (
        bronze.select("ticker", "snapshot")
        .distinct()
        .withColumn("previous_snapshot", previous_snapshot)
        .dropna(subset=["previous_snapshot"])
    )
    in_previous_snapshot = col("old_snapshot").eqNullSafe(col("previous_snapshot"))
    return (
        snapshot_pairs.join(overlap_stats, ["ticker", "snapshot"], "left")
        .groupBy("ticker", "snapshot", "previous_snapshot")
        .agg(
            F.sum(when(in_previous_snapshot, col("bars"))).alias("shared_bars"),
            F.sum(when(in_previous_snapshot, col("changed"))).alias("changed_bars"),
            F.sum(when(~in_previous_snapshot, col("bars"))).alias("new_bars"),
            F.max(when(in_previous_snapshot, col("ratio"))).alias("price_ratio"),
            F.max(when(in_previous_snapshot, col("settled"))).alias("settled_ratio"),
        )
        .fillna(0, ["shared_bars", "changed_bars", "new_bars"])
    )


def rebase_history(bronze: DataFrame) -> DataFrame:
    """Back-adjust clean closes to the price basis of each ticker's latest snapshot.

    Silver keeps the first version of each bar, so a split between two snapshots causes a spurious
    return. ``factor``, the cumulative product of adjustments since the bar's snapshot, removes it.
    """
    cumulative_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("previous_snapshot"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    adjustment_factors = detect_restatements(bronze).select(
        "ticker",
        col("previous_snapshot").alias("snapshot"),
        product(coalesce("settled_ratio", lit(1.0)))
        .over(cumulative_window)
        .alias("factor"),
    )
    rebased_close = col("rebased_close")
    return (
        clean_bars(bronze)
        .join(adjustment_factors, ["ticker", "snapshot"], "left")
        .select("ticker", "date", "close", coalesce("factor", lit(1.0)).alias("factor"))
        .withColumn("rebased_close", col("close") * col("factor"))
        .withColumn(
            "rebased_return",
            change(rebased_close, lag(rebased_close).over(daily_window())),
        )
    )


def _deduplicate_within_snapshots(bronze: DataFrame) -> DataFrame:
    """Drop rows with null keys and keep the first row per ticker, date and snapshot."""
    return top_n_per_group(
        drop_null_keys(bronze), ["ticker", "date", "snapshot"], ["row_pos"]
    )
