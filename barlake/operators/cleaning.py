"""Deduplicate and validate overlapping raw snapshots into one bar per ticker and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan

from barlake.functions.prices import is_complete, is_plausible, is_valid_bar
from barlake.operators.batches import Batches, map_batches, group_start_mask
from barlake.operators.relational import top_n_per_group

BAR_KEY = ("ticker", "date")

# Sort key that orders duplicate bars by arrival.
ARRIVAL_COLUMNS = ("snapshot", "row_pos")


def get_latest_snapshot(bronze: DataFrame) -> str | None:
    """Return the maximum snapshot name, or None if ``bronze`` is empty. Triggers a Spark job."""
    return bronze.agg(F.max("snapshot")).first()[0]


def drop_null_keys(bronze: DataFrame) -> DataFrame:
    """Drop rows with a null ``ticker`` or ``date``."""
    return bronze.filter(col("ticker").isNotNull() & col("date").isNotNull())


def deduplicate_bars(bronze: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Keep the earliest-arriving record for each bar, whether or not it is valid.

    ``key`` may include columns derived from ticker and timestamp, to avoid a shuffle when the
    input is already partitioned by them.
    """
    return top_n_per_group(drop_null_keys(bronze), key, ARRIVAL_COLUMNS)


def deduplicate_within_partitions(bronze: DataFrame) -> DataFrame:
    """Drop most later-arriving duplicates within each partition, without a shuffle.

    Spark does this automatically before a shuffle by bar key, but not before a shuffle by series.
    """

    def keep_first_per_key(batches: Batches) -> Batches:
        return (batch.filter(group_start_mask(batch, BAR_KEY)) for batch in batches)

    sorted_df = drop_null_keys(bronze).sortWithinPartitions(*BAR_KEY, *ARRIVAL_COLUMNS)
    return map_batches(sorted_df, keep_first_per_key, bronze.schema)


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Drop bars that are missing any OHLCV value."""
    return bars.filter(is_complete())


def drop_implausible(bars: DataFrame) -> DataFrame:
    """Keep only bars with a positive close and a non-negative volume."""
    return bars.filter(is_plausible() & ~isnan("close"))


def clean_bars(bronze: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Keep the earliest record for each bar, then drop invalid records.

    Deduplication runs before validation, so stored history never changes. The trade-off is that
    an invalid first record masks a valid later one, and a stock split between snapshots appears
    as a spurious return. ``barlake.quality`` measures both effects.
    """
    # Compute the validity flag before the shuffle so Spark can prune unused price columns.
    flagged_df = bronze.withColumn("_usable", is_valid_bar())
    return deduplicate_bars(flagged_df, key).filter("_usable").drop("_usable")
