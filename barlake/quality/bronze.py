"""Bronze maintenance: compaction, growth metrics and detection of late-arriving bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from barlake.functions.time import snapshot_day, to_micros
from barlake.operators.cleaning import deduplicate_bars, drop_null_keys
from barlake.operators.normalize import conform_bronze, with_raw_row
from barlake.operators.slices import Running, Slices
from barlake.sources.scratch import write_and_read

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def compact(raw: DataFrame, path: str) -> DataFrame:
    """Deduplicate ``raw`` into the new directory ``path``, keeping rows that can affect silver.

    Invalid first occurrences are kept because they take precedence over later duplicates. The
    written rows keep the columns of ``raw``. Returns ``rows_before`` and ``rows_after`` for each
    ticker and snapshot.
    """
    compacted = write_and_read(
        deduplicate_bars(with_raw_row(raw)).select("raw_row.*"), path
    )

    def count_rows(df: DataFrame, alias: str) -> DataFrame:
        return (
            conform_bronze(df)
            .groupBy("ticker", "snapshot")
            .agg(count("*").alias(alias))
        )

    before = count_rows(raw, "rows_before")
    after = count_rows(compacted, "rows_after")
    return before.join(after, ["ticker", "snapshot"], "left").fillna(0, "rows_after")


def growth(bronze: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct tickers and bars by snapshot day.

    Each day is aggregated into two small mergeable HyperLogLog sketches, so bars are never
    shuffled and the running totals process only one row per calendar day.
    """

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(value, _SKETCH_BITS)

    bar_hash = when(col("date").isNotNull(), xxhash64("ticker", "date"))
    daily_stats = bronze.groupBy("snapshot").agg(
        count("*").alias("rows"),
        build_sketch(xxhash64("ticker")).alias("tickers"),
        build_sketch(bar_hash).alias("bars"),
    )
    window = Window.orderBy("snapshot")
    estimates = (
        hll_sketch_estimate(hll_union_agg(name).over(window)).alias(f"{name}_to_date")
        for name in ("tickers", "bars")
    )
    return daily_stats.select(
        "snapshot", F.sum("rows").over(window).alias("rows_to_date"), *estimates
    )


def find_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Find bars that first arrived after an earlier snapshot had delivered a more recent bar.

    ``overtaken_in`` is the first such snapshot. ``days_late`` indicates the lookback window that
    downloads need to capture these bars.
    """

    def with_age(df: DataFrame) -> DataFrame:
        return df.withColumn("age", -to_micros(col("date")))

    keyed_bars = drop_null_keys(bronze)
    slices = Slices.plan(with_age(keyed_bars), order=("age",))
    arrivals = keyed_bars.groupBy("ticker", "date").agg(
        F.min("snapshot").alias("first_snapshot")
    )
    first_snapshot = col("first_snapshot")
    overtaken_in = col("overtaken_in")
    days_late = datediff(snapshot_day(first_snapshot), snapshot_day(overtaken_in))
    return (
        slices.running(
            with_age(arrivals), {"overtaken_in": Running.min(first_snapshot)}
        )
        .filter(overtaken_in < first_snapshot)
        .select(
            "ticker", "date", first_snapshot, overtaken_in, days_late.alias("days_late")
        )
    )
