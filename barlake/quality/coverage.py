"""Completeness and freshness checks for each ticker's daily history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lag, row_number

from barlake.functions.prices import is_valid_bar
from barlake.functions.time import weekdays_between
from barlake.operators.cleaning import clean_bars, deduplicate_bars
from barlake.operators.series import bar_return, daily_window
from barlake.operators.tickers import distinct_tickers, restrict_to_tickers
from barlake.sources.scratch import materialize


def compute_freshness(bronze: DataFrame, tickers: DataFrame) -> DataFrame:
    """Summarise each listed ticker's clean history and its lag in days behind the freshest one."""
    listed_bars = restrict_to_tickers(bronze, tickers)
    date_ranges = (
        clean_bars(listed_bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    date_ranges = materialize(date_ranges, "history-spans")
    last_day = col("last_date").cast("date")
    days_behind = datediff(date_ranges.agg(F.max(last_day)).scalar(), last_day)
    snapshot_stats = listed_bars.groupBy("ticker").agg(
        count_distinct("snapshot").alias("snapshot_count"),
        F.max("snapshot").alias("last_snapshot"),
    )
    return (
        distinct_tickers(tickers)
        .join(date_ranges.withColumn("days_behind", days_behind), "ticker", "left")
        .join(snapshot_stats, "ticker", "left")
        .fillna(0, ["bar_count", "snapshot_count"])
    )


def find_trading_gaps(bronze: DataFrame) -> DataFrame:
    """Find pairs of consecutive clean daily bars with at least one weekday between them.

    There is no holiday calendar, so holidays count as missing. ``rejected_days`` counts the
    dates in the gap that exist in bronze but were rejected during cleaning.
    """
    window = daily_window()
    deduplicated = deduplicate_bars(bronze.withColumn("usable", is_valid_bar()))
    valid_bars = deduplicated.withColumn(
        "delivery_no", row_number().over(window)
    ).filter("usable")
    date_before = lag("date").over(window)
    date_after = col("date")
    rejected_days = col("delivery_no") - lag("delivery_no").over(window) - 1
    return valid_bars.select(
        "ticker",
        date_before.alias("date_before"),
        date_after.alias("date_after"),
        weekdays_between(date_before.cast("date"), date_after.cast("date")).alias(
            "missing_weekdays"
        ),
        rejected_days.cast("long").alias("rejected_days"),
        bar_return(window).alias("gap_return"),
    ).filter(col("missing_weekdays") > 0)
