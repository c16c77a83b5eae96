"""Quarantine and reconciliation of the rows that cleaning silently drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from barlake.functions.prices import is_complete, is_plausible, is_valid_bar
from barlake.operators.cleaning import ARRIVAL_COLUMNS
from barlake.operators.normalize import with_raw_row
from barlake.operators.tickers import with_listed_flag


def rejection_reason() -> Column:
    """Return the first validation check that a row fails, or null if it passes them all."""
    return (
        when(col("date").isNull(), "no_time")
        .when(~is_complete(), "missing_value")
        .when(col("close") <= 0, "bad_close")
        .when(col("volume") < 0, "bad_volume")
    )


def quarantine(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw rows, write the results and read them back as ``(accepted, rejected)``.

    Validation covers the earliest copy of each bar and all rows without a timestamp. A single
    write stores them, with their raw columns, in the ``verdict=accepted`` or ``verdict=rejected``
    partition under ``path``, which must not exist yet. Rejected rows have a ``reason``, and
    ``hides_valid_copy`` indicates whether a later duplicate of the bar would have passed.
    """
    arrival_order = struct(*ARRIVAL_COLUMNS)
    has_timestamp = col("date").isNotNull()
    earliest_row = min_by(
        struct("raw_row", rejection_reason().alias("reason")), arrival_order
    )
    is_rejected = col("first.reason").isNotNull()
    classified = (
        with_raw_row(raw)
        .groupBy("ticker", "date", when(~has_timestamp, arrival_order))
        .agg(
            earliest_row.alias("first"),
            F.max(has_timestamp & is_valid_bar()).alias("any_valid"),
        )
        .select(
            "first.raw_row.*",
            "first.reason",
            (is_rejected & col("any_valid")).alias("hides_valid_copy"),
            when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
        )
    )
    classified.write.partitionBy("verdict").parquet(path)
    stored = raw.sparkSession.read.schema(classified.schema).parquet(path)
    return (
        stored.filter(col("verdict") == "accepted").drop(
            "verdict", "reason", "hides_valid_copy"
        ),
        stored.filter(col("verdict") == "rejected").drop("verdict"),
    )


def reconcile(bronze: DataFrame, tickers: DataFrame) -> DataFrame:
    """Break down each ticker's ``raw_rows`` count by bronze-to-silver outcome."""
    outcome = (
        when(~is_complete(), "incomplete")
        .when(~is_plausible(), "invalid")
        .otherwise("silver")
    )
    bars = bronze.groupBy("ticker", "date").agg(
        F.count("*").alias("copies"),
        min_by(outcome, struct(*ARRIVAL_COLUMNS)).alias("fate"),
    )
    has_timestamp = col("date").isNotNull()
    copy_count = col("copies")
    outcome_counts = {
        "no_time_rows": F.sum(when(has_timestamp, 0).otherwise(copy_count)),
        "superseded_rows": F.sum(when(has_timestamp, copy_count - 1).otherwise(0)),
        **{
            f"{name}_rows": count_if(has_timestamp & (col("fate") == name))
            for name in ("incomplete", "invalid", "silver")
        },
    }
    totals = bars.groupBy("ticker").agg(
        F.sum(copy_count).alias("raw_rows"),
        *(count.alias(name) for name, count in outcome_counts.items()),
    )
    is_listed = col("listed")
    return with_listed_flag(totals, tickers).select(
        "ticker",
        "raw_rows",
        when(is_listed, 0).otherwise(col("raw_rows")).alias("unlisted_rows"),
        *(
            when(is_listed, col(name)).otherwise(0).alias(name)
            for name in outcome_counts
        ),
    )
