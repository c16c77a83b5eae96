"""Calendar-aligned prices and returns, independent of a ticker's trading days."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
)

from barlake.functions.prices import change
from barlake.operators.series import daily_window

# Lookback periods supported by download requests.
LOOKBACKS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")


def fill_calendar(daily_bars: DataFrame) -> DataFrame:
    """Return one row per calendar day from each ticker's first bar to its last.

    Days without a bar, including weekends, get a forward-filled close and zero volume.
    ``age_days`` is the number of days since the latest bar.
    """
    day = col("date").cast("date")
    age_days = col("age_days")
    days_to_next = coalesce(datediff(lead(day).over(daily_window()), day), lit(1))
    return (
        daily_bars.withColumn("last_age", days_to_next - 1)
        .withColumn("age_days", explode(sequence(lit(0), "last_age")))
        .select(
            "ticker",
            date_add(day, age_days).alias("price_day"),
            "close",
            when(age_days == 0, col("volume")).otherwise(0).alias("volume"),
            "age_days",
        )
    )


def trailing_returns(
    daily_bars: DataFrame, lookbacks: Sequence[str] = LOOKBACKS
) -> DataFrame:
    """Compute each ticker's return over each lookback period, as of its latest bar.

    The base is the latest bar on or before the start of the period. If there is no such bar,
    the return is null.
    """
    ticker_window = Window.partitionBy("ticker")
    day = col("date").cast("date")

    def aggregate_period(lookback: str) -> Column:
        base_date = when(day <= _lookback_start(lookback), col("date"))
        return struct(
            lit(lookback).alias("lookback"),
            F.max("date").alias("as_of"),
            F.max(base_date).alias("base_date"),
            change(max_by("close", "date"), max_by("close", base_date)).alias(
                "period_return"
            ),
        )

    return (
        daily_bars.withColumns(
            {
                "first_day": F.min(day).over(ticker_window),
                "last_day": F.max(day).over(ticker_window),
            }
        )
        .groupBy("ticker")
        .agg(array(*map(aggregate_period, lookbacks)).alias("periods"))
        .select("ticker", inline("periods"))
    )


def _lookback_start(lookback: str) -> Column:
    last_day = col("last_day")
    if lookback == "max":
        return col("first_day")
    if lookback == "ytd":
        return date_sub(trunc(last_day, "year"), 1)
    match = re.fullmatch(r"(\d+)(d|mo|y)", lookback)
    if match is None:
        raise ValueError(f"Unknown look-back period: {lookback}")
    count, unit = int(match[1]), match[2]
    if unit == "d":
        return date_sub(last_day, count)
    return add_months(last_day, -count * (12 if unit == "y" else 1))
