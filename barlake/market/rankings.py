"""Monthly ticker rankings over time: streaks, point-in-time ranks and momentum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from barlake.functions.columns import integer_divide
from barlake.functions.prices import open_to_close_return
from barlake.functions.time import month_number, month_start, snapshot_day, year_month
from barlake.operators.relational import top_n_per_group
from barlake.operators.slices import Slices
from barlake.operators.summaries import TOP_N, top_performers
from barlake.sources.scratch import materialize


def top_streaks(monthly_returns: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute each ticker's months in the top N, months ranked first and longest top-N streak.

    If several streaks tie for longest, ``streak_start`` refers to the earliest.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("year_month")
    streak_id = month_number(col("year_month")) - row_number().over(ticker_window)
    return (
        top_performers(monthly_returns, top_n, "place")
        .withColumn("streak", streak_id)
        .groupBy("ticker", "streak")
        .agg(
            count("*").alias("months"),
            count_if(col("place") == 1).alias("firsts"),
            F.min("year_month").alias("start"),
        )
        .groupBy("ticker")
        .agg(
            F.sum("months").alias("months_in_top"),
            F.sum("firsts").alias("months_first"),
            F.max("months").alias("longest_streak"),
            min_by("start", struct(-col("months"), "start")).alias("streak_start"),
        )
    )


def ranking_at_month_end(bars: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top performers as of each month end and their ranks after late-arriving data.

    A bar is available at month end if its snapshot date is in or before the bar's month.
    """

    def monthly_return(order_col: Column) -> Column:
        return open_to_close_return(
            min_by("open", order_col), max_by("close", order_col)
        )

    date = col("date")
    month = month_start(col("date"))
    is_available = month_start(snapshot_day(col("snapshot"))) <= month
    returns = materialize(
        bars.groupBy(month.alias("month"), "ticker").agg(
            monthly_return(when(is_available, date)).alias("return_then"),
            monthly_return(date).alias("return_final"),
        ),
        "monthly-returns",
    )
    top_tickers = top_n_per_group(
        returns.dropna(subset=["return_then"]),
        ["month"],
        [desc("return_then"), "ticker"],
        top_n,
        "rank_then",
    )
    # Compute each rank by counting the tickers at or above it, which avoids sorting each month.
    # There are only a few top tickers per month, so they are safe to broadcast.
    rank_key = struct((-col("return_final")).alias("loss"), "ticker")
    peers = returns.select("month", rank_key.alias("rival"))
    return (
        peers.join(broadcast(top_tickers), "month")
        .groupBy(top_tickers.columns)
        .agg(count_if(col("rival") <= rank_key).alias("rank_final"))
        .select(
            year_month(col("month")).alias("year_month"),
            "ticker",
            col("rank_then").cast("long"),
            "return_then",
            "rank_final",
            "return_final",
        )
    )


def momentum_quintiles(monthly_returns: DataFrame) -> DataFrame:
    """Group tickers into monthly return quintiles and compute each quintile's next-month return.

    Quintile 1 holds the lowest returns. Months with a non-positive opening price are excluded.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("year_month")
    month_index = month_number(col("year_month"))
    has_next_month = lead(month_index).over(ticker_window) == month_index + 1
    returns = materialize(
        monthly_returns.filter(col("open") > 0).select(
            "year_month",
            "ticker",
            "monthly_return",
            when(has_next_month, lead("monthly_return").over(ticker_window)).alias(
                "next_return"
            ),
        ),
        "monthly-returns",
    )
    slices = Slices.plan(returns, "year_month", ("monthly_return", "ticker"))
    returns_with_counts = slices.overall(slices.tag(returns), {"field": count("*")})
    quintile = 1 + integer_divide(5 * (col("place") - 1), col("field"))
    return (
        slices.numbered(returns_with_counts, "place")
        .groupBy("year_month", quintile.cast("int").alias("quintile"))
        .agg(
            count("*").alias("tickers"),
            avg("monthly_return").alias("mean_return"),
            count("next_return").alias("followed"),
            avg("next_return").alias("next_mean_return"),
        )
    )
