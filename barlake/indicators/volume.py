"""Volume indicators: VWAP and unusual volume detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, try_divide

from barlake.operators.series import bar_return, daily_window
from barlake.operators.slices import Running, Slices


def running_vwap(bars: DataFrame, slices: Slices) -> DataFrame:
    """Compute cumulative volume and typical-price VWAP for each bar, resetting every UTC day."""
    volume = col("volume")
    turnover = volume * (col("high") + col("low") + col("close")) / 3
    running_totals = slices.running(
        bars.select("ticker", "date", "volume", turnover.alias("turnover")).withColumn(
            "day", col("date").cast("date")
        ),
        {
            "day_volume": Running.sum(volume),
            "day_turnover": Running.sum(col("turnover")),
        },
        restart=["day"],
    )
    vwap = try_divide("day_turnover", "day_volume")
    return running_totals.select("ticker", "date", "day_volume", vwap.alias("vwap"))


def unusual_volume(
    daily_bars: DataFrame, length: int = 30, multiplier: int = 3
) -> DataFrame:
    """Find bars with over ``multiplier`` times the mean volume of the previous ``length`` bars.

    Volumes are summed and compared as decimals, so the comparison is exact and cannot overflow.
    """
    window = daily_window()
    volume = col("volume").cast("decimal(19, 0)")
    prefix_sum = col("earlier_volume")
    rolling_sum = col("recent_volume")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    baseline = rolling_sum.cast("double") / length
    return (
        daily_bars.withColumns(
            {
                "earlier_volume": F.sum(volume).over(cumulative) - volume,
                "change": bar_return(window),
            }
        )
        .withColumn("recent_volume", prefix_sum - lag(prefix_sum, length).over(window))
        .filter((rolling_sum > 0) & (volume * length > rolling_sum * multiplier))
        .select(
            "ticker",
            "date",
            "volume",
            baseline.alias("baseline_volume"),
            (col("volume") / baseline).alias("volume_ratio"),
            col("change").alias("daily_return"),
        )
    )
