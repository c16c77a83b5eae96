"""Line bars up with a benchmark whose own bars fall at other times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from barlake.operators.slices import ALL_TICKERS_COL, Running, Slices, with_global_key


def most_active_ticker(bars: DataFrame) -> str | None:
    """The ticker with the most bars, ties going by ticker; None without any bar. Runs a job."""
    busiest = bars.groupBy("ticker").count().orderBy(desc("count"), "ticker").first()
    return None if busiest is None else busiest["ticker"]


def relative_prices(bars: DataFrame, benchmark: str | None) -> DataFrame:
    """Every other ticker's closes with the benchmark's latest close at that moment, however old.

    This is an as-of join. All bars go on one time line, the benchmark first at equal times,
    and its price is carried forward along the slices of that line. So nothing is paired up and
    the benchmark, the longest series of all, is not broadcast. Pass stored bars.
    """
    follows = (col("ticker") != benchmark).alias("follows")
    line = with_global_key(bars.select("ticker", "date", "close", follows))
    slices = Slices.plan(line, ALL_TICKERS_COL, ("date", "follows", "ticker"))
    latest = {
        f"benchmark_{name}": Running.latest(when(~col("follows"), col(name)))
        for name in ("date", "close")
    }
    return (
        slices.running(line, latest)
        .filter("follows")
        .select("ticker", "date", "close", *latest)
        .withColumn("relative_price", col("close") / col("benchmark_close"))
    )
