"""Filter and join data by ticker list. Matching is exact, including case and whitespace."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barlake.operators.relational import (
    MAX_KEYS_IN_FILTER,
    can_broadcast,
    ticker_join_condition,
)


def to_ticker_df(spark: SparkSession, tickers: DataFrame | Iterable[str]) -> DataFrame:
    """Convert a DataFrame or an iterable of strings to a DataFrame of non-null tickers."""
    if isinstance(tickers, str):
        raise TypeError("Give tickers as a list or a DataFrame, not as one string")
    if not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame(
            pa.table({"ticker": pa.array(tickers, pa.string())})
        )
    return tickers.select("ticker").dropna()


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in ``df``."""
    return df.select("ticker").dropna().distinct()


def restrict_to_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter ``df`` to the listed tickers.

    The list grows with the market, so it is counted first to choose a join strategy.
    """
    filtered = try_restrict_without_shuffle(df, tickers)
    return (
        _join_tickers(df, tickers, "rebalance", "left_semi")
        if filtered is None
        else filtered
    )


def try_restrict_without_shuffle(df: DataFrame, tickers: DataFrame) -> DataFrame | None:
    """Filter ``df`` to the listed tickers, or return None if that requires shuffling ``df``.

    If the list is too large to broadcast, the unlisted tickers may still be few enough for a
    broadcast anti join.
    """
    listed = tickers.select("ticker")
    ticker_count = listed.count()
    if ticker_count <= MAX_KEYS_IN_FILTER:
        return df.filter(col("ticker").isin([ticker for (ticker,) in listed.collect()]))
    if can_broadcast(tickers.sparkSession, ticker_count):
        return _join_tickers(df, listed, "broadcast", "left_semi")
    unlisted = find_missing_tickers(df, listed)
    if not df.isStreaming and can_broadcast(tickers.sparkSession, unlisted.count()):
        return _join_tickers(
            df.filter(col("ticker").isNotNull()), unlisted, "broadcast", "left_anti"
        )
    return None


def with_listed_flag(totals: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column to a DataFrame with one or a few rows per ticker."""
    flags = distinct_tickers(tickers).withColumn("listed", lit(True))
    return totals.join(flags, "ticker", "left").fillna(False, "listed")


def find_missing_tickers(tickers: DataFrame, df: DataFrame) -> DataFrame:
    """Return the listed tickers that are missing from ``df``."""
    return distinct_tickers(tickers).join(distinct_tickers(df), "ticker", "left_anti")


def find_missing_tickers_by_layer(
    tickers: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a ``(ticker, layer)`` row for each listed ticker missing from each layer."""
    missing_dfs = (
        find_missing_tickers(tickers, df).withColumn("layer", lit(layer))
        for layer, df in layers.items()
    )
    return reduce(DataFrame.union, missing_dfs)


def _join_tickers(df: DataFrame, tickers: DataFrame, hint: str, how: str) -> DataFrame:
    listed = tickers.select(col("ticker").alias("_listed")).hint(hint)
    return df.join(listed, ticker_join_condition(col("ticker"), col("_listed")), how)
