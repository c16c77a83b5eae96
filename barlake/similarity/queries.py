"""Similarity queries on the daily returns of all tickers in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from barlake.market.index import get_plausible_returns
from barlake.operators.tickers import distinct_tickers
from barlake.similarity import correlation, factors, twins
from barlake.sources.inputs import Inputs


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five peers by correlation of daily returns."""
    return correlation.find_correlated_peers(
        get_plausible_returns(Inputs(spark, data_dir).daily_bars())
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers that are connected by high correlation, directly or transitively."""
    bars = Inputs(spark, data_dir).daily_bars()
    return correlation.find_correlation_clusters(
        get_plausible_returns(bars), distinct_tickers(bars)
    )


def approx_twin_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with near-identical returns, such as share classes and dual listings."""
    return twins.find_near_duplicate_listings(
        get_plausible_returns(Inputs(spark, data_dir).daily_bars())
    )


def return_principal_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the first principal component of daily returns."""
    return factors.compute_principal_component(
        get_plausible_returns(Inputs(spark, data_dir).daily_bars())
    )
