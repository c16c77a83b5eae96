"""Entry points that train and score the models on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from barlake.market.index import get_plausible_returns
from barlake.models import anomalies, forecasts, garch, regimes, segments
from barlake.sources.inputs import Inputs


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for each daily bar in the last 180 days."""
    return forecasts.forecast_next_bar_direction(Inputs(spark, data_dir).daily_bars())


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's volatility one month ahead for each of the last seven months."""
    return forecasts.forecast_monthly_volatility(Inputs(spark, data_dir).daily_bars())


def intraday_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each intraday bar in the last 72 hours."""
    return forecasts.forecast_next_bar_volume(
        *Inputs(spark, data_dir).intraday_series()
    )


def ticker_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return garch.fit_volatility_models(
        get_plausible_returns(Inputs(spark, data_dir).daily_bars())
    )


def ticker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five segments by return, volatility and trading volume."""
    return segments.segment_tickers(Inputs(spark, data_dir).daily_bars())


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trading day as calm or stressed from index returns and market breadth."""
    return regimes.market_regimes(Inputs(spark, data_dir).daily_bars())


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each intraday bar."""
    return anomalies.anomaly_scores(*Inputs(spark, data_dir).intraday_series())
