"""Test the models on held-out rows and on synthetic data with known ground truth."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from barlake.models import forecasts, queries
from barlake.models.anomalies import anomaly_scores
from barlake.models.garch import fit_volatility_models
from barlake.models.linear import (
    LinearModel,
    fit_linear_regression,
    fit_logistic_regression,
)
from barlake.models.regimes import market_regimes
from barlake.models.segments import FEATURES, segment_tickers
from barlake.operators.slices import Slices
from barlake.sources.inputs import Inputs
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import (
    DAY,
    START,
    bronze,
    copy,
    make_df,
    make_returns_df,
    make_bar_series,
)
from tests.support import assert_same_rows, rows, get_sample_data_dir

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def sample(spark):
    return Inputs(spark, get_sample_data_dir("sf0.01"))


def prices_from_returns(returns):
    return 100 * np.cumprod(1 + returns, axis=-1)


def area_under_curve(labels, scores):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def add_noise_after(bars, cutoff, column):
    """Return ``bars`` with multiplicative noise in ``column`` at or after ``cutoff``."""
    noise = when(
        col("date") >= lit(cutoff).cast("timestamp_ntz"), F.hash("date") % 5 + 6
    )
    return bars.withColumn(column, col(column) * coalesce(noise, lit(1)))


@pytest.mark.parametrize("carry_over", [0.3, -0.3], ids=["trending", "reverting"])
def test_direction_forecast_learns_autocorrelation(spark, carry_over):
    shocks = np.random.default_rng(0).normal(0, 0.01, (20, 401))
    closes = prices_from_returns(shocks[:, 1:] + carry_over * shocks[:, :-1])
    bars = make_bar_series(spark, {f"T{n}": row for n, row in enumerate(closes)})
    scored = forecasts.forecast_next_bar_direction(bars).toPandas()
    assert len(scored) == 20 * 179
    assert scored["went_up"].sum() == (np.diff(closes[:, -180:]) > 0).sum()
    assert scored["up_probability"].between(0, 1).all()
    assert area_under_curve(scored["went_up"], scored["up_probability"]) > 0.6


def test_regression_fits_small_samples_and_warns_on_empty_input(spark, caplog):
    def make_train_df(*pairs):
        return make_df(spark, "x double, label double", pairs)

    prior = LinearModel({"x": -1.0})
    model = fit_linear_regression(make_train_df((0, 1), (1, 3), (2, 5)), ["x"], prior)
    assert (model.weights["x"], model.intercept) == pytest.approx((2, 1), abs=0.01)
    assert fit_linear_regression(make_train_df((1, 4)), ["x"], prior).intercept == 4
    assert (
        fit_logistic_regression(make_train_df((-1, 0), (1, 1)), ["x"]).weights["x"] > 1
    )
    assert not caplog.records
    assert (
        fit_linear_regression(make_train_df(), ["x"], prior) == prior
        and "No labelled row" in caplog.text
    )


def test_direction_forecast_has_no_lookahead_bias(sample):
    bars = sample.daily_bars()
    before_cutoff = "date < TIMESTAMP_NTZ '2025-08-01 00:00:00'"
    noisy_bars = add_noise_after(bars, "2025-08-01", "close")
    assert_same_rows(
        forecasts.forecast_next_bar_direction(noisy_bars)
        .where(before_cutoff)
        .drop("went_up"),
        forecasts.forecast_next_bar_direction(bars)
        .where(before_cutoff)
        .drop("went_up"),
    )


def test_volatility_forecast_beats_naive_baseline_without_lookahead(sample):
    bars = sample.daily_bars()
    forecast = forecasts.forecast_monthly_volatility(bars)
    scored = forecast.toPandas()

    def clipped_mae(column):
        return (scored[column] - scored["volatility"]).abs().clip(upper=0.05).mean()

    # The seventh month has only three days of data, too few to compute volatility.
    assert set(scored["year_month"]) == {f"2025-0{month}" for month in range(4, 10)}
    assert (scored["forecast"] >= 0).all()
    assert clipped_mae("forecast") < 0.9 * clipped_mae("previous_volatility")
    noisy_forecast = forecasts.forecast_monthly_volatility(
        add_noise_after(bars, "2025-07-01", "close")
    )
    assert_same_rows(
        noisy_forecast.where("year_month <= '2025-07'").drop("volatility"),
        forecast.where("year_month <= '2025-07'").drop("volatility"),
    )


def test_volume_forecast_beats_naive_baseline_without_lookahead(sample):
    bars, slices = sample.intraday_series()
    forecast = forecasts.forecast_next_bar_volume(bars, slices)
    history = bars.select("ticker", "date", "volume").toPandas().sort_values("date")
    history["previous"] = history.groupby("ticker")["volume"].shift()
    holdout = history[history["date"] > history["date"].max() - 3 * DAY].dropna()
    scored = holdout.merge(forecast.toPandas(), how="outer")

    def log_mae(column):
        return (np.log1p(scored[column]) - np.log1p(scored["volume"])).abs().mean()

    assert len(scored) == len(holdout) and (scored["forecast"] >= 0).all()
    assert log_mae("forecast") < 0.85 * log_mae("previous")
    date_filter = "date <= TIMESTAMP_NTZ '2025-10-02 15:00:00'"
    noisy_bars = add_noise_after(bars, "2025-10-02 15:00", "volume")
    noisy_forecast = forecasts.forecast_next_bar_volume(noisy_bars, slices)
    assert_same_rows(
        noisy_forecast.where(date_filter).drop("volume"),
        forecast.where(date_filter).drop("volume"),
    )


def reference_garch(returns, alpha, beta):
    """Compute the log-likelihood and next volatility by direct recursion, vectorized over parameters."""
    squared_residuals = (returns - returns.mean()) ** 2
    long_run_variance = squared_residuals.mean()
    variance, log_likelihood = long_run_variance, 0
    for squared_residual in squared_residuals:
        log_likelihood -= (np.log(variance) + squared_residual / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_residual
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_log_likelihood_matches_grid_search(spark):
    rng = np.random.default_rng(0)

    def simulate(alpha, beta):
        variance = 1.0
        for shock in rng.standard_t(5, 600) * 0.77:
            yield 0.01 * shock * variance**0.5
            variance = 1 - alpha - beta + (alpha * shock**2 + beta) * variance

    true_params = [(0.1, 0.85), (0.03, 0.96), (0.5, 0.0), (0.0, 0.0)]
    matrix = pd.DataFrame(
        {str(params): list(simulate(*params)) for params in true_params}
    )
    matrix["freezes"] = matrix.iloc[:, 0].mask(matrix.index // 100 == 2, 0)
    degenerate_series = {"flat": 0.01, "short": matrix.iloc[:249, 0]}
    fits = rows(
        fit_volatility_models(
            make_returns_df(spark, matrix.assign(**degenerate_series))
        )
    )
    assert {fit[0] for fit in fits} == set(matrix)
    persistence, share = np.meshgrid(
        1 - np.geomspace(1, 0.001, 120), np.linspace(0, 1, 120) ** 2
    )
    for ticker, count, alpha, beta, *results in fits:
        returns = matrix[ticker].to_numpy()
        assert count == 600 and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert results == pytest.approx(reference_garch(returns, alpha, beta))
        assert (
            results[0]
            > reference_garch(returns, persistence * share, persistence * (1 - share))[
                0
            ].max()
            - 0.2
        )


def test_segmentation_recovers_imbalanced_clusters(spark):
    rng = np.random.default_rng(0)
    clusters = {
        "quiet": (60, 0, 0.005, 10**3),
        "liquid": (20, 0, 0.005, 10**8),
        "wild": (6, 0, 0.08, 10**3),
        "rising": (3, 0.03, 0.005, 10**3),
        "falling": (1, -0.04, 0.005, 10**3),
    }
    records = [
        copy(f"{label} {member}", START + day * DAY, close, volume=volume)
        for label, (member_count, drift, volatility, volume) in clusters.items()
        for member in range(member_count)
        for day, close in enumerate(
            prices_from_returns(
                drift + volatility * rng.uniform(0.95, 1) * (-1) ** np.arange(71)
            )
        )
    ]
    segments = segment_tickers(
        bronze(spark, [*records, copy("short", START, 1)])
    ).toPandas()
    assert list(segments) == ["ticker", *FEATURES, "segment"]
    labels_by_segment = (
        segments["ticker"].str.split().str[0].groupby(segments["segment"]).agg(list)
    )
    assert sorted(labels_by_segment) == [
        [label] * clusters[label][0] for label in sorted(clusters)
    ]


def test_regimes_detect_high_volatility_period(spark):
    rng = np.random.default_rng(0)
    is_volatile = np.arange(400) // 80 == 2
    market_returns = rng.normal(0, np.where(is_volatile, 0.03, 0.005))
    closes = prices_from_returns(market_returns + rng.normal(0, 0.01, (20, 400)))
    regimes = market_regimes(
        make_bar_series(spark, {f"T{n}": row for n, row in enumerate(closes)})
    )
    is_stressed = np.array(
        [regime == "stressed" for _, regime in rows(regimes, "date", "regime")]
    )
    assert (
        is_stressed[is_volatile].mean() > 0.9 and is_stressed[~is_volatile].mean() < 0.1
    )


def test_regimes_are_fitted_for_short_history_and_unknown_for_constant_prices(spark):
    returns = np.r_[0, np.linspace(0.001, 0.002, 12), np.linspace(0.05, 0.06, 6)]
    short_regimes = market_regimes(
        make_bar_series(spark, {"AAA": prices_from_returns(returns)}), recent_days=1
    )
    expected = ["unknown", *["calm"] * 12, *["stressed"] * 6]
    assert [regime for _, regime in rows(short_regimes, "date", "regime")] == expected
    flat_regimes = market_regimes(make_bar_series(spark, {"AAA": [5] * 40}))
    assert (
        rows(flat_regimes, "regime", "stress_probability") == [("unknown", None)] * 40
    )


def test_every_edge_case_day_with_signals_has_a_regime(spark, awkward_data):
    regimes = queries.market_regimes(spark, awkward_data).toPandas()
    has_signals = regimes["herding"].notna()
    assert (
        has_signals.any()
        and regimes["stress_probability"][has_signals].between(0, 1).all()
    )
    assert ((regimes["regime"] == "unknown") == ~has_signals).all()


def test_anomaly_scores_flag_outliers_that_pass_validation(spark):
    rng = np.random.default_rng(0)
    records = []
    for ticker, volatility, volume in [("CALM", 0.001, 10**6), ("WILD", 0.02, 10**2)]:
        closes = prices_from_returns(rng.normal(0, volatility, 600))
        for index, (open_price, close) in enumerate(zip(closes, closes[1:])):
            wick = close * abs(rng.normal(0, volatility))
            high_low = {
                "high": max(open_price, close) + wick,
                "low": min(open_price, close) - wick,
            }
            bar_volume = int(volume * rng.lognormal(0, 0.3))
            timestamp = START + index * MINUTE
            records.append(
                copy(
                    ticker,
                    timestamp,
                    close,
                    open=open_price,
                    volume=bar_volume,
                    **high_low,
                )
            )
    records[100]["high"] *= 1.04
    records[200]["volume"] = 100
    scores = anomaly_scores(bronze(spark, records), Slices())
    assert scores.count() == len(records)
    assert rows(scores.where("is_anomaly"), "ticker", "date", "main_cause") == [
        ("CALM", START + 100 * MINUTE, "range"),
        ("CALM", START + 200 * MINUTE, "volume"),
    ]


@pytest.fixture(scope="module")
def frozen_market(tmp_path_factory):
    """Write tables containing a single ticker with a constant price."""
    tables = {
        name: [row for row in table if row.get("ticker") == "FLAT"]
        for name, table in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("frozen"), tables)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("tables", ["awkward_data", "frozen_market"])
@pytest.mark.parametrize(
    "query, output",
    [
        (queries.next_bar_direction, "up_probability"),
        (queries.volatility_forecast, "forecast"),
        (queries.intraday_volume_forecast, "forecast"),
        (queries.ticker_volatility_models, "next_volatility"),
        (queries.ticker_segments, "segment"),
        (queries.bar_anomaly_scores, "anomaly_score"),
    ],
)
def test_outputs_stay_finite_on_degenerate_data(spark, request, tables, query, output):
    values = query(spark, request.getfixturevalue(tables)).toArrow()[output].to_numpy()
    assert len(values) or tables == "frozen_market"
    assert np.isfinite(values).all() and (values >= 0).all()
