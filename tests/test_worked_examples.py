"""Tests that compare query results on small synthetic datasets with hand-calculated values."""

import numpy as np
import pytest

from barlake.indicators import queries as indicators
from barlake.market import queries as market
from barlake.operators import steps
from barlake.quality import queries as quality
from tests.awkward_tables import write_tables
from tests.builders import DAY, START, copy
from tests.support import rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, bars, *columns):
        records = [
            {"row_pos": n, "datetime": row["date"], **row} for n, row in enumerate(bars)
        ]
        tables = dict.fromkeys(
            ["bronze_daily", "bronze_intraday", "watchlist"], records
        )
        return rows(query(spark, write_tables(tmp_path, tables)), *columns)

    return run_query


def days(ticker, closes, snapshot="20240301"):
    return [
        copy(ticker, START + n * DAY, close, snapshot) for n, close in enumerate(closes)
    ]


def approx_rows(*expected):
    return [pytest.approx(row, abs=1e-9) for row in expected]


def test_ema_and_macd_after_price_jump(run):
    # The price jumps by 351 = 13 * 27. The smoothing factors are 2/13 and 2/27 for the EMAs
    # and 1/5 for the signal line.
    actual = run(indicators.ema_macd, days("A", [100, 451, 180]))
    assert [row[2:] for row in actual] == approx_rows(
        (100, 100, 0, 0), (154, 126, 28, 5.6), (158, 130, 28, 10.08)
    )


def test_rsi_and_atr(run):
    # Seven gains of 3 and seven losses of 1, then a gain of 16. Every bar has high == low == close.
    closes = np.cumsum([100, *[3, -1] * 7, 16]).tolist()
    bars = [
        {**bar, "high": bar["close"], "low": bar["close"]} for bar in days("A", closes)
    ]
    actual = [row[2:] for row in run(indicators.rsi_atr, bars)]
    assert actual == approx_rows(*[(None, None)] * 14, (75, 2), (100 * 35.5 / 42, 3))


def test_beta_of_tickers_with_scaled_market_returns(run):
    market_returns = np.r_[0, [0.01, -0.02, 0.03] * 10]
    bars = days("DOUBLE", np.cumprod(1 + 2 * market_returns + 0.001))
    bars += days("SINGLE", np.cumprod(1 + market_returns - 0.001)) + days(
        "STILL", [5] * 31
    )
    assert run(market.market_beta, bars) == approx_rows(
        ("DOUBLE", 30, 2, 0.001, 1),
        ("SINGLE", 30, 1, -0.001, 1),
        ("STILL", 30, 0, 0, None),
    )


def test_quintiles_of_seven_tickers(run):
    # Ranks 0 to 6 map to quintiles 1, 1, 2, 3, 3, 4 and 5. Every month opens at a price of 10.
    january_closes = zip("ABCDEFG", [8, 9, 9, 11, 12, 15, 20])
    bars = [copy(ticker, "2024-01-10", close) for ticker, close in january_closes]
    bars += [copy("A", "2024-02-10", 13), copy("G", "2024-03-10", 5)]
    assert run(market.momentum_quintiles, bars) == approx_rows(
        ("2024-01", 1, 2, -0.15, 1, 0.3),
        ("2024-01", 2, 1, -0.1, 0, None),
        ("2024-01", 3, 2, 0.15, 0, None),
        ("2024-01", 4, 1, 0.5, 0, None),
        ("2024-01", 5, 1, 1.0, 0, None),
        ("2024-02", 1, 1, 0.3, 0, None),
        ("2024-03", 1, 1, -0.5, 0, None),
    )


def test_late_arriving_bars_change_month_end_ranking(run):
    initial_closes = zip("ABCD", [14, 13, 12, 11])
    bars = [
        copy(ticker, "2024-01-10", close, "20240131")
        for ticker, close in initial_closes
    ]
    bars += [
        copy("A", "2024-01-31", 9, "20240201"),
        copy("E", "2024-01-31", 30, "20240201"),
    ]
    assert [
        row[1:] for row in run(market.point_in_time_top_performers, bars)
    ] == approx_rows(
        ("A", 1, 0.4, 5, -0.1), ("B", 2, 0.3, 2, 0.3), ("C", 3, 0.2, 3, 0.2)
    )


def test_reverting_to_previous_value_creates_new_version(run):
    bars = [
        copy("A", START, close, f"2024010{n}")
        for n, close in enumerate([5, 5, None, 5], 1)
    ]
    columns = "version_no", "close", "valid_from", "valid_to", "copies"
    assert run(quality.bar_revision_history, bars, *columns) == [
        (1, 5, "20240101", "20240103", 2),
        (2, None, "20240103", "20240104", 1),
        (3, 5, "20240104", None, 1),
    ]


def make_two_for_one_split():
    """Return bars from three snapshots spanning a 2-for-1 stock split.

    The first snapshot's last bar is incomplete: it shows 100 but later closed at 120 (pre-split).
    """
    return [
        *days("A", [80, 100], "20240102"),
        *days("A", [40, 60, 66], "20240104"),
        *days("A", [40, 60, 66, 33], "20240105"),
    ]


def test_detects_restatement_after_stock_split(run):
    assert [
        row[1:] for row in run(quality.snapshot_restatements, make_two_for_one_split())
    ] == approx_rows(
        ("20240104", "20240102", 2, 2, 1, 0.55), ("20240105", "20240104", 3, 0, 1, 1)
    )


def test_rebasing_excludes_incomplete_bar_from_split_factor(run):
    assert [
        row[2:] for row in run(quality.rebased_price_history, make_two_for_one_split())
    ] == approx_rows(
        (80, 0.5, 40, None), (100, 0.5, 50, 0.25), (66, 1, 66, 0.32), (33, 1, 33, -0.5)
    )


def test_normalize_names_counts_each_response_once(spark, tmp_path):
    header = [{"field": field} for field in ("Adj Close", "MA 7", "Ticker")]
    responses = [
        {"request_id": req_id, "ticker": "A", "header": header} for req_id in (1, 1, 2)
    ]
    data = write_tables(tmp_path, {"provider_responses": responses})
    assert rows(steps.normalize_names(spark, data)) == [
        ("Adj Close", "adj_close", 2),
        ("MA 7", "provider_ma_7", 2),
        ("Ticker", "provider_ticker", 2),
    ]
