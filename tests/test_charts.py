"""Edge case tests for chart datasets."""

import numpy as np
import pytest

from barlake.operators import charts
from barlake.operators.slices import DAILY_SLICES
from tests.builders import make_df
from tests.support import rows

MONTHLY_SCHEMA = (
    "ticker string, year_month string, monthly_return double, avg_volume double"
)


def compute_histogram(spark, returns):
    bars_df = make_df(
        spark,
        "ticker string, date int, daily_return double",
        (("AAA", i, float(value)) for i, value in enumerate(returns)),
    )
    _, _, lower, upper, counts = zip(
        *rows(charts.return_histogram(bars_df, DAILY_SLICES))
    )
    return list(counts), [*lower, upper[-1]]


@pytest.mark.parametrize(
    "returns",
    [
        np.arange(41) / 100,
        np.full(3, 0.02),
        np.random.default_rng(0).normal(size=500).round(1),
    ],
    ids=["on the edges", "constant", "many ties"],
)
def test_histogram_matches_numpy(spark, returns):
    counts, edges = np.histogram(returns * 100, bins=40)
    assert compute_histogram(spark, returns) == (counts.tolist(), edges.tolist())


def test_histogram_handles_bin_width_below_float_precision(spark):
    returns = np.array([0.1, np.nextafter(0.1, 1), 0.1 + 1e-16])
    counts, edges = compute_histogram(spark, returns)
    bin_indices = np.searchsorted(edges[:-1], returns * 100, side="right") - 1
    assert counts == np.bincount(bin_indices, minlength=40).tolist()


@pytest.fixture
def monthly(spark):
    return make_df(
        spark,
        MONTHLY_SCHEMA,
        [
            ("OLD", "2023-01", 0.5, 1e6),
            ("BRK.B", "2023-06", 0.25, 2e6),
            ("NEW", "2024-02", 1.0, 0),
        ],
    )


def test_matrices_use_latest_available_months(monthly):
    assert rows(charts.monthly_return_matrix(monthly, 2)) == [
        ("BRK.B", "2023-06,2024-02", 25, None),
        ("NEW", "2023-06,2024-02", None, 100),
        ("OLD", "2023-06,2024-02", None, None),
    ]
    wide_df = charts.volume_by_ticker(
        charts.monthly_volume_matrix(monthly, 2), ["BRK.B", "NEW"]
    )
    assert wide_df.columns == ["year_month", "BRK.B", "NEW"]
    assert rows(wide_df) == [("2023-06", 2, None), ("2024-02", None, 0)]


def test_return_matrix_pads_short_history_with_nulls(monthly):
    matrix_df = charts.monthly_return_matrix(monthly.filter("ticker = 'NEW'"), 3)
    assert rows(matrix_df) == [("NEW", "2024-02", 100, None, None)]
