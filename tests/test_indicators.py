"""Boundary condition tests for indicators."""

import pytest
from pyspark.sql.functions import spark_partition_id

from barlake.indicators import calendars, risk, trend, volume
from barlake.operators.slices import Slices
from barlake.quality.prices import find_stale_runs
from tests.builders import DAY, START, at, bronze, copy, make_bar_series
from tests.support import rows, settings


def day(offset):
    return START + offset * DAY


@pytest.mark.parametrize("length", [7, 30])
def test_constant_prices_have_equal_bands_and_zero_volatility(spark, length):
    bars_df = make_bar_series(spark, {"AAA": [977.3, 12.9] + [0.1] * (length + 1)})
    bands_df = risk.volatility_bands(bars_df, Slices(), length)
    assert rows(bands_df)[-1][2:] == (0.1, pytest.approx(0.1), pytest.approx(0.1), 0)
    assert bands_df.where("upper_band = lower_band").count() == 2
    assert bands_df.where("rolling_volatility IS NULL").count() == length


@pytest.mark.parametrize("tickers", [100, 400])
def test_52_week_range_bounds_rows_per_task_as_input_grows(spark, tickers):
    bars_df = make_bar_series(spark, {f"T{i}": [1, 2] for i in range(tickers)})
    with settings(spark, {"spark.barlake.taskRows": 100}):
        tasks_df = trend.rolling_price_range(bars_df).select(
            spark_partition_id().alias("task"), "high_52w"
        )
        partition_sizes = tasks_df.toPandas()["task"].value_counts()
    assert partition_sizes.sum() == 2 * tickers and partition_sizes.max() <= 100


def test_52_week_range_looks_back_exactly_363_days_for_any_start_date(spark):
    records = [
        copy(f"T{start:03d}", day(start + offset), close)
        for start in range(364)
        for offset, close in [(0, 9), (363, 5), (364, 6)]
    ]
    ranges_df = trend.rolling_price_range(bronze(spark, records))
    assert rows(
        ranges_df.groupBy("close", "high_52w", "low_52w", "new_high", "new_low").count()
    ) == [
        (5, 9, 5, False, True, 364),
        (6, 6, 5, True, False, 364),
        (9, 9, 9, False, False, 364),
    ]


def test_drawdown_uses_latest_peak_and_first_trough(spark):
    closes = {"TWICE": [8, 8, 4, 8, 4], "UNRECOVERED": [8, 6, 7], "RISING": [1, 1, 2]}
    assert rows(risk.max_drawdown(make_bar_series(spark, closes), Slices())) == [
        ("RISING", 0, None, None, None),
        ("TWICE", -0.5, day(1), day(2), day(3)),
        ("UNRECOVERED", -0.25, day(0), day(1), None),
    ]


def test_swing_points_alternate_and_exclude_unconfirmed_last_extreme(spark):
    bars_df = make_bar_series(spark, {"AAA": [100, 100, 91, 90, 80, 87, 89, 120, 110]})
    assert rows(trend.find_swing_points(bars_df), "date", "kind", "confirmed_date") == [
        (day(0), "peak", day(3)),
        (day(4), "trough", day(6)),
    ]


def test_equal_averages_do_not_trigger_crossover_or_reset_direction(spark):
    bars_df = make_bar_series(spark, {"AAA": [1, 2, 2, 2, 3, 3, 2, 2, 1, 4]})
    crossovers_df = trend.find_crossovers(bars_df, Slices(), [(1, 2)])
    assert rows(crossovers_df, "date", "direction") == [
        (day(6), "down"),
        (day(9), "up"),
    ]


def test_stale_run_requires_at_least_five_bars(spark):
    bars_df = make_bar_series(spark, {"AAA": [1] * 4 + [2] * 5 + [1] * 7})
    assert rows(find_stale_runs(bars_df, Slices())) == [
        ("AAA", day(4), day(8), 2, 5, 500),
        ("AAA", day(9), day(15), 1, 7, 700),
    ]


def test_unusual_volume_is_exact_beyond_double_precision(spark):
    baseline = 2**61
    records = [
        copy(ticker, day(offset), 1, volume=bar_volume)
        for ticker, last_volume in [("AT", 3 * baseline), ("ABOVE", 3 * baseline + 1)]
        for offset, bar_volume in enumerate([baseline] * 30 + [last_volume])
    ]
    assert rows(volume.unusual_volume(bronze(spark, records)), "ticker") == [("ABOVE",)]


def test_lookbacks_handle_short_months_and_year_boundary(spark):
    dates = ["2023-12-31", "2024-01-01", "2024-02-29", "2024-03-01", "2024-03-31"]
    bars_df = bronze(spark, (copy("AAA", date_str, 1) for date_str in dates))
    returns_df = calendars.trailing_returns(bars_df, ["1mo", "1y", "ytd"])
    assert rows(returns_df, "lookback", "base_date") == [
        ("1mo", at("2024-02-29")),
        ("1y", None),
        ("ytd", at("2023-12-31")),
    ]
    with pytest.raises(ValueError, match="fortnight"):
        calendars.trailing_returns(bars_df, ["fortnight"])
