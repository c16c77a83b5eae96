"""Tests for cleaning, returns and summaries against hand-calculated values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from barlake.functions import time
from barlake.operators import reports, summaries
from barlake.operators.cleaning import clean_bars
from barlake.operators.normalize import conform_bronze
from barlake.operators.series import with_moving_averages, with_returns
from barlake.operators.slices import DAILY_SLICES
from barlake.sources import schemas
from tests.builders import at, bronze, copy, make_df, make_bar_series
from tests.support import assert_same_rows, rows, settings

OLD, NEW = "20240202", "20240206"
BRONZE_ROWS = [
    copy("AAA", "2024-01-29", 100, OLD, open=100, high=105, low=95, volume=1000),
    copy("AAA", "2024-01-30", 62.5, NEW),
    copy("AAA", "2024-01-30", 125, OLD, open=100, high=130, low=99, volume=3000),
    copy("AAA", "2024-01-31", 121, NEW),
    copy("AAA", "2024-01-31", None, OLD),
    copy("AAA", "2024-02-01", 100, OLD, open=125, high=126, low=90, volume=0),
    copy("AAA", "2024-02-02", 0, NEW),
    copy("AAA", "2024-02-05", 150, NEW, open=100, high=155, low=98, volume=2000),
    copy("AAA", "2024-02-05", 151, NEW),
    copy("AAA", None, 99, NEW),
    copy("BBB", "2024-01-31", 50, NEW, open=40),
    copy("BBB", "2024-02-01", math.nan, NEW),
    copy("BBB", "2024-02-02", 50, NEW, volume=-1),
    copy("BBB", "2024-02-05", 40, NEW, open=0),
    copy("CCC", "2024-01-31", 9, NEW, high=8, low=11),
    copy("DDD", "2024-01-31", 5, NEW),
]


@pytest.fixture
def silver(spark):
    return with_returns(clean_bars(bronze(spark, BRONZE_ROWS)), DAILY_SLICES)


def test_deduplication_keeps_earliest_record_before_validation(silver):
    assert rows(silver, "ticker", "date", "close", "daily_return") == [
        ("AAA", at("2024-01-29"), 100, None),
        ("AAA", at("2024-01-30"), 125, 0.25),
        ("AAA", at("2024-02-01"), 100, pytest.approx(-0.2)),
        ("AAA", at("2024-02-05"), 150, 0.5),
        ("BBB", at("2024-01-31"), 50, None),
        ("BBB", at("2024-02-05"), 40, pytest.approx(-0.2)),
        ("CCC", at("2024-01-31"), 9, None),
        ("DDD", at("2024-01-31"), 5, None),
    ]


def test_cleaning_ignores_duplicates_and_row_order(spark):
    raw_df = bronze(spark, BRONZE_ROWS)
    assert_same_rows(
        clean_bars(raw_df.union(raw_df).repartition(7)), clean_bars(raw_df)
    )


def test_monthly_summary(silver):
    january, february = rows(summaries.monthly_summary(silver.filter("ticker = 'AAA'")))
    assert january == (
        "AAA",
        "2024-01",
        100,
        125,
        130,
        95,
        2000,
        4000,
        0.25,
        None,
        2,
        0.25,
    )
    assert february == pytest.approx(
        ("AAA", "2024-02", 125, 150, 155, 90, 1000, 2000, 0.15, 0.4949747, 2, 0.2)
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_zero_open_ranks_first_and_ticker_breaks_ties(spark, silver, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        top_df = summaries.top_performers(
            summaries.monthly_summary(silver), place="place"
        )
        assert rows(top_df, "year_month", "place", "ticker", "monthly_return") == [
            ("2024-01", 1, "AAA", 0.25),
            ("2024-01", 2, "BBB", 0.25),
            ("2024-01", 3, "CCC", -0.1),
            ("2024-02", 1, "BBB", math.inf),
            ("2024-02", 2, "AAA", 0.2),
        ]
        assert rows(reports.latest_month_top_performers(top_df), "ticker") == [
            ("AAA",),
            ("BBB",),
        ]


@pytest.mark.parametrize("lengths", [(7, 30, 90), (1,), (2, 16, 17, 99)])
def test_moving_averages_require_full_window(spark, lengths):
    averages_df = with_moving_averages(
        make_bar_series(spark, {"AAA": range(1, 101)}), DAILY_SLICES, lengths
    )
    for length in lengths:
        assert rows(averages_df, "close", f"ma_{length}") == [
            (close, close - (length - 1) / 2 if close >= length else None)
            for close in range(1, 101)
        ]


def test_moving_averages_keep_precision_after_large_prices(spark):
    averages_df = with_moving_averages(
        make_bar_series(spark, {"AAA": [1e15] * 50 + [1e-3] * 95}), DAILY_SLICES
    )
    assert rows(averages_df, "date", "ma_7", "ma_30", "ma_90")[-1][1:] == pytest.approx(
        [1e-3] * 3
    )


def test_bronze_is_conformed_by_name_and_keeps_extra_columns(spark):
    raw_df = make_df(
        spark,
        "`Adj Close` double, Datetime string, Volume double, Close int, Low int, High int, "
        "OPEN int, ticker string, ingested_at string, snapshot int, row_pos int",
        [
            (
                1.5,
                "2024-01-31 23:30:00-05:00",
                math.nan,
                4,
                3,
                2,
                1,
                "AAA",
                "",
                20240201,
                0,
            )
        ],
    )
    conformed_df = conform_bronze(raw_df)
    assert conformed_df.dtypes == [
        *schemas.BRONZE_TYPES.items(),
        ("adj_close", "double"),
    ]
    assert rows(conformed_df) == [
        ("AAA", at("2024-02-01 04:30"), 1, 2, 3, 4, None, "", "20240201", 0, 1.5)
    ]


@pytest.mark.parametrize("column", ["date", "volume"])
def test_missing_column_fails_fast(spark, column):
    with pytest.raises(ValueError, match=f"Missing required column: {column}"):
        conform_bronze(bronze(spark, BRONZE_ROWS).drop(column))


def test_resample_interval_must_evenly_divide_a_day(silver):
    with pytest.raises(ValueError, match="7 minutes"):
        summaries.resample(silver, {"7m": 7})


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_parsing_ignores_session_time_zone(spark, zone):
    expected = {
        "2024-03-10": at("2024-03-10"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-11-03T01:30:00-05:00": at("2024-11-03 06:30"),
        "2024-01-01T00:15+05:30": at("2023-12-31 18:45"),
        "2024-01-01 00:00:00-0030": at("2024-01-01 00:30"),
        "1969-12-31T23:59:59.5Z": at("1969-12-31 23:59:59.5"),
        **dict.fromkeys(
            ["", "NaT", "2024", "now", "10:30:00", "2024-02-30", "2024-01-01 25:00"]
        ),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        input_df = make_df(spark, "text string", zip(expected))
        assert (
            dict(rows(input_df.withColumn("time", time.parse_utc(col("text")))))
            == expected
        )


def test_weekdays_between_matches_brute_force_count(spark):
    first = date(1969, 12, 20).toordinal()
    spans = [
        (day, day + length)
        for day in range(first, first + 7)
        for length in range(1, 20)
    ]
    df = make_df(
        spark, "a date, b date", (tuple(map(date.fromordinal, span)) for span in spans)
    )
    actual = rows(df.withColumn("n", time.weekdays_between(col("a"), col("b"))))
    assert [n for _, _, n in actual] == [
        sum(date.fromordinal(day).weekday() < 5 for day in range(start + 1, end))
        for start, end in spans
    ]
