"""Test that sliced windows match unsliced windows and distribute skewed series across tasks."""

import statistics
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from barlake.operators.medians import large_group_medians
from barlake.operators.recurrences import (
    linear_recurrence,
    map_series,
    positions_in_series,
)
from barlake.operators.slices import SLICE_ROWS_SETTING, Running, Slices
from tests.builders import make_df
from tests.support import assert_same_rows, rows, settings

UNSLICED = Slices()


@pytest.fixture
def points(spark):
    rng = Random(0)
    lengths = {"LONG": 600, "": 200, "SHORT": 5}
    return make_df(
        spark,
        "ticker string, date bigint, day int, value bigint",
        (
            (ticker, n**2, n // 70, rng.randrange(100) if rng.random() < 0.1 else None)
            for ticker, length in lengths.items()
            for n in range(length)
        ),
    )


@pytest.fixture
def cut(points, tiny_slices):
    slices = Slices.plan(points)
    assert set(slices.long_keys) == {"LONG", ""}
    return slices


@pytest.mark.parametrize("reach", [1, 130])
@pytest.mark.parametrize("kept", ["true", "day IN (0, 6) OR date = 250 * 250"])
def test_look_back_spans_short_and_empty_slices(points, cut, reach, kept):
    def add_lag(df, window):
        return df.withColumn("back", lag("date", reach).over(window))

    filtered_df = points.filter(kept)
    assert_same_rows(
        cut.look_back(filtered_df, reach, add_lag),
        UNSLICED.look_back(filtered_df, reach, add_lag),
    )


@pytest.mark.parametrize(
    "options", [{}, {"include_current": False}, {"restart": ["day"]}]
)
def test_running_aggregates_span_slice_boundaries(points, cut, options):
    aggregators = (Running.sum, Running.min, Running.max, Running.latest)
    columns = {
        aggregator.__name__: aggregator(col("value")) for aggregator in aggregators
    }
    expected = UNSLICED.running(points, columns, **options)
    assert_same_rows(
        cut.running(points, columns, **options).select(expected.columns), expected
    )


def test_overall_aggregates_cover_all_slices(points, cut):
    aggregates = {"total": F.sum("value"), "last": F.max("date")}
    assert_same_rows(
        cut.overall(points, aggregates), UNSLICED.overall(points, aggregates)
    )


def test_slicing_handles_hundreds_of_long_series(spark):
    df = spark.range(3000).select(
        (col("id") % 300).alias("ticker"), col("id").alias("date")
    )
    with settings(spark, {SLICE_ROWS_SETTING: 4}):
        slices = Slices.plan(df)
    assert len(slices.long_keys) == 300
    assert_same_rows(slices.numbered(df, "n"), UNSLICED.numbered(df, "n"))


def test_hot_key_slices_are_balanced_with_skewed_timestamps(spark):
    row_id = col("id")
    skewed_df = spark.range(300_000).select(
        when(row_id < 100_000, -1).otherwise(row_id % 500).alias("ticker"),
        when(row_id < 10, -(10**12) * row_id).otherwise(row_id).alias("date"),
    )
    with settings(spark, {SLICE_ROWS_SETTING: 5_000}):
        slices = Slices.plan(skewed_df)
    assert slices.long_keys == (-1,)
    slice_sizes = slices.tag(skewed_df).groupBy(slices.parts).count()
    total_rows, max_slice_rows = slice_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total_rows == 300_000 and max_slice_rows < 10_000


@pytest.mark.usefixtures("tiny_slices")
def test_medians_of_large_groups_are_exact(spark):
    rng = Random(0)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(501)],
        "even": [rng.gauss(0, 1) for _ in range(500)],
        "tied": [0.0] * 300 + [rng.gauss(0, 1) for _ in range(400)],
        "two halves": [-1.0] * 200 + [5.0 + n for n in range(200)],
        "single": [7.0],
    }
    values = make_df(
        spark,
        "name string, value double",
        ((n, v) for n, vs in groups.items() for v in vs),
    )
    medians = dict(rows(large_group_medians(values, "name", "value", "median")))
    assert medians == {name: statistics.median(group) for name, group in groups.items()}


@pytest.mark.parametrize("batch_rows", [5, 7, 10_000])
def test_kernels_receive_complete_series_regardless_of_batch_size(
    spark, points, batch_rows
):
    def add_row_numbers(table, starts):
        return table.select(["ticker", "date"]).append_column(
            "n", pa.array(positions_in_series(starts) + 1)
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_same_rows(
            map_series(
                points,
                ["ticker"],
                add_row_numbers,
                "ticker string, date bigint, n bigint",
            ),
            UNSLICED.numbered(points.select("ticker", "date"), "n"),
        )


def test_linear_recurrence_matches_reference_loop():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=1000)
    decay = np.where(rng.random(1000) < 0.01, 0, 0.99)
    expected = [0.0]
    for value, factor in zip(inputs, decay):
        expected.append(factor * expected[-1] + value)
    np.testing.assert_allclose(linear_recurrence(inputs, decay), expected[1:])
