"""Test sketch estimates against exact counts and ranks."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from barlake.functions.time import from_micros
from barlake.quality.bronze import growth
from tests.builders import bronze, copy
from tests.support import rows


def test_growth_counts_distinct_bars_across_overlapping_snapshots(spark):
    row_index = col("id") % 20_000
    day = floor(col("id") / 20_000)
    snapshots_df = spark.range(100_000).select(
        (row_index % 500).cast("string").alias("ticker"),
        from_micros(floor(row_index / 500) + day * 10).alias("date"),
        (20240101 + day).cast("string").alias("snapshot"),
    )
    assert rows(growth(snapshots_df)) == [
        (
            str(20240101 + days),
            20_000 * (days + 1),
            pytest.approx(500, rel=0.03),
            pytest.approx(20_000 + 5_000 * days, rel=0.03),
        )
        for days in range(5)
    ]


def test_growth_counts_empty_ticker_but_not_bars_with_null_timestamps(spark):
    records = [
        copy("", None, 1, "20240101"),
        *[copy("", "2024-01-01", None, "20240102")] * 2,
    ]
    assert rows(growth(bronze(spark, records))) == [
        ("20240101", 1, 1, 0),
        ("20240102", 3, 1, 1),
    ]
