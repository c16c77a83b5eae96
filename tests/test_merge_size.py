"""Tests for the size of the intermediate tables written by a merge."""

from pathlib import Path

from barlake import Layout
from barlake.incremental.silver import MergedSilver
from tests.builders import DAY, make_bar_series
from tests.support import get_column_size_bytes

BAR_COUNT = 5000


def test_intermediate_tables_store_date_and_row_pos_in_under_one_byte_per_row(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("barlake/*/*"))
    silver = MergedSilver(spark, str(tmp_path), "5m", Layout(1, "year"))
    silver.merge(
        make_bar_series(spark, {"AAA": range(1, BAR_COUNT + 1)}, DAY / 288).coalesce(1)
    )
    assert silver.read().count() == BAR_COUNT
    for label in ("arrivals", "merged-bars"):
        (table_dir,) = set(checkpoint_dir.glob(f"barlake/*/{label}-*")) - existing_dirs
        assert (
            0
            < get_column_size_bytes(table_dir, "date")
            + get_column_size_bytes(table_dir, "row_pos")
            < BAR_COUNT
        )
