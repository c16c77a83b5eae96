"""Tests for scoped overwrites of partitioned tables and the shared checkpoint directory."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from barlake.sources import files
from barlake.sources.partitioning import ByTime, Layout
from barlake.sources.scratch import materialize, short_lived_intermediates
from barlake.sources.table import PERIOD_COL, PartitionedTable, Scope
from tests.builders import at, make_df
from tests.support import rows, list_data_files

SCHEMA = "ticker string, date timestamp_ntz, close double"
JANUARY_A = ("A", at("2024-01-05"), 1.0)
JANUARY_B = ("B", at("2024-01-05"), 2.0)
FEBRUARY_A = ("A", at("2024-02-06"), 3.0)
NEXT_YEAR_A = ("A", at("2025-02-06"), 4.0)


def create_populated_table(spark, path, grain="month"):
    table = PartitionedTable(spark, str(path), ByTime("date", grain), ["ticker"])
    table.append(
        make_df(spark, SCHEMA, [JANUARY_A, JANUARY_B, FEBRUARY_A, NEXT_YEAR_A])
    )
    return table


def make_month_scope(spark, ticker, year, month):
    keys_df = make_df(
        spark, f"ticker string, {PERIOD_COL} date", [(ticker, date(year, month, 1))]
    )
    return Scope(keys_df, "month")


@pytest.mark.parametrize("grain", ["year", "month", "day"])
def test_replace_only_modifies_rows_in_scope(spark, tmp_path, grain):
    table = create_populated_table(spark, tmp_path, grain)
    new_row = ("A", at("2024-01-20"), 9.0)
    (next_year_partition,) = tmp_path.glob("*=2025*")
    files_before = list_data_files(next_year_partition)
    table.replace(
        make_df(spark, SCHEMA, [new_row]), make_month_scope(spark, "A", 2024, 1)
    )
    assert rows(table.read()) == [new_row, FEBRUARY_A, NEXT_YEAR_A, JANUARY_B]
    assert rows(table.read(make_month_scope(spark, "A", 2024, 2))) == [FEBRUARY_A]
    open_ended_scope = make_month_scope(spark, "A", 2024, 1).tickers(
        since=date(2024, 1, 21)
    )
    assert rows(table.read(open_ended_scope)) == [FEBRUARY_A, NEXT_YEAR_A]
    assert list_data_files(next_year_partition) == files_before


def test_empty_replace_clears_partition_for_all_readers(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    table.replace(make_df(spark, SCHEMA, []), make_month_scope(spark, "A", 2024, 2))
    expected_rows = [JANUARY_A, NEXT_YEAR_A, JANUARY_B]
    assert rows(table.read()) == expected_rows
    assert (
        rows(spark.read.parquet(str(tmp_path)), "ticker", "date", "close")
        == expected_rows
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    scope = make_month_scope(spark, "A", 2024, 1)
    rows_before = rows(table.read())
    failing_df = table.read(scope).withColumn(
        "close", raise_error("lost").cast("double")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, scope)
    assert rows(table.read()) == rows_before


def test_revise_compacts_partition_with_many_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barlake.sources.table._MAX_SMALL_FILES", 2)
    table = PartitionedTable.over_time(spark, str(tmp_path), Layout(1, "month"), "date")
    bars, file_counts = [], []
    for day in range(1, 6):
        bars.append(("A", at(f"2024-01-0{day}"), 1.0))
        table.revise(
            make_df(spark, SCHEMA, bars), make_month_scope(spark, "A", 2024, 1)
        )
        file_counts.append(len(list_data_files(tmp_path)))
    assert file_counts == [1, 2, 3, 1, 2] and rows(table.read()) == bars


def test_interrupted_write_text_preserves_previous_content(
    spark, tmp_path, monkeypatch
):
    marker_path = str(tmp_path / "_current")
    original_create = files._create
    for text in ("green", "blue"):
        files.write_text(spark, marker_path, text)

    def create_empty_then_fail(file_system, location, content):
        original_create(file_system, location, b"")
        raise OSError("lost")

    monkeypatch.setattr(files, "_create", create_empty_then_fail)
    with pytest.raises(OSError, match="lost"):
        files.write_text(spark, marker_path, "green")
    assert files.read_text(spark, marker_path) == "blue"


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    table.append(
        make_df(
            spark, f"{SCHEMA}, dividends double", [("C", at("2024-01-05"), 1.0, 0.5)]
        )
    )
    assert rows(table.read().filter("ticker > 'A'"), "ticker", "dividends") == [
        ("B", None),
        ("C", 0.5),
    ]
    with pytest.raises(ValueError, match="close:double"):
        table.append(table.read().withColumn("close", lit("high")))


def test_append_rejects_null_partition_key(spark, tmp_path):
    with pytest.raises(PySparkException, match="has no date"):
        create_populated_table(spark, tmp_path).append(
            make_df(spark, SCHEMA, [("A", None, 1.0)])
        )


def test_rejects_mismatched_partition_layout(spark, tmp_path):
    create_populated_table(spark, tmp_path, "month")
    with pytest.raises(ValueError, match="partitioned by part_month"):
        create_populated_table(spark, tmp_path, "day")


def test_layout_scales_with_data_size():
    assert Layout.sized_for(0) == Layout(1, "year")
    assert Layout.sized_for(20 * 2**30) == Layout(20, "month")
    assert Layout.sized_for(100 * 2**40) == Layout(4096, "day")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    written_files = materialize(spark.range(3), "numbers").inputFiles()
    assert written_files and all(
        file.startswith(checkpoint_uri) for file in written_files
    )


def test_cleanup_only_deletes_intermediates_created_in_context(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    retained_df = materialize(spark.range(3), "lasting")
    files_before = list_data_files(checkpoint_dir)
    with short_lived_intermediates(spark):
        assert materialize(retained_df, "passing").count() == 3
    assert list_data_files(checkpoint_dir) == files_before
