"""Tests that corrections track a bar's first version without needless price storage or shuffles."""

from pyspark.sql import DataFrameWriter

from barlake import Layout
from barlake.incremental.arrivals import Arrivals
from barlake.incremental.corrections import CORRECTIONS_WIN
from barlake.incremental.silver import MergedSilver
from tests.builders import bronze, copy
from tests.support import rows, settings, get_shuffled_columns


def test_original_prices_are_stored_only_if_corrected_and_not_shuffled(
    spark, tmp_path, monkeypatch
):
    silver = MergedSilver(
        spark, str(tmp_path), "5m", Layout(1, "year"), CORRECTIONS_WIN
    )
    unchanged_ts = "2024-02-01 10:00"
    corrected_ts = "2024-02-01 10:05"
    records = [
        copy("AAA", unchanged_ts, 1),
        copy("AAA", corrected_ts, 2),
        copy("AAA", corrected_ts, 3, "20240303"),
    ]
    silver.merge(bronze(spark, records))
    stored_df = silver.read().selectExpr(
        "close", "first_copy.values.close AS first_close", "status"
    )
    assert rows(stored_df) == [(1, None, "same"), (3, 2, "corrected")]

    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    batch_df = bronze(
        spark, [copy("AAA", ts, 4, "20240302") for ts in (unchanged_ts, corrected_ts)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        arrivals = Arrivals.of(
            batch_df, [silver.bars, silver.rejected], CORRECTIONS_WIN, "day"
        )
    assert rows(arrivals.copies, "row_pos") == [(0,)]
    assert shuffles and not any(
        "double" in dtype for schema in shuffles for dtype in schema.values()
    )
