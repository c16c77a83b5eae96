"""Tests that bronze files with schema drift are read using the declared schema."""

import pytest
from pyspark.sql.functions import col, lit

from barlake.operators.steps import scan_bronze
from barlake.plans.queries import build_silver, write_bronze
from tests.awkward_tables import write_tables
from tests.builders import make_bar_series
from tests.support import assert_same_rows, rows


@pytest.fixture
def bars(spark):
    return make_bar_series(spark, {"AAA": [1, 2], "BBB": [4, 2]})


def write_input_data(folder, *dfs):
    write_tables(folder, {"watchlist": [{"ticker": "AAA"}, {"ticker": "BBB"}]})
    (folder / "bronze_daily.parquet").unlink()
    for df in dfs:
        df.coalesce(1).write.mode("append").parquet(
            str(folder / "bronze_daily.parquet")
        )
    return str(folder)


@pytest.mark.parametrize("position_type", ["int", "bigint"])
def test_narrower_types_widen_and_extra_columns_pass_through(
    spark, tmp_path, bars, position_type
):
    drifted_cols = {
        "row_pos": col("row_pos").cast(position_type),
        "Adj Close": lit(0.5),
    }
    dfs = bars.filter("ticker = 'AAA'"), bars.filter("ticker = 'BBB'").withColumns(
        drifted_cols
    )
    data_dir = write_input_data(tmp_path, *dfs)
    assert_same_rows(scan_bronze(spark, data_dir), bars)
    assert rows(build_silver(spark, data_dir).dropna(), "daily_return") == [
        (-0.5,),
        (1,),
    ]
    stored_df = write_bronze(spark, data_dir)
    assert set(rows(stored_df, "ticker", "adj_close")) == {("AAA", None), ("BBB", 0.5)}


@pytest.mark.parametrize("query", [scan_bronze, build_silver])
def test_missing_column_fails_before_reading_rows(spark, tmp_path, bars, query):
    with pytest.raises(ValueError, match="Missing required column: close"):
        query(spark, write_input_data(tmp_path, bars.drop("close")))
