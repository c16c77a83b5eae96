"""Test helpers for Spark sessions, reading tables and comparing results."""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.functions.columns import named

TABLES = (
    "watchlist",
    "fetch_requests",
    "provider_responses",
    "bronze_daily",
    "bronze_intraday",
)

# Slices of this size are shorter than the longest window.
TINY_SLICE_ROWS = 40

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_local_session(folder: Path) -> SparkSession:
    """Create a local Spark session with its checkpoints and warehouse under ``folder``.

    The session retries failed tasks, as a cluster does, and uses a DST time zone far from UTC.
    """
    return (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(folder / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        # Reduce compilation and plan description overhead, which dominates small jobs.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(*map(named, selected_df.columns)).collect()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows in any row order, with floats to nine digits."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def list_data_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(folder).rglob("*.parquet"))


def get_column_size_bytes(folder: Path | str, column: str) -> int:
    """Return a column's compressed size, including nested fields, across files in ``folder``."""
    footers = map(pq.read_metadata, list_data_files(folder))
    row_groups = (
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    )
    chunks = (
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    )
    matching_chunks = (
        chunk for chunk in chunks if chunk.path_in_schema.split(".")[0] == column
    )
    return sum(chunk.total_compressed_size for chunk in matching_chunks)


def get_executed_plan(df: DataFrame) -> str:
    """Collect a small DataFrame and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in a DataFrame's physical plan."""
    shuffle_schemas = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name == "Exchange":
            schema = StructType.fromJson(json.loads(node.schema().json()))
            shuffle_schemas.append(
                {field.name: field.dataType.simpleString() for field in schema}
            )
        stack += map(children.apply, range(children.size()))
    return shuffle_schemas


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
