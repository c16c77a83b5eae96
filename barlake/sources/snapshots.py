"""Read snapshot files written by other tools as one table, handling schema drift."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from barlake.functions.columns import named, nan_to_null, normalize_name, integer_divide
from barlake.functions.time import from_micros
from barlake.operators.normalize import normalize_time, time_column
from barlake.operators.relational import stack
from barlake.sources import files
from barlake.sources.schemas import BRONZE_TYPES
from barlake.sources.scratch import create_empty_df, materialize

SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"

_ORIGIN_SCHEMA = f"{SOURCE_FILE} string, {SOURCE_ROW} bigint"


def read_snapshot_files(
    spark: SparkSession, root: str, group_files: int = 20_000
) -> DataFrame:
    """Union all Parquet files under ``root`` by normalized column name.

    Spark cannot read files with conflicting column types in one scan, so the executors read
    the footers and each distinct schema is scanned separately. Missing columns and NaN values
    become null. The time column may be named ``Date`` or ``Datetime``. If a file has duplicate
    column names, the first is kept. ``source_file`` and ``source_row`` record each row's
    provenance.

    File listing also runs on the executors. Files are then converted in groups of about
    ``group_files``, which bounds the number of paths collected at once.
    """
    entries = spark.range(0, 1, numPartitions=1).select(
        lit(files.qualify_path(spark, root))
    )
    for recursive in (False, True):
        listing = entries.toDF("path").mapInArrow(
            partial(_list_files, recursive=recursive), "path string"
        )
        entries = listing.repartition(spark.sparkContext.defaultParallelism, "path")
    footers = materialize(
        entries.mapInArrow(_read_footers, "path string, schema binary"), "footers"
    )
    num_groups = math.ceil(footers.count() / group_files)
    group_col = pmod(xxhash64("path"), num_groups)
    scans = (
        _scan_group(footers.where(group_col == group_id))
        for group_id in range(num_groups)
    )
    materialized_dfs = (materialize(scan, "snapshots") for scan in scans)
    return stack(create_empty_df(spark, _ORIGIN_SCHEMA), *materialized_dfs)


def read_dated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read files named ``<anything>_<yyyyMMdd>.parquet`` as bronze rows.

    ``snapshot`` is the date in the file name, and ``row_pos`` is the row index within the file.
    """
    day = regexp_extract(SOURCE_FILE, r"_(\d{8})\.parquet$", 1)
    no_date_error = raise_error(
        concat(lit("No snapshot day in the name of "), SOURCE_FILE)
    )
    return (
        read_snapshot_files(spark, root)
        .withColumn("snapshot", when(day != "", day).otherwise(no_date_error))
        .withColumn("row_pos", col(SOURCE_ROW))
        .drop(SOURCE_FILE, SOURCE_ROW)
    )


def _list_files(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """List the Parquet files at or under each path.

    If ``recursive`` is false, list only one level and include subdirectories.
    """
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, location = files.resolve_arrow_path(path)
        entries = [file_system.get_file_info(location)]
        if not entries[0].is_file:
            entries = file_system.get_file_info(
                fs.FileSelector(location, recursive=recursive)
            )
        suffixes = (
            entry.path.removeprefix(location)
            for entry in entries
            if (entry.extension == "parquet" if entry.is_file else not recursive)
        )
        # Skip names that start with a dot or an underscore, as Spark does.
        data_paths = [
            path + suffix for suffix in suffixes if not re.search("/[._]", suffix)
        ]
        yield pa.record_batch({"path": pa.array(data_paths, pa.string())})


def _scan_group(footers: DataFrame) -> DataFrame:
    paths_by_schema = defaultdict(list)
    scans_by_time_type = defaultdict(list)
    for path, schema in footers.collect():
        paths_by_schema[bytes(schema)].append(path)
    for schema, paths in sorted(paths_by_schema.items()):
        scan = _scan(
            footers.sparkSession, pa.ipc.read_schema(pa.py_buffer(schema)), paths
        )
        time_field = time_column(scan)
        scans_by_time_type[time_field.name, time_field.dataType].append(scan)
    normalized_dfs = (
        normalize_time(stack(*scans)) for scans in scans_by_time_type.values()
    )
    return stack(create_empty_df(footers.sparkSession, _ORIGIN_SCHEMA), *normalized_dfs)


def _open_parquet_file(path: str) -> pq.ParquetFile:
    file_system, location = files.resolve_arrow_path(path)
    return pq.ParquetFile(
        location, filesystem=file_system, coerce_int96_timestamp_unit="us"
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = [
            _read_file_schema(path).serialize() for path in batch["path"].to_pylist()
        ]
        yield batch.append_column("schema", pa.array(map(bytes, schemas), pa.binary()))


def _read_file_schema(path: str) -> pa.Schema:
    """Read a file's schema, treating INT96 columns as UTC timestamps, as Spark writes them."""
    with _open_parquet_file(path) as file:
        int96_columns = {
            column.path for column in file.schema if column.physical_type == "INT96"
        }
        return pa.schema(
            (
                field.name,
                (
                    pa.timestamp("us", "UTC")
                    if field.name in int96_columns
                    else field.type
                ),
            )
            for field in file.schema_arrow
        )


def _scan(spark: SparkSession, stored: pa.Schema, paths: list[str]) -> DataFrame:
    """Read files that share a schema, normalizing column names and types."""
    names = [normalize_name(name) for name in stored.names]
    positions = [
        position
        for position, name in enumerate(names)
        if names.index(name) == position
        and not pa.types.is_null(stored.field(position).type)
    ]
    fields = [stored.field(position) for position in positions]
    schema = StructType([_to_spark_field(field) for field in fields])
    columns = [_normalise_column(field) for field in fields]
    if len({name.lower() for name in stored.names}) < len(names):
        df = _scan_by_position(spark, paths, positions, schema)
        return df.select(*columns, SOURCE_FILE, SOURCE_ROW)
    df = spark.read.schema(schema).parquet(*map(_escape_glob, paths))
    file_path = col("_metadata.file_path")
    row_idx = col("_metadata.row_index")
    return df.select(*columns, file_path.alias(SOURCE_FILE), row_idx.alias(SOURCE_ROW))


def _scan_by_position(
    spark: SparkSession, paths: list[str], positions: list[int], schema: StructType
) -> DataFrame:
    """Read columns by position with Arrow, since Spark rejects names that differ only in case."""
    schema = StructType(list(schema)).add(SOURCE_FILE, "string").add(SOURCE_ROW, "long")
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_parquet_file(path) as file:
                offset = 0
                for chunk in file.iter_batches():
                    indices = range(offset, offset + chunk.num_rows)
                    columns = [
                        *chunk.select(positions).columns,
                        [path] * len(indices),
                        indices,
                    ]
                    yield pa.record_batch(columns, names=arrow_schema.names).cast(
                        arrow_schema
                    )
                    offset = indices.stop

    listing = spark.read.format("binaryFile").load(
        [_escape_glob(path) for path in paths]
    )
    return listing.select("path").mapInArrow(read_files, schema)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _is_nanosecond_timestamp(field: pa.Field) -> bool:
    return pa.types.is_timestamp(field.type) and field.type.unit == "ns"


def _to_spark_field(field: pa.Field) -> StructField:
    """Convert an Arrow field to a Spark field.

    Spark has no type for the nanosecond timestamps that pandas writes, so they are read as longs.
    """
    if _is_nanosecond_timestamp(field):
        return StructField(field.name, LongType())
    return StructField(
        field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True)
    )


def _normalise_column(field: pa.Field) -> Column:
    name = normalize_name(field.name)
    column = named(field.name)
    if _is_nanosecond_timestamp(field):
        column = from_micros(integer_divide(column, 1000))
    elif pa.types.is_floating(field.type):
        column = nan_to_null(column)
    if name in BRONZE_TYPES and name != "date":
        column = column.try_cast(BRONZE_TYPES[name])
    return column.alias(name)
