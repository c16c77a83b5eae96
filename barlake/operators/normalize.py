"""Conform the column names and types of raw snapshots to the bronze schema."""

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from barlake.functions.columns import named, normalize_name
from barlake.functions.time import parse_utc, to_utc_ntz
from barlake.sources.schemas import (
    BRONZE_TYPES,
    DERIVED_COLUMN_PATTERN,
    PROVIDER_PREFIX,
)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names and replace spaces with underscores."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be called: {', '.join(duplicates)}")
    return df.toDF(*names)


def time_column(df: DataFrame) -> StructField:
    """Return the bar timestamp field: ``date``, falling back to ``datetime``."""
    for name in ("date", "datetime"):
        if name in df.columns:
            return df.schema[name]
    raise ValueError("Missing required column: date or datetime")


def normalize_time(df: DataFrame) -> DataFrame:
    """Convert the time column to a UTC ``timestamp_ntz`` column named ``date``."""
    time_col = time_column(df).name
    match df.schema[time_col].dataType:
        case TimestampType():
            utc_ts = to_utc_ntz(col(time_col))
        case StringType():
            utc_ts = parse_utc(col(time_col))
        case TimestampNTZType() | DateType():
            utc_ts = col(time_col).cast("timestamp_ntz")
        case dtype:
            raise ValueError(
                f"Column {time_col} holds {dtype.simpleString()}, not a time"
            )
    return df.withColumn(time_col, utc_ts).withColumnRenamed(time_col, "date")


def conform_bronze(raw_df: DataFrame) -> DataFrame:
    """Conform ``raw_df`` to the bronze schema, with extra columns after the declared ones.

    Raises before reading any data if a required column is missing. Values that cannot be cast to
    their declared type, such as a NaN volume, become null. Columns whose names collide with
    downstream derived columns are prefixed with ``provider_``.
    """
    df = normalize_time(normalize_names(raw_df))
    actual_types = dict(df.dtypes)
    missing_cols = [name for name in BRONZE_TYPES if name not in actual_types]
    if missing_cols:
        raise ValueError(f"Missing required column: {', '.join(missing_cols)}")
    declared_cols = (
        name if actual_types[name] == dtype else col(name).try_cast(dtype).alias(name)
        for name, dtype in BRONZE_TYPES.items()
    )
    extra_cols = (
        named(name).alias(
            PROVIDER_PREFIX + name
            if re.fullmatch(DERIVED_COLUMN_PATTERN, name)
            else name
        )
        for name in actual_types
        if name not in BRONZE_TYPES
    )
    return df.select(*declared_cols, *extra_cols)


def with_raw_row(raw_df: DataFrame) -> DataFrame:
    """Conform to the bronze schema, preserving each original record in a ``raw_row`` struct."""
    return conform_bronze(raw_df.withColumn("raw_row", struct("*")))
