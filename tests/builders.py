"""Builders for small test DataFrames. All tickers and prices are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.sources import schemas

START = datetime(2024, 1, 1)
DAY = timedelta(days=1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a naive datetime."""
    return datetime.fromisoformat(text)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from mappings, or from tuples in ``schema`` column order."""
    fields = StructType.fromDDL(schema)
    mappings = [
        r if isinstance(r, Mapping) else dict(zip(fields.names, r)) for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(mappings, to_arrow_schema(fields)), fields
    )


def copy(
    ticker: str,
    bar_time: str | datetime | None,
    close: float | None,
    snapshot="20240301",
    **overrides
) -> dict:
    """Build a raw bar record. Open, high and low default to 10, and volume to 100."""
    return {
        "ticker": ticker,
        "date": at(bar_time) if isinstance(bar_time, str) else bar_time,
        "open": 10.0,
        "high": 10.0,
        "low": 10.0,
        "close": close,
        "volume": 100,
        "ingested_at": datetime.strptime(snapshot, "%Y%m%d").isoformat(),
        "snapshot": snapshot,
        **overrides,
    }


def bronze(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a bronze DataFrame from raw records. ``row_pos`` defaults to the record's index."""
    return make_df(
        spark,
        schemas.BRONZE_SCHEMA,
        ({"row_pos": n, **row} for n, row in enumerate(records)),
    )


def make_bar_series(
    spark: SparkSession, closes: Mapping[str, Iterable[float]], step: timedelta = DAY
) -> DataFrame:
    """Build valid bars with the given closes, spaced ``step`` apart from 2024-01-01."""
    return bronze(
        spark,
        (
            copy(ticker, START + i * step, float(close))
            for ticker, values in closes.items()
            for i, close in enumerate(values)
        ),
    )


def make_returns_df(spark: SparkSession, matrix: pd.DataFrame) -> DataFrame:
    """Unpivot a matrix of day offsets by tickers into daily returns. NaN marks a missing return."""
    return make_df(
        spark,
        "ticker string, date timestamp_ntz, daily_return double",
        (
            (ticker, START + day * DAY, value)
            for (day, ticker), value in matrix.stack().items()
        ),
    )
