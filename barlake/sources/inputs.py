"""The five raw input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from barlake.functions.columns import normalize_name
from barlake.operators.cleaning import clean_bars
from barlake.operators.normalize import conform_bronze
from barlake.operators.slices import Slices
from barlake.operators.tickers import restrict_to_tickers
from barlake.sources import files, schemas
from barlake.sources.partitioning import Layout
from barlake.sources.snapshots import SOURCE_FILE, SOURCE_ROW, read_snapshot_files

DAILY_INTERVAL = "1d"
INTRADAY_INTERVAL = "5m"

_BRONZE_TABLES = {DAILY_INTERVAL: "bronze_daily", INTRADAY_INTERVAL: "bronze_intraday"}

# The stored types that Spark's Parquet reader can upcast to each declared type.
_UPCASTABLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float", "int"),
}


@dataclass(frozen=True)
class Inputs:
    """Readers for the tables in a data directory, and the cleaned bars used as query input."""

    spark: SparkSession
    folder: str

    def watchlist(self) -> DataFrame:
        """Read the configured tickers as is; entries may be null, empty or duplicated."""
        return self._declared("watchlist", schemas.WATCHLIST_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the fetch requests, one row per run of the download stage."""
        return self._declared("fetch_requests", schemas.REQUESTS_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the price provider's responses for each run and ticker."""
        return self._declared("provider_responses", schemas.RESPONSES_SCHEMA)

    def bronze(self, interval: str) -> DataFrame:
        """Read an interval's snapshots with the declared bronze schema.

        Reads a single footer to get the stored column names and fail fast if a column is missing.
        """
        path = self._path(_BRONZE_TABLES[interval])
        schema = self.spark.read.parquet(path, mergeSchema=False).schema
        return conform_bronze(self._with_declared_types(path, schema)).select(
            *schemas.BRONZE_TYPES
        )

    def raw(self, interval: str) -> DataFrame:
        """Read snapshots with their original column names, including extra columns from any file.

        Schema merging reads every footer, so use this only for jobs that pass extra columns
        through. Files with conflicting types are read in groups by schema.
        """
        path = self._path(_BRONZE_TABLES[interval])
        try:
            merged_schema = self.spark.read.parquet(path, mergeSchema=True).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            return read_snapshot_files(self.spark, path).drop(SOURCE_FILE, SOURCE_ROW)
        return self._with_declared_types(path, merged_schema)

    def layout(self, interval: str | None = None) -> Layout:
        """Return a layout sized for an interval's snapshots, or for the responses by default."""
        table = _BRONZE_TABLES[interval] if interval else "provider_responses"
        return Layout.sized_for(files.size_in_bytes(self.spark, self._path(table)))

    def daily_bars(self) -> DataFrame:
        """Return cleaned daily bars for all tickers."""
        return clean_bars(self.bronze(DAILY_INTERVAL))

    def listed_daily_bars(self) -> DataFrame:
        """Return cleaned daily bars for the tickers on the watchlist."""
        return clean_bars(
            restrict_to_tickers(self.bronze(DAILY_INTERVAL), self.watchlist())
        )

    def intraday_bars(self) -> DataFrame:
        """Return cleaned intraday bars for all tickers."""
        return clean_bars(self.bronze(INTRADAY_INTERVAL))

    def intraday_series(self) -> tuple[DataFrame, Slices]:
        """Return cleaned intraday bars and the slices used to run window functions over them.

        Sliced windows scan long series several times, so the bars are materialized first if any
        series is split.
        """
        bronze = self.bronze(INTRADAY_INTERVAL)
        slices = Slices.plan(bronze)
        return slices.settled(clean_bars(bronze)), slices

    def _with_declared_types(self, path: str, schema: StructType) -> DataFrame:
        def upcast_field(field: StructField) -> StructField:
            target_type = schemas.BRONZE_TYPES.get(normalize_name(field.name))
            can_upcast = field.dataType.simpleString() in _UPCASTABLE_TYPES.get(
                target_type, ()
            )
            return (
                StructField(field.name, DataType.fromDDL(target_type))
                if can_upcast
                else field
            )

        return self.spark.read.schema(
            StructType(list(map(upcast_field, schema)))
        ).parquet(path)

    def _declared(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
