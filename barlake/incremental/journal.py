"""A deduplicated bar table for views that need clean bars but not their returns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barlake.functions.prices import is_valid_bar
from barlake.incremental.arrivals import (
    EARLIEST_WINS,
    DEDUP_KEY,
    IS_STORED_COL,
    Arrivals,
    get_merge_candidates,
)
from barlake.incremental.coverage import merge_grain
from barlake.operators.cleaning import deduplicate_bars, drop_null_keys
from barlake.operators.normalize import conform_bronze
from barlake.sources.partitioning import Layout
from barlake.sources.table import PartitionedTable, Scope


@dataclass(frozen=True)
class BarJournal:
    """The earliest version of each bar, valid or not, partitioned by bar timestamp.

    There is one row per bar, however often it is received. Rows are independent, so unlike merged
    silver this needs no auxiliary tables, and late-arriving bars are simply appended.
    """

    spark: SparkSession
    path: str
    interval: str
    layout: Layout = Layout()

    @property
    def copies(self) -> PartitionedTable:
        """The underlying table, including invalid rows."""
        return PartitionedTable.over_time(self.spark, self.path, self.layout, "date")

    def merge(self, raw_df: DataFrame) -> Scope:
        """Merge raw rows and return the tickers and periods of those not already superseded."""
        incoming_df = drop_null_keys(conform_bronze(raw_df))
        self.copies.declare(incoming_df.schema)
        arrivals = Arrivals.of(
            incoming_df, [self.copies], EARLIEST_WINS, merge_grain(self.interval)
        )
        scope = arrivals.scope
        is_insert = col(IS_STORED_COL).isNull()
        if not scope.is_empty:
            deduplicated_df = deduplicate_bars(
                get_merge_candidates(self.copies, scope, incoming_df, lit(True)),
                DEDUP_KEY,
            )
            self.copies.renew(
                deduplicated_df, scope, is_insert, arrivals.contested, arrivals.gaining
            )
        return scope

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read the valid bars, optionally restricted to ``scope``."""
        return self.copies.read(scope).filter(is_valid_bar())

    def near(self, scope: Scope) -> DataFrame:
        """Read all valid bars in the periods and ticker buckets that ``scope`` overlaps."""
        return self.copies.near(scope).filter(is_valid_bar())
