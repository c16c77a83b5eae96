"""Storage locations and accessors for the layers of the data lake."""

import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake.functions.time import snapshot_day
from barlake.operators.relational import stack
from barlake.sources import files, schemas
from barlake.sources.partitioning import Layout
from barlake.sources.scratch import (
    create_empty_df,
    scratch_path,
    short_lived_intermediates,
)
from barlake.sources.switched import BlueGreenDataset
from barlake.sources.table import PartitionedTable
from barlake.sources.warehouse import Warehouse

ENRICHED_PRICES = "enriched_prices"
MONTHLY_SUMMARY = "monthly_summary"
TOP_PERFORMERS = "top_performers"
GOLD_DATASETS = {
    ENRICHED_PRICES: schemas.ENRICHED_SCHEMA,
    MONTHLY_SUMMARY: schemas.SUMMARY_SCHEMA,
    TOP_PERFORMERS: schemas.SUMMARY_SCHEMA,
}

_INTERVAL_PREFIX = "bar_interval="


@dataclass(frozen=True)
class Lake:
    """Raw snapshots (bronze), cleaned histories (silver), derived datasets (gold) and SQL tables.

    Bronze and silver have one root directory per bar interval, so intervals never mix.
    Gold and the SQL tables hold the most recently refreshed interval. Reports and chart
    datasets are written under ``work_path``, which defaults to a warehouse subdirectory.
    """

    spark: SparkSession
    bronze_path: str
    silver_path: str
    gold_path: str
    warehouse_path: str
    database: str = "barlake"
    layout: Layout = Layout()
    work_path: str | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        database: str = "barlake",
        layout: Layout = Layout(),
    ) -> "Lake":
        """Return a lake with all its layers under ``root``."""
        paths = (
            f"{root}/{layer}" for layer in ("bronze", "silver", "gold", "warehouse")
        )
        return cls(spark, *paths, database, layout, root)

    @classmethod
    def fresh(cls, spark: SparkSession, layout: Layout) -> "Lake":
        """Return an empty lake in the shared scratch directory, with a unique database name."""
        database = f"barlake_{uuid.uuid4().hex[:12]}"
        return cls.under(spark, scratch_path(spark, "lake"), database, layout)

    def work_folder(self, name: str) -> str:
        """Return a directory path for job output that is not part of a layer."""
        return f"{self.work_path or self.warehouse_path + '/_work'}/{name}"

    def working(self) -> AbstractContextManager[None]:
        """Return a context manager that deletes its intermediate tables on exit.

        The tables default to the lake's own storage, so no separate scratch location is required.
        """
        return short_lived_intermediates(self.spark, self.work_folder("scratch"))

    def bronze(self, interval: str) -> PartitionedTable:
        """Return the bronze table: one unvalidated snapshot per ticker and UTC day."""
        path = _interval_root(self.bronze_path, interval)
        by_snapshot = self.layout.by_time("snapshot", snapshot_day)
        return PartitionedTable(
            self.spark, path, by_snapshot, ("ticker", "snapshot", "row_pos")
        )

    def all_bronze(self) -> DataFrame:
        """Union the snapshots of all intervals, adding a ``bar_interval`` column."""
        intervals = (
            unquote(root.removeprefix(_INTERVAL_PREFIX))
            for root in files.children(self.spark, self.bronze_path)
            if root.startswith(_INTERVAL_PREFIX)
        )
        interval_dfs = (
            self.bronze(interval).read().withColumn("bar_interval", lit(interval))
            for interval in intervals
        )
        schema = f"bar_interval string, {schemas.BRONZE_SCHEMA}, request_id bigint"
        return stack(create_empty_df(self.spark, schema), *interval_dfs)

    def silver(self, interval: str) -> PartitionedTable:
        """Return the silver table: one cleaned bar per ticker and timestamp, with its return."""
        path = _interval_root(self.silver_path, interval)
        return PartitionedTable(
            self.spark, path, self.layout.by_ticker(), ("ticker", "date")
        )

    def has_gold(self, name: str) -> bool:
        """Return whether a gold dataset has been written."""
        return self._gold(name).location() is not None

    def read_gold(self, name: str) -> DataFrame:
        """Read a gold dataset, or return an empty DataFrame if it has not been written."""
        if not self.has_gold(name):
            return create_empty_df(self.spark, GOLD_DATASETS[name])
        return self._gold(name).read()

    def write_gold(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a gold dataset and read it back. A failed write leaves it unchanged."""
        return self._gold(name).write(df)

    def mark_gold(self, *, finished: bool) -> None:
        """Record that a rebuild of the gold datasets has started or finished."""
        state = "finished" if finished else "unfinished"
        files.write_text(self.spark, f"{self.gold_path}/_state", state)

    def gold_is_unfinished(self) -> bool:
        """Return whether a rebuild is incomplete, so gold datasets may come from different runs."""
        return files.read_text(self.spark, f"{self.gold_path}/_state") == "unfinished"

    @property
    def warehouse(self) -> Warehouse:
        """The published SQL tables."""
        return Warehouse(self.spark, self.warehouse_path, self.database)

    def _gold(self, name: str) -> BlueGreenDataset:
        return BlueGreenDataset(self.spark, f"{self.gold_path}/{name}")


def _interval_root(layer_path: str, interval: str) -> str:
    return f"{layer_path}/{_INTERVAL_PREFIX}{quote(interval, safe='')}"
