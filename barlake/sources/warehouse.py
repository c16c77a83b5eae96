"""Spark catalog tables, each backed by a copy of a dataset that persists across sessions."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from barlake.sources import files
from barlake.sources.scratch import create_empty_df
from barlake.sources.switched import BlueGreenDataset


@dataclass(frozen=True)
class Warehouse:
    """The tables of one catalog database, stored under ``path``.

    Writing a new version does not affect readers, and a failed write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    database: str

    def publish(self, name: str, df: DataFrame) -> None:
        """Overwrite table ``name`` with ``df`` and register it in the catalog."""
        self._dataset(name).write(df)
        self._register(name, df.schema)

    def names(self) -> list[str]:
        """List the tables published by any session."""
        table_dirs = files.children(self.spark, self.path)
        return [name for name in table_dirs if self._dataset(name).location()]

    def open(self) -> None:
        """Register the current version of every published table in this session's catalog.

        Spark's default catalog is lost when the session ends. A shared catalog does not need this.
        """
        for name in self.names():
            self._register(name, self._dataset(name).read().schema)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in this session's catalog."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.spark.table(self._qualified(name))

    def sql(
        self, statement: str, args: dict[str, Any] | list[Any] | None = None
    ) -> DataFrame:
        """Run a Spark SQL statement, resolving unqualified table names in this database."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        self._create_database()
        catalog.setCurrentDatabase(f"`{self.database}`")
        try:
            return self.spark.sql(statement, args)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return one ``(table_name, row_count)`` row for each of the given tables."""
        count_dfs = (
            self.table(name).select(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in names
        )
        empty_df = create_empty_df(self.spark, "table_name string, row_count bigint")
        return reduce(DataFrame.union, count_dfs, empty_df)

    def _register(self, name: str, schema: StructType) -> None:
        """Point the catalog at the current version, atomically unless the schema has changed."""
        table = self._qualified(name)
        location = files.qualify_path(self.spark, self._dataset(name).location())
        if self.has_table(name) and self.table(name).schema == schema.toNullable():
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}"
            )
            return
        self._create_database()
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(table, location, "parquet", schema)

    def _create_database(self) -> None:
        location = _quote_sql_string(files.qualify_path(self.spark, self.path))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )

    def _dataset(self, name: str) -> BlueGreenDataset:
        return BlueGreenDataset(self.spark, f"{self.path}/{name}")

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
