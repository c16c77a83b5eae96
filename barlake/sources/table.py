"""Keyed replacement on partitioned Parquet, using Spark's dynamic partition overwrite."""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from barlake.functions.columns import named
from barlake.operators.relational import ticker_join_condition, stack
from barlake.plans.concurrency import run_concurrently
from barlake.sources import files
from barlake.sources.encoding import compressed_parquet_writer
from barlake.sources.partitioning import ByTicker, Grain, Layout, Partitioning
from barlake.sources.scratch import create_empty_df, materialize_with_metrics

PERIOD_COL = "period_start"

# Compact a partition instead of appending if it exceeds this file count and its average file
# size is below this threshold.
_MAX_SMALL_FILES = 64
_SMALL_FILE_BYTES = 8 * 2**20

# Skip the shuffle before a write if the output files would average at least this many rows.
_ROWS_WORTH_A_FILE = 20_000


def period_start(day: Column, grain: Grain) -> Column:
    """Truncate ``day`` to the start of its period, aliased as the ``Scope`` period key."""
    return (day if grain == "day" else trunc(day, grain)).alias(PERIOD_COL)


def collect_partition_keys(period: Column, buckets: ByTicker | None) -> Column:
    """Aggregate the distinct ``(period, bucket)`` pairs, bounded by the calendar and layout."""
    return collect_set(struct(period, buckets.number() if buckets else lit(0)))


@dataclass(frozen=True)
class Scope:
    """The subset of a table that matches a row of ``keys`` on all key columns.

    In a time-partitioned table, the ``period_start`` key matches all rows in that period at the
    given ``grain``, and ``since`` excludes rows before that date.
    ``cells`` caches the ``collect_partition_keys`` result for each requested bucketing scheme.
    """

    keys: DataFrame
    grain: Grain | None = None
    since: date | None = None
    cells: dict[ByTicker | None, list[Row]] = field(default_factory=dict)

    @classmethod
    def of(
        cls, rows: DataFrame, *columns: Column | str, grain: Grain | None = None
    ) -> "Scope":
        """Build a scope from the distinct keys in ``rows``.

        The rebalance hint lets Spark split a skewed key when joining a table with these keys.
        """
        return cls(rows.select(*columns).distinct().hint("rebalance"), grain)

    def tickers(self, since: date | None = None) -> "Scope":
        """Return a scope covering all rows of these tickers, optionally from ``since`` onward."""
        return Scope(self.keys.select("ticker"), since=since)

    def inside(self, rows: DataFrame, partitioning: Partitioning) -> DataFrame:
        """Return the rows in this scope, using a semi join."""
        return self._join(rows, partitioning, "left_semi")

    def outside(self, rows: DataFrame, partitioning: Partitioning) -> DataFrame:
        """Return the rows outside this scope, using an anti join."""
        return self._join(rows, partitioning, "left_anti")

    def in_cells(
        self,
        rows: DataFrame,
        partitioning: Partitioning,
        buckets: ByTicker,
        wanted: bool = True,
    ) -> DataFrame:
        """Filter to rows that share a period and ticker bucket with a key.

        The result is a superset of this scope, but avoids the join that ``inside`` needs.
        Pass ``wanted=False`` to invert the filter.
        """
        num_buckets = buckets.buckets
        epoch = date(1970, 1, 1)
        key_ids = [
            (day - epoch).days * num_buckets + bucket
            for day, bucket in self._cells(buckets)
        ]
        key_id = (
            unix_date(period_start(partitioning.day(), self.grain)) * num_buckets
            + buckets.number()
        )
        is_match = expr(
            f"_cell IN ({', '.join(map(str, key_ids))})" if key_ids else "false"
        )
        return (
            rows.withColumn("_cell", key_id)
            .filter(is_match if wanted else ~is_match)
            .drop("_cell")
        )

    def narrow(self, partitions: list[int], partitioning: Partitioning) -> list[int]:
        """Prune ``partitions`` to those that can contain rows in this scope.

        The data collected to the driver is bounded by the bucket count or the calendar.
        """
        if self.since:
            partitions = [
                value
                for value in partitions
                if value >= partitioning.folder(self.since)
            ]
        if self.grain:
            matching_values = {
                value
                for day in self._periods()
                for value in partitioning.span(day, self.grain)
            }
        elif partitioning.source in self.keys.columns and partitioning != ByTicker(1):
            values_df = self.keys.select(partitioning.number()).distinct()
            matching_values = {value for (value,) in values_df.collect()}
        else:
            return partitions
        return [value for value in partitions if value in matching_values]

    def buckets_in(
        self, folder: int, partitioning: Partitioning, buckets: ByTicker
    ) -> set[int]:
        """Return the buckets of time partition ``folder`` that can contain rows in this scope."""
        if buckets == ByTicker(1) or "ticker" not in self.keys.columns:
            return set(range(buckets.buckets))
        return {
            bucket
            for day, bucket in self._cells(buckets)
            if not self.grain or folder in partitioning.span(day, self.grain)
        }

    @property
    def first_day(self) -> date:
        """The start date of the earliest period, or ``date.max`` if there are no periods."""
        return min(self._periods(), default=date.max)

    @property
    def is_empty(self) -> bool:
        """Whether a period-based scope contains no periods."""
        return not self._periods()

    def _periods(self) -> set[date]:
        return {day for day, _ in self._cells(next(iter(self.cells), None))}

    def _cells(self, buckets: ByTicker | None) -> list[Row]:
        if buckets not in self.cells:
            period = col(PERIOD_COL) if self.grain else lit(None).cast("date")
            self.cells[buckets] = self.keys.agg(
                collect_partition_keys(period, buckets)
            ).first()[0]
        return self.cells[buckets]

    def _join(self, rows: DataFrame, partitioning: Partitioning, how: str) -> DataFrame:
        def build_condition(name: str) -> Column:
            key = col(f"_key_{name}")
            if name == PERIOD_COL:
                return period_start(partitioning.day(), self.grain) == key
            return (
                ticker_join_condition(col(name), key)
                if name == "ticker"
                else col(name) == key
            )

        join_keys = self.keys.columns
        conditions = [build_condition(name) for name in join_keys]
        if self.since:
            conditions.append(
                partitioning.day() >= lit(self.since.isoformat()).cast("date")
            )
        return rows.join(
            self.keys.toDF(*(f"_key_{name}" for name in join_keys)), conditions, how
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table that any Spark job can read, with one writer at a time.

    The schema is stored alongside the data, so reads skip schema inference from footers and
    columns can be added over time. Spark stages an overwrite until every task has succeeded, so
    new rows may be derived from the rows they replace, and a failed job leaves the table unchanged.

    If ``buckets`` is set, each partition is subpartitioned by ticker bucket.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning
    order: Sequence[str]
    buckets: ByTicker | None = None

    @classmethod
    def over_time(
        cls, spark: SparkSession, path: str, layout: Layout, time_col: str
    ) -> "PartitionedTable":
        """Return a table keyed by ticker and ``time_col``, partitioned by period and bucket."""
        return cls(
            spark,
            path,
            layout.by_time(time_col),
            ("ticker", time_col),
            layout.within_period(),
        )

    def exists(self) -> bool:
        """Return whether the table has been declared or written, even if it is empty."""
        return files.exists(self.spark, self._schema_path)

    def declare(self, schema: StructType) -> None:
        """Create the table, or add any columns of ``schema`` that it is missing."""
        existing_schema = self._schema() or StructType()
        new_fields = []
        for column in schema.toNullable():
            if column.name not in existing_schema.names:
                new_fields.append(column)
            elif existing_schema[column.name].dataType != column.dataType:
                raise ValueError(
                    f"{self.path} holds {existing_schema[column.name].simpleString()}, "
                    f"not {column.simpleString()}"
                )
        if new_fields:
            files.write_text(
                self.spark,
                self._schema_path,
                StructType([*existing_schema, *new_fields]).json(),
            )

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read all rows, or only those in ``scope``. Pruned partitions are never listed."""
        df = self.around(scope)
        return df if scope is None else scope.inside(df, self.partitioning)

    def around(self, scope: Scope | None) -> DataFrame:
        """Read all rows of the partitions that overlap ``scope``."""
        return self._scan(self._folders(scope))

    def near(self, scope: Scope) -> DataFrame:
        """Read all rows that share a period and bucket with a key in ``scope``, without a join."""
        return scope.in_cells(self.around(scope), self.partitioning, self.buckets)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without modifying existing files."""
        self._stored_numbers(self.path, self.partitioning)
        self._write(rows, "append")

    def replace(self, rows: DataFrame, scope: Scope, is_grouped: bool = False) -> None:
        """Replace the existing rows in ``scope`` with ``rows``, which must all be in that scope.

        Set ``is_grouped`` to skip a shuffle when each Spark partition spans few table partitions.
        """
        partitions = self._folders(scope)
        if not partitions:
            self._write(rows, "overwrite", is_grouped)
            return
        existing_df = self._scan(partitions)
        retained_df = scope.outside(existing_df, self.partitioning)
        if is_grouped and not self._has_few_folders:
            with_partition_df = retained_df.withColumn("_folder", self.folder_name())
            retained_df = with_partition_df.hint("rebalance", "_folder").drop("_folder")
        self._rewrite(existing_df, stack(rows, retained_df), is_grouped)

    def load(self, rows: DataFrame, scope: Scope) -> None:
        """Bulk-load ``rows`` like ``replace``. The input should be cheap to read twice.

        Loading into an empty table skips the shuffle, unless that would create many small files.
        """
        if self._folders(None) or self._has_few_folders:
            self.replace(rows, scope)
            return
        task_partitions_df = rows.select(spark_partition_id(), self.folder_name()).toDF(
            "task", "folder"
        )
        (rows_per_file,) = (
            task_partitions_df.groupBy("task", "folder")
            .count()
            .agg(avg("count"))
            .first()
        )
        self._write(
            rows, "overwrite", is_grouped=(rows_per_file or 0) >= _ROWS_WORTH_A_FILE
        )

    def revise(self, rows: DataFrame, scope: Scope) -> None:
        """Replace the rows in ``scope``, writing only the changes. ``order`` must be a unique key.

        A partition is rewritten only if it has updates or deletes, or needs small-file compaction.
        Otherwise inserts are appended, and unchanged partitions are skipped. The diff is computed
        against the stored data, so retrying an interrupted call completes it.
        """
        self.declare(rows.schema)
        partitions = self._folders(scope)
        if not partitions:
            self._write(rows, "append")
            return
        existing_df = self._scan(partitions)
        sign = col("_sign")
        partition = self.folder_name()
        signed_df = stack(
            scope.inside(existing_df, self.partitioning).withColumn("_sign", lit(-1)),
            rows.withColumn("_sign", lit(1)),
        )
        diff_df = signed_df.groupBy(*map(named, existing_df.columns)).agg(
            F.sum(sign).alias("_sign")
        )
        changes_df, metrics = materialize_with_metrics(
            diff_df.filter(sign != 0),
            "changes",
            losing=collect_set(when(sign < 0, partition)),
            gaining=collect_set(when(sign > 0, partition)),
        )
        to_rewrite = sorted(
            {*metrics["losing"], *self._fragmented(existing_df, metrics["gaining"])}
        )
        upserts_df = changes_df.filter(sign > 0).drop("_sign")
        writes = []
        if to_rewrite:
            affected_df = self._scan(to_rewrite)
            retained_df = affected_df.join(
                changes_df.filter(sign < 0), list(self.order), "left_anti"
            )
            merged_df = stack(
                upserts_df.filter(partition.isin(to_rewrite)), retained_df
            )
            writes.append(partial(self._rewrite, affected_df, merged_df))
        if set(metrics["gaining"]) - set(to_rewrite):
            writes.append(
                partial(
                    self._write,
                    upserts_df.filter(~partition.isin(to_rewrite)),
                    "append",
                )
            )
        run_concurrently(self.spark, *writes)

    def renew(
        self,
        rows: DataFrame,
        scope: Scope,
        is_insert: Column,
        modified_partitions: Collection[str],
        insert_partitions: Collection[str],
    ) -> None:
        """Replace the rows of ``near(scope)`` with ``rows``, using a precomputed diff.

        ``modified_partitions`` have updates or deletes and are rewritten. Those only in
        ``insert_partitions`` get the rows matching ``is_insert`` appended. There is no shuffle,
        so each Spark partition of ``rows`` should span few table partitions.
        """
        existing_df = self.around(scope)
        partition = self.folder_name()
        columns = list(map(named, existing_df.columns))
        to_rewrite = sorted(
            {
                *modified_partitions,
                *self._fragmented(existing_df, list(insert_partitions)),
            }
        )
        # Append first, because ``rows`` may be derived from files that the rewrite replaces.
        if to_append := sorted(set(insert_partitions) - set(to_rewrite)):
            inserts_df = rows.filter(partition.isin(to_append) & is_insert).select(
                columns
            )
            self._write(inserts_df, "append", is_grouped=True)
        if to_rewrite:
            affected_df = self._scan(to_rewrite)
            retained_df = scope.in_cells(
                affected_df, self.partitioning, self.buckets, wanted=False
            )
            replacement_df = rows.filter(partition.isin(to_rewrite)).select(columns)
            self._rewrite(
                affected_df, stack(retained_df, replacement_df), is_grouped=True
            )

    def folder_name(self) -> Column:
        """Return each row's leaf partition path, relative to the table root."""
        segments = (
            concat(lit(f"{level.column}="), level.number()) for level in self._levels
        )
        return concat_ws("/", *segments)

    @property
    def _levels(self) -> list[Partitioning]:
        return (
            [self.partitioning, self.buckets] if self.buckets else [self.partitioning]
        )

    @property
    def _has_few_folders(self) -> bool:
        return all(level.has_few_folders for level in self._levels)

    def _files(self, existing_df: DataFrame) -> list[tuple[str, str]]:
        """Return the partition path and file name of each input file of a scan."""
        paths = (
            uri.split("/")[-len(self._levels) - 1 :] for uri in existing_df.inputFiles()
        )
        return [("/".join(segments), file_name) for *segments, file_name in paths]

    def _fragmented(self, existing_df: DataFrame, partitions: list[str]) -> list[str]:
        file_counts = Counter(partition for partition, _ in self._files(existing_df))
        return [
            partition
            for partition in partitions
            if (count := file_counts[partition]) > _MAX_SMALL_FILES
            and files.size_in_bytes(self.spark, f"{self.path}/{partition}")
            < count * _SMALL_FILE_BYTES
        ]

    def _write(self, rows: DataFrame, mode: str, is_grouped: bool = False) -> None:
        self.declare(rows.schema)
        null_key_error = raise_error(
            f"A row for {self.path} has no {self.partitioning.source}"
        )
        partition_cols = {
            level.column: coalesce(level.number(), null_key_error)
            for level in self._levels
        }
        output_df = rows.withColumns(partition_cols)
        if not is_grouped and not self._has_few_folders:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        writer = compressed_parquet_writer(
            output_df.sortWithinPartitions(*partition_cols, *self.order)
        ).mode(mode)
        writer.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _rewrite(
        self, existing_df: DataFrame, rows: DataFrame, is_grouped: bool = False
    ) -> None:
        """Overwrite ``existing_df``, a scan of whole partitions, with ``rows``."""
        sample_file_by_partition = dict(self._files(existing_df))
        self._write(rows, "overwrite", is_grouped)
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data.
        for partition, file_name in sample_file_by_partition.items():
            if files.exists(self.spark, f"{self.path}/{partition}/{file_name}"):
                empty_df = create_empty_df(self.spark, self._schema())
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _scan(self, partitions: list[str]) -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        if not partitions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{p}" for p in partitions)
        )

    def _folders(self, scope: Scope | None) -> list[str]:
        """List the relative paths of the leaf partitions that can contain rows in ``scope``."""
        partition_values = self._stored_numbers(self.path, self.partitioning)
        if scope and partition_values:
            partition_values = scope.narrow(partition_values, self.partitioning)
        top_level_dirs = {
            value: f"{self.partitioning.column}={value}" for value in partition_values
        }
        if not self.buckets:
            return list(top_level_dirs.values())
        partitions = []
        for value, name in top_level_dirs.items():
            buckets = self._stored_numbers(f"{self.path}/{name}", self.buckets)
            if scope:
                buckets = scope.buckets_in(
                    value, self.partitioning, self.buckets
                ) & set(buckets)
            partitions += (
                f"{name}/{self.buckets.column}={bucket}" for bucket in buckets
            )
        return partitions

    def _stored_numbers(self, path: str, level: Partitioning) -> list[int]:
        """List the partition values under ``path``; raise if it uses another partition column."""
        partition_specs = [
            name.split("=") for name in files.children(self.spark, path) if "=" in name
        ]
        if unexpected_cols := {column for column, _ in partition_specs} - {
            level.column
        }:
            raise ValueError(
                f"{path} is partitioned by {min(unexpected_cols)}, not {level.column}"
            )
        return [int(value) for _, value in partition_specs]

    def _schema(self) -> StructType | None:
        schema_json = files.read_text(self.spark, self._schema_path)
        return (
            None
            if schema_json is None
            else StructType.fromJson(json.loads(schema_json))
        )

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"
