"""Sparse return vectors per ticker, and tiled pairwise comparison of those vectors.

A self-join on date would shuffle one row per ticker pair and day. Instead, tickers are
partitioned into blocks, and each pair of blocks forms a tile that one task compares using matrix
multiplication. Pairs exist only as matrix entries within a task; only relevant pairs are emitted.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations_with_replacement, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
)

from barlake.sources import files
from barlake.sources.scratch import scratch_path

# Target number of returns per block, which keeps a tile within a few hundred megabytes.
RETURNS_PER_BLOCK = 2_000_000

_PANEL_TICKERS = 256
_MAX_PANELS_IN_MEMORY = 6
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Panel:
    """A dense returns matrix for a batch of tickers, over the union of their days."""

    rows: np.ndarray
    days: np.ndarray
    values: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table, rows: np.ndarray) -> "Panel":
        """Build a panel from the given rows of ``vectors``, filling missing returns with 0."""
        selected = vectors.select(["days", "returns"]).take(rows).combine_chunks()
        row_idx = pc.list_parent_indices(selected["days"]).to_numpy()
        days, col_idx = np.unique(
            pc.list_flatten(selected["days"]).to_numpy(), return_inverse=True
        )
        values = np.zeros((len(rows), len(days)))
        present = np.zeros((len(rows), len(days)), bool)
        values[row_idx, col_idx] = pc.list_flatten(selected["returns"]).to_numpy()
        present[row_idx, col_idx] = True
        return cls(rows, days, values, present)

    def shared_with(self, other: "Panel") -> "Panel":
        """Return this panel restricted to the days it shares with ``other``."""
        shared = np.isin(self.days, other.days, assume_unique=True)
        if shared.all():
            return self
        return Panel(
            self.rows,
            self.days[shared],
            self.values[:, shared],
            self.present[:, shared],
        )


# Takes a tile sorted by ticker in byte order, and its panel pairs aligned on their shared days.
# For stored blocks, the tile contains only the ticker column.
TileComparator = Callable[[pa.Table, Iterator[tuple[Panel, Panel]]], pa.Table]


def return_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect ``days`` and ``returns`` arrays for each ticker with at least ``min_returns``.

    Row size is bounded by the number of calendar days.
    """
    point = struct(unix_date(col("date").cast("date")).alias("day"), "daily_return")
    return (
        returns.groupBy("ticker")
        .agg(sort_array(collect_list(point)).alias("points"))
        .filter(size("points") >= min_returns)
        .select(
            "ticker",
            col("points.day").alias("days"),
            col("points.daily_return").alias("returns"),
        )
    )


def has_variance() -> Column:
    """Return a predicate that is true when a vector's returns are not all equal."""
    return array_min("returns") < array_max("returns")


def split_into_panels(
    vectors: pa.Table, rows: np.ndarray | None = None
) -> Iterator[Panel]:
    """Split vectors into panels, grouping tickers by start date to keep each panel narrow."""
    rows = np.arange(vectors.num_rows) if rows is None else rows
    first_days = pc.list_element(vectors["days"], 0).to_numpy()[rows]
    sorted_rows = rows[np.argsort(first_days, kind="stable")]
    for start in range(0, len(sorted_rows), _PANEL_TICKERS):
        yield Panel.of(vectors, sorted_rows[start : start + _PANEL_TICKERS])


def compare_all_pairs(
    vectors: DataFrame,
    compare: TileComparator,
    schema: str,
    min_days: int,
    returns_per_block: int = RETURNS_PER_BLOCK,
) -> DataFrame:
    """Compare each pair of stored vectors that could share ``min_days``, in exactly one tile.

    Tickers are range-partitioned into blocks by date range, so block pairs with too little overlap
    are pruned. Each block is written once and read by its tiles instead of being shuffled to each.
    """
    spark = vectors.sparkSession
    num_tickers, num_returns = vectors.agg(count("*"), F.sum(size("days"))).first()
    num_cores = spark.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.isqrt(4 * num_cores), num_tickers // _PANEL_TICKERS
    )
    num_blocks = max(
        math.ceil((num_returns or 0) / returns_per_block), blocks_for_parallelism, 1
    )
    first_day = element_at("days", 1)
    last_day = element_at("days", -1)
    folder = files.qualify_path(spark, scratch_path(spark, "blocks"))
    partitioned_df = vectors.repartitionByRange(
        num_blocks, first_day, last_day, "ticker"
    )
    partitioned_df = partitioned_df.withColumn("block", spark_partition_id())
    sorted_df = partitioned_df.sortWithinPartitions("block", first_day, "ticker")
    sorted_df.write.partitionBy("block").parquet(folder)

    block_ranges = (
        spark.read.schema(partitioned_df.schema)
        .parquet(folder)
        .groupBy("block")
        .agg(F.min(first_day).alias("first"), F.max(last_day).alias("last"))
    )
    overlap_days = (
        least("last", "partner_last") - greatest("first", "partner_first") + 1
    )
    return (
        block_ranges.withColumn(
            "partner", explode(sequence("block", lit(num_blocks - 1)))
        )
        .join(block_ranges.toDF("partner", "partner_first", "partner_last"), "partner")
        .filter(overlap_days >= min_days)
        .select("block", "partner")
        .repartitionByRange(
            min(math.comb(num_blocks + 1, 2), _MAX_TASKS), "block", "partner"
        )
        .mapInArrow(
            partial(_compare_stored_tiles, folder=folder, compare=compare), schema
        )
    )


def compare_within(
    vectors: DataFrame,
    keys: Sequence[str],
    compare: TileComparator,
    schema: str,
    num_tasks: int,
) -> DataFrame:
    """Compare vectors pairwise within each group; the ``blocks`` column gives its block count."""

    def compare_group(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile, tile["low_block"][0] == tile["high_block"][0], compare
        )

    tile_key = [*keys, "low_block", "high_block"]
    return (
        vectors.withColumn("block", pmod(xxhash64("ticker"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        # Tiles are compute-heavy for their size, so prevent size-based partition coalescing.
        .repartition(num_tasks, *tile_key)
        .groupBy(tile_key)
        .applyInArrow(compare_group, schema)
    )


def _compare_stored_tiles(
    batches: Iterator[pa.RecordBatch], folder: str, compare: TileComparator
) -> Iterator[pa.RecordBatch]:
    """Compare each tile, reading a few panels at a time so memory does not grow with block size."""
    arrow_fs, path = files.resolve_arrow_path(folder)

    def read_block(block: int, *columns: str) -> Iterator[pa.Table]:
        entries = arrow_fs.get_file_info(fs.FileSelector(f"{path}/block={block}"))
        for name in sorted(
            entry.path for entry in entries if entry.extension == "parquet"
        ):
            with pq.ParquetFile(
                name, filesystem=arrow_fs, buffer_size=2**20, pre_buffer=False
            ) as file:
                chunks = file.iter_batches(
                    _PANEL_TICKERS, columns=columns, use_threads=False
                )
                yield from map(pa.table, chunks)

    def read_panels(block: int, indices: np.ndarray, skip: int = 0) -> Iterator[Panel]:
        for panel_idx, chunk in enumerate(read_block(block, "days", "returns")):
            rows, indices = np.split(indices, [len(chunk)])
            if panel_idx >= skip:
                yield replace(Panel.of(chunk, np.arange(len(chunk))), rows=rows)

    def iter_pairs(
        low: int, high: int, indices: list[np.ndarray]
    ) -> Iterator[tuple[Panel, Panel]]:
        left_panels = read_panels(low, indices[0])
        num_consumed = 0
        while buffer := list(islice(left_panels, _MAX_PANELS_IN_MEMORY)):
            if low == high:
                num_consumed += len(buffer)
                yield from combinations_with_replacement(buffer, 2)
            for right in read_panels(high, indices[-1], num_consumed):
                yield from product(buffer, [right])
            buffer.clear()

    for batch in batches:
        for low, high in (pair.values() for pair in batch.to_pylist()):
            sides = [
                pa.concat_tables(read_block(block, "ticker"))
                for block in sorted({low, high})
            ]
            tile = pa.concat_tables(sides)
            order = pc.sort_indices(tile["ticker"]).to_numpy()
            indices = np.split(np.argsort(order), [len(side) for side in sides[:-1]])
            pairs = _align_panels(iter_pairs(low, high, indices))
            yield from compare(tile.take(order), pairs).to_batches()


def _compare_tile(
    tile: pa.Table, is_diagonal: bool, compare: TileComparator
) -> pa.Table:
    tile = tile.sort_by("ticker")
    block_ids = tile["block"].to_numpy()
    sides = [
        list(split_into_panels(tile, np.flatnonzero(block_ids == block)))
        for block in np.unique(block_ids)
    ]
    if is_diagonal:
        pairs = combinations_with_replacement(sides[0], 2)
    else:
        pairs = product(*sides) if len(sides) == 2 else ()
    return compare(tile, _align_panels(pairs))


def _align_panels(
    pairs: Iterable[tuple[Panel, Panel]],
) -> Iterator[tuple[Panel, Panel]]:
    return ((left.shared_with(right), right.shared_with(left)) for left, right in pairs)
