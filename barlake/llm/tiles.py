"""Co-locate hash bucket members in bounded-size tiles for pairwise comparison.

Each member has a ``node``, bucket key columns and a ``clique``. Members with the same non-null
``clique`` are already known to be connected, so they do not need to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from barlake.operators.relational import broadcast_if_small
from barlake.sources.scratch import materialize


def crowded_buckets(
    members: DataFrame, bucket_cols: list[str], tile_rows: int
) -> DataFrame:
    """Return buckets with over ``tile_rows`` members and the number of ``parts`` to split them into.

    ``core`` is a bucket's largest clique. All other members go in the first ``loose_parts`` parts.
    """
    row_count = col("rows")
    core_row_count = col("core_rows")
    oversized_buckets = (
        members.groupBy(*bucket_cols, "clique")
        .agg(count("*").alias("rows"), count("clique").alias("clique_rows"))
        .groupBy(*bucket_cols)
        .agg(
            F.sum(row_count).alias("rows"),
            F.max("clique_rows").alias("core_rows"),
            max_by("clique", "clique_rows").alias("core"),
        )
        .filter(row_count > tile_rows)
        .withColumn("loose_parts", ceil((row_count - core_row_count) / tile_rows))
        .withColumn("parts", col("loose_parts") + ceil(core_row_count / tile_rows))
        .select(*bucket_cols, "parts", "loose_parts", "core")
    )
    oversized_buckets = materialize(oversized_buckets, "crowded-buckets")
    return broadcast_if_small(oversized_buckets, oversized_buckets.count())


def assign_tiles(
    members: DataFrame, bucket_cols: list[str], oversized_buckets: DataFrame
) -> DataFrame:
    """Assign ``members`` to tiles so that each pair in a bucket is compared at most once.

    A normal bucket is a single tile. An oversized bucket is split into parts by hashing ``node``,
    with one tile per part and per pair of parts, excluding tiles with only core members. Rows with
    ``side`` 0 are compared with each other. Rows with ``side`` -1 are compared with those with
    ``side`` 1, which sort after them.
    """
    num_parts, non_core_parts = (
        coalesce(name, lit(1)) for name in ("parts", "loose_parts")
    )
    in_core = col("clique") == col("core")
    node_hash = xxhash64("node")
    other_part = col("other")
    part = when(
        in_core, non_core_parts + pmod(node_hash, num_parts - non_core_parts)
    ).otherwise(pmod(node_hash, non_core_parts))
    parts_to_compare = when(in_core, non_core_parts).otherwise(num_parts)
    return (
        members.join(oversized_buckets, bucket_cols, "left")
        .withColumn(
            "other",
            explode(when(parts_to_compare > 0, sequence(lit(0), parts_to_compare - 1))),
        )
        .select(
            *members.columns,
            (least(part, other_part) * num_parts + greatest(part, other_part)).alias(
                "tile"
            ),
            signum(part - other_part).cast("byte").alias("side"),
        )
        .repartition(*bucket_cols, "tile")
        .sortWithinPartitions(*bucket_cols, "tile", "side")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], bucket_cols: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a task's rows rebatched on tile boundaries, with ``(start, middle, stop)`` per tile.

    Rows in ``[start, middle)`` are compared with rows in ``[middle, stop)``. If all rows in a tile
    are compared with each other, ``middle`` equals ``start``.
    """
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = _tile_bounds(rows, bucket_cols)
        last_start = bounds[-1, 0]
        if last_start:
            yield rows[:last_start], bounds[:-1]
        remainder = rows[last_start:]
    if remainder is not None:
        yield remainder, _tile_bounds(remainder, bucket_cols)


def _tile_bounds(rows: pa.RecordBatch, bucket_cols: list[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(rows[name][1:], rows[name][:-1]) for name in (*bucket_cols, "tile")
    ]
    starts = np.flatnonzero(
        np.r_[True, np.any([np.asarray(mask) for mask in key_changes], axis=0)]
    )
    middles = starts + np.add.reduceat(
        rows["side"].to_numpy() < 0, starts, dtype=np.int64
    )
    return np.column_stack([starts, middles, np.r_[starts[1:], len(rows)]])
