"""Arrow batch helpers for per-partition operations that only need adjacent rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply ``mapInArrow``, supporting any column names and matching ``schema`` by name."""
    input_cols, output_cols = df.columns, schema.names

    def apply_transform(batches: Batches) -> Batches:
        non_empty = (
            batch.rename_columns(input_cols) for batch in batches if batch.num_rows
        )
        return (batch.select(output_cols) for batch in transform(non_empty))

    return df.toDF(*(f"_{i}" for i in range(len(input_cols)))).mapInArrow(
        apply_transform, schema
    )


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row and each row where ``keys`` change. Keys must be non-null."""
    mask = np.zeros(batch.num_rows, bool)
    mask[0] = True
    for key in keys:
        mask[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return mask
