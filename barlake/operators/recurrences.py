"""Apply NumPy kernels to sorted series, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]


def map_series(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel(table, start_mask)`` to complete series, each sorted by date.

    Each table holds as many series as fit in an Arrow batch, and ``start_mask`` marks their first
    rows, which avoids a separate call per short series. ``keys`` must keep each series small
    enough to fit in memory: one ticker's daily bars, or one slice of its intraday bars.
    """
    keys = list(keys)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches, keys):
            yield from kernel(table, _series_start_mask(table, keys)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "date")
        .mapInArrow(apply_kernel, schema)
    )


def linear_recurrence(inputs: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i - 1] + inputs[i]`` along the last axis, from ``y = 0``.

    Uses a vectorised prefix scan that doubles its stride each step. Zero decay starts a new series.
    """
    result, weight = (
        np.array(arr, dtype=float) for arr in np.broadcast_arrays(inputs, decay)
    )
    stride = 1
    while weight[..., stride:].any():
        result[..., stride:] += weight[..., stride:] * result[..., :-stride]
        weight[..., stride:] = weight[..., stride:] * weight[..., :-stride]
        stride *= 2
    return result


def positions_in_series(start_mask: np.ndarray) -> np.ndarray:
    """Return each row's 0-based index within its series."""
    indices = np.arange(len(start_mask))
    return indices - np.maximum.accumulate(np.where(start_mask, indices, 0))


def _series_start_mask(table: pa.Table, keys: list[str]) -> np.ndarray:
    start_mask = np.zeros(table.num_rows, dtype=bool)
    start_mask[0] = True
    for key in keys:
        start_mask[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return start_mask


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no series is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        prev_row = buffer[-1][-1:] if buffer else batch[:1]
        start_indices = np.flatnonzero(
            _series_start_mask(pa.Table.from_batches([prev_row, batch]), keys)[1:]
        )
        if len(start_indices):
            yield pa.Table.from_batches(
                [*buffer, batch[: start_indices[-1]]]
            ).combine_chunks()
            buffer, batch = [], batch[start_indices[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
