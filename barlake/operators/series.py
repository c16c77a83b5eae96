"""Per-ticker returns and moving averages over clean bars."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, sqrt, struct, var_pop, when

from barlake.functions.prices import change
from barlake.operators.pieces import Pieces
from barlake.operators.slices import Slices

# Window lengths, in bars, of the moving averages in the gold layer.
MOVING_AVERAGE_WINDOWS = (7, 30, 90)


def daily_window() -> WindowSpec:
    """Return a per-ticker, date-ordered window for clean daily bars, bounded by one row per day."""
    return Window.partitionBy("ticker").orderBy("date")


def bar_return(series: WindowSpec) -> Column:
    """Compute the return from the previous close in ``series``; null for the first bar."""
    return change(col("close"), F.lag("close").over(series))


def with_returns(bars: DataFrame, slices: Slices | Pieces) -> DataFrame:
    """Add ``daily_return``, the bar-to-bar return at any interval, across nights and gaps.

    Passing the ``Pieces`` of the stored bars avoids shuffling them.
    """
    if isinstance(slices, Pieces):
        return slices.look_back(bars, 1, ["daily_return"], _compute_returns)
    return slices.look_back(
        bars, 1, lambda df, window: df.withColumn("daily_return", bar_return(window))
    )


def with_moving_averages(
    bars: DataFrame,
    slices: Slices | Pieces,
    lengths: Sequence[int] = MOVING_AVERAGE_WINDOWS,
) -> DataFrame:
    """Add ``ma_<n>``, the mean close of the last n bars; null until the window is full.

    Passing the ``Pieces`` of the stored bars avoids shuffling them.
    """
    lookback = max(lengths) - 1
    if isinstance(slices, Pieces):
        derive_fn = partial(
            _compute_moving_averages, lengths=lengths, block=_get_block_length(lengths)
        )
        return slices.look_back(
            bars, lookback, [f"ma_{length}" for length in lengths], derive_fn
        )
    return slices.look_back(bars, lookback, partial(moving_averages, lengths=lengths))


def moving_averages(
    bars: DataFrame, series: WindowSpec, lengths: Sequence[int]
) -> DataFrame:
    """Add ``ma_<n>`` columns computed over the ``series`` window.

    Spark recomputes a sliding frame's sum for every row. Summing short blocks first and then
    adding the block sums takes about the square root of that work, and avoids the precision
    loss of subtracting cumulative sums.
    """
    block = _get_block_length(lengths)

    def compute_average(length: int) -> Column:
        remainder = length % block
        terms = [
            F.lag("_block_sum", offset).over(series)
            for offset in range(remainder, length, block)
        ]
        if remainder:
            terms.append(F.sum("close").over(series.rowsBetween(1 - remainder, 0)))
        return when(row_number().over(series) >= length, sum(terms) / length)

    block_sum = F.sum("close").over(series.rowsBetween(1 - block, 0))
    averages = (compute_average(length).alias(f"ma_{length}") for length in lengths)
    return (
        bars.withColumn("_block_sum", block_sum)
        .select("*", *averages)
        .drop("_block_sum")
    )


def with_rolling_stats(
    df: DataFrame, series: WindowSpec, columns: Sequence[str], length: int
) -> DataFrame:
    """Add the ``<column>_mean`` and sample ``<column>_stddev`` of the last ``length`` rows.

    Both are null unless the window has ``length`` non-null values. As with moving averages,
    per-block moments are pooled; constant values give a standard deviation of exactly zero.
    """
    if length < 2:
        raise ValueError("A standard deviation needs at least two rows")
    block = max(size for size in range(1, math.isqrt(length) + 1) if length % size == 0)
    block_window = series.rowsBetween(1 - block, 0)
    num_blocks = length // block

    def compute_block_moments(name: str) -> Column:
        mean = avg(name).over(block_window)
        variance = var_pop(name).over(block_window)
        is_full = F.count(name).over(block_window) == block
        return when(
            is_full, struct(mean.alias("mean"), variance.alias("variance"))
        ).alias(name)

    def pool_moments(name: str) -> list[Column]:
        block_stats = [col(f"_block_{i}.{name}") for i in range(num_blocks)]
        deltas = [stats["mean"] - block_stats[0]["mean"] for stats in block_stats]
        between_sum_sq = (
            sum(delta * delta for delta in deltas) - sum(deltas) ** 2 / num_blocks
        )
        total_sum_sq = block * (
            sum(stats["variance"] for stats in block_stats) + between_sum_sq
        )
        return [
            (block_stats[0]["mean"] + sum(deltas) / num_blocks).alias(f"{name}_mean"),
            sqrt(total_sum_sq / (length - 1)).alias(f"{name}_stddev"),
        ]

    lagged_blocks = {
        f"_block_{n}": F.lag("_block_0", n * block).over(series)
        for n in range(1, num_blocks)
    }
    return (
        df.withColumn("_block_0", struct(*map(compute_block_moments, columns)))
        .withColumns(lagged_blocks)
        .select("*", *(moment for name in columns for moment in pool_moments(name)))
        .drop("_block_0", *lagged_blocks)
    )


def _compute_returns(closes: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    with np.errstate(over="ignore"):
        return [pa.array(closes / np.roll(closes, 1) - 1, mask=counts < 2)]


def _get_block_length(lengths: Sequence[int]) -> int:
    if min(lengths) < 1:
        raise ValueError(f"An average needs at least one bar: {lengths}")
    return math.ceil(math.sqrt(max(lengths)))


def _compute_moving_averages(
    closes: np.ndarray, counts: np.ndarray, lengths: Sequence[int], block: int
) -> list[pa.Array]:
    """Mirror ``moving_averages`` in NumPy, summing in the same order for bit-identical results."""

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        return np.concatenate([np.zeros(offset), values])[: len(values)]

    def rolling_sum(count: int) -> np.ndarray:
        return sum(lag(closes, offset) for offset in reversed(range(count)))

    def compute_average(length: int, block_sums: np.ndarray) -> pa.Array:
        remainder = length % block
        block_total = sum(
            lag(block_sums, offset) for offset in range(remainder, length, block)
        )
        return pa.array(
            (block_total + rolling_sum(remainder)) / length, mask=counts < length
        )

    with np.errstate(over="ignore"):
        block_sums = rolling_sum(block)
        return [compute_average(length, block_sums) for length in lengths]
