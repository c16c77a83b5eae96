"""Process each ticker's bars in the tasks that read them, avoiding a shuffle.

A piece is one ticker's rows within one file split. When a ticker's pieces do not overlap in time,
each needs only the last few closes of the preceding pieces.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lag,
    lit,
)

from barlake.operators.batches import Batches, map_batches, group_start_mask
from barlake.operators.relational import top_n_per_group
from barlake.sources.scratch import materialize, materialize_with_metrics

# Limits the number of lookback closes that are broadcast.
_MAX_SHARED_PIECES = 2**16

_TICKER_FILE_KEY = ["ticker", "_file"]
_LOOKBACK_COL = "_lead_in"

# Maps consecutive closes and their running counts within each series to one array per new column.
DeriveFn = Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]]


@dataclass(frozen=True)
class Pieces:
    """Per-piece time ranges (``_first`` to ``_last``) of tickers that span multiple splits."""

    shared: DataFrame

    @classmethod
    def find(cls, bars: DataFrame) -> "Pieces | None":
        """Find the pieces in a file scan of clean bars; return None if too many or overlapping.

        ``bars`` may be filtered but not shuffled. Find and use the pieces within the same
        ``use_small_splits`` block, where file splits are deterministic.
        """
        ticker_window = Window.partitionBy("ticker")
        time_ranges = (
            _select_with_file_position(bars)
            .groupBy(*_TICKER_FILE_KEY, "_offset")
            .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
            .withColumn("_pieces", count("*").over(ticker_window))
            .withColumn(
                "_previous_end", lag("_last").over(ticker_window.orderBy("_first"))
            )
        )
        shared_pieces, metrics = materialize_with_metrics(
            time_ranges.filter(col("_pieces") > 1),
            "pieces",
            count=count("*"),
            overlaps=count_if(col("_previous_end") >= col("_first")),
        )
        if metrics["overlaps"] or metrics["count"] > _MAX_SHARED_PIECES:
            return None
        return cls(shared_pieces.select(*_TICKER_FILE_KEY, "_first", "_last"))

    def look_back(
        self,
        bars: DataFrame,
        lookback: int,
        output_cols: Sequence[str],
        derive_fn: DeriveFn,
    ) -> DataFrame:
        """Add ``output_cols`` using ``derive_fn`` and at most ``lookback`` preceding closes."""
        lookback_df = materialize(self._lead_ins(bars, lookback), "lead-ins")
        joined_df = bars.join(broadcast(lookback_df), ["ticker", "date"], "left")
        # Long runs of null arrays are much slower to convert to Arrow than empty arrays.
        joined_df = joined_df.withColumn(
            _LOOKBACK_COL, coalesce(_LOOKBACK_COL, array())
        )
        schema = bars.withColumns(
            dict.fromkeys(output_cols, lit(None).cast("double"))
        ).schema

        def append_derived_columns(batches: Batches) -> Batches:
            last_ticker, carryover = None, np.empty(0)
            for batch in batches:
                start_mask = group_start_mask(batch, ["ticker"])
                start_mask[0] = batch["ticker"][0] != last_ticker
                closes, counts, row_indices = _prepend_lookback_closes(
                    batch, start_mask, carryover
                )
                last_ticker = batch["ticker"][-1]
                carryover = closes[len(closes) - min(counts[-1], lookback) :]
                for name, values in zip(output_cols, derive_fn(closes, counts)):
                    batch = batch.append_column(name, values.take(row_indices))
                yield batch

        return map_batches(
            joined_df.sortWithinPartitions("ticker", "date"),
            append_derived_columns,
            schema,
        )

    def _lead_ins(self, bars: DataFrame, lookback: int) -> DataFrame:
        """Return the ``lookback`` closes before each piece; they may span multiple pieces."""
        file_bars = _select_with_file_position(bars).join(
            broadcast(self.shared), _TICKER_FILE_KEY
        )
        piece_bars = file_bars.filter(col("date").between(col("_first"), col("_last")))
        trailing_bars = top_n_per_group(
            piece_bars, ["ticker", "_first"], [desc("date")], lookback
        )
        window = Window.partitionBy("ticker").orderBy("date")
        preceding_closes = collect_list("close").over(
            window.rowsBetween(-max(lookback, 1), -1)
        )
        is_new_piece = lag("_first").over(window) != col("_first")
        return (
            trailing_bars.withColumns(
                {_LOOKBACK_COL: preceding_closes, "_follows": is_new_piece}
            )
            .filter("_follows")
            .select("ticker", col("_first").alias("date"), _LOOKBACK_COL)
        )


def _select_with_file_position(bars: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    return bars.select(
        "ticker", "date", "close", path.alias("_file"), offset.alias("_offset")
    )


def _prepend_lookback_closes(
    batch: pa.RecordBatch, start_mask: np.ndarray, carryover: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend ``carryover`` to the batch's closes and insert lookback closes before each piece.

    Returns the closes, their running counts within each series, and the batch rows' indices.
    """
    lookback_closes = batch[_LOOKBACK_COL]
    lookback_counts = lookback_closes.value_lengths().fill_null(0).to_numpy()
    base_indices = len(carryover) + np.arange(batch.num_rows)
    closes = np.concatenate([carryover, batch["close"].to_numpy()])
    closes = np.insert(
        closes,
        np.repeat(base_indices, lookback_counts),
        lookback_closes.flatten().to_numpy(),
    )
    row_indices = base_indices + np.cumsum(lookback_counts)
    start_indices = (row_indices - lookback_counts)[start_mask | (lookback_counts > 0)]
    start_offsets = np.zeros(len(closes), np.int64)
    start_offsets[start_indices] = start_indices
    return (
        closes,
        np.arange(len(closes)) - np.maximum.accumulate(start_offsets) + 1,
        row_indices,
    )
