"""Indicators based on recursive exponential smoothing: EMA, MACD, RSI and ATR."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from barlake.operators.recurrences import (
    linear_recurrence,
    map_series,
    positions_in_series,
)
from barlake.operators.slices import SLICE_COL, Slices

_STATE_SCHEMA = "fast double, slow double, signal double"


def macd(
    bars: DataFrame, slices: Slices, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    Each EMA is seeded with its first value and covers the ticker's full history. The recurrence
    is linear, so the slices of a long series are first processed independently. Their end states
    are combined into the correct state at each slice boundary, which seeds a second pass.
    """
    weights = {
        "fast": 2 / (fast + 1),
        "slow": 2 / (slow + 1),
        "signal": 2 / (signal + 1),
    }
    closes = bars.select("ticker", "date", "close")
    seeded = slices.tag(closes)
    if slices.is_cut:
        end_states = map_series(
            slices.tag(slices.long(closes)),
            slices.parts,
            partial(_compute_slice_end_states, weights=weights),
            f"ticker string, {SLICE_COL} int, {_STATE_SCHEMA}, first_close double, bars bigint",
        )
        seeds = end_states.groupBy("ticker").applyInArrow(
            lambda table: _propagate_slice_states(table, weights),
            f"ticker string, {SLICE_COL} int, {_STATE_SCHEMA}",
        )
        # Safe to broadcast: there is one seed per slice of a long series, and Slices caps the count.
        seeded = seeded.join(broadcast(seeds), slices.parts, "left")
    schema = f"ticker string, date timestamp_ntz, {_STATE_SCHEMA}"
    states = map_series(
        seeded, slices.parts, partial(_compute_bar_states, weights=weights), schema
    )
    return states.select(
        "ticker",
        "date",
        col("fast").alias(f"ema_{fast}"),
        col("slow").alias(f"ema_{slow}"),
        (col("fast") - col("slow")).alias("macd"),
        col("signal").alias("macd_signal"),
    )


def rsi_atr(daily_bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR).

    Both are null for the first ``length`` bars. Gains, losses and true ranges are seeded with the
    mean of their first ``length`` values, then smoothed with a factor of ``1 / length``.
    """

    def compute_indicators(table: pa.Table, starts: np.ndarray) -> pa.Table:
        high, low, close = (table[name].to_numpy() for name in ("high", "low", "close"))
        prev_close = np.roll(close, 1)
        position = positions_in_series(starts)
        true_range = np.max(
            [high - low, np.abs(high - prev_close), np.abs(low - prev_close)], axis=0
        )
        inputs = [
            np.maximum(close - prev_close, 0),
            np.maximum(prev_close - close, 0),
            true_range,
        ]
        decay = np.select([starts, position <= length], [0, 1], 1 - 1 / length)
        avg_gain, avg_loss, atr = linear_recurrence(
            np.where(starts, 0, inputs) / length, decay
        )
        is_warmup = position < length
        is_flat = avg_gain + avg_loss == 0
        rsi = 100 * avg_gain / np.where(is_flat, 1, avg_gain + avg_loss)
        return pa.table(
            {
                "ticker": table["ticker"],
                "date": table["date"],
                f"rsi_{length}": pa.array(rsi, mask=is_warmup | is_flat),
                f"atr_{length}": pa.array(atr, mask=is_warmup),
            }
        )

    schema = (
        f"ticker string, date timestamp_ntz, rsi_{length} double, atr_{length} double"
    )
    prices = daily_bars.select("ticker", "date", "high", "low", "close")
    return map_series(prices, ["ticker"], compute_indicators, schema)


def _compute_emas(
    table: pa.Table, starts: np.ndarray, weights: dict[str, float]
) -> dict[str, np.ndarray]:
    """Compute the fast, slow and signal EMAs, seeded from columns of the same name if present."""

    def compute_ema(name: str, values: np.ndarray) -> np.ndarray:
        alpha, first = weights[name], values[starts]
        seed = table[name].to_numpy()[starts] if name in table.column_names else first
        inputs = alpha * values
        inputs[starts] = np.where(np.isnan(seed), first, seed + alpha * (first - seed))
        return linear_recurrence(inputs, np.where(starts, 0, 1 - alpha))

    close = table["close"].to_numpy()
    fast = compute_ema("fast", close)
    slow = compute_ema("slow", close)
    return {"fast": fast, "slow": slow, "signal": compute_ema("signal", fast - slow)}


def _compute_bar_states(
    table: pa.Table, starts: np.ndarray, weights: dict[str, float]
) -> pa.Table:
    emas = _compute_emas(table, starts, weights)
    return pa.table({"ticker": table["ticker"], "date": table["date"], **emas})


def _compute_slice_end_states(
    table: pa.Table, starts: np.ndarray, weights: dict[str, float]
) -> pa.Table:
    ends = np.roll(starts, -1)
    return pa.table(
        {
            **{name: table[name].filter(ends) for name in ("ticker", SLICE_COL)},
            **{
                name: values[ends]
                for name, values in _compute_emas(table, starts, weights).items()
            },
            "first_close": table["close"].filter(starts),
            "bars": positions_in_series(starts)[ends] + 1,
        }
    )


def _propagate_slice_states(
    end_states: pa.Table, weights: dict[str, float]
) -> pa.Table:
    """Correct each slice's end state for its assumed seed, and use it to seed the next slice."""
    fast, slow, signal = (1 - weight for weight in weights.values())
    transition_matrix = np.array(
        [
            [fast, 0, 0],
            [0, slow, 0],
            [(1 - signal) * fast, -(1 - signal) * slow, signal],
        ]
    )
    end_states = end_states.sort_by(SLICE_COL)
    seeds, state = [], None
    for row in end_states.to_pylist():
        assumed = np.array([row["first_close"], row["first_close"], 0.0])
        seeds.append(assumed if state is None else state)
        correction = np.linalg.matrix_power(transition_matrix, row["bars"]) @ (
            seeds[-1] - assumed
        )
        state = np.array([row[name] for name in weights]) + correction
    seed_cols = dict(zip(weights, np.transpose(seeds)))
    return pa.table(
        {"ticker": end_states["ticker"], SLICE_COL: end_states[SLICE_COL], **seed_cols}
    )
