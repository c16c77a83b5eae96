"""Trend indicators: crossovers, swing points, 52-week ranges and a trend-following backtest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    product,
    sort_array,
    struct,
    unix_date,
    when,
)

from barlake.functions.prices import FLOAT_TOLERANCE, change
from barlake.operators.relational import get_sort_partition_count
from barlake.operators.series import daily_window, moving_averages, with_moving_averages
from barlake.operators.slices import DAILY_SLICES, Running, Slices


def find_crossovers(
    bars: DataFrame,
    slices: Slices,
    ma_pairs: Sequence[tuple[int, int]] = ((7, 30), (30, 90)),
) -> DataFrame:
    """Find the bars where a fast moving average crosses above or below a slow one.

    A bar where the averages are equal has a null signal and does not reset the previous signal.
    """
    lengths = sorted({length for pair in ma_pairs for length in pair})
    signals = {f"side_{fast}_{slow}": (fast, slow) for fast, slow in ma_pairs}

    def compute_signal(fast: int, slow: int) -> Column:
        spread = change(col(f"ma_{fast}"), col(f"ma_{slow}"))
        return when(spread > FLOAT_TOLERANCE, "up").when(
            spread < -FLOAT_TOLERANCE, "down"
        )

    def add_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            moving_averages(df, window, lengths)
            .withColumns(
                {name: compute_signal(*pair) for name, pair in signals.items()}
            )
            .withColumn(
                "as_before", array(*signals) == lag(array(*signals)).over(window)
            )
        )

    closes = slices.tag(bars.select("ticker", "date", "close"))
    with_signals = slices.look_back(closes, max(lengths), add_signals)
    # Only the few bars whose signals differ from the previous bar's can be crossovers.
    signal_changes = slices.running(
        slices.settled(with_signals.filter(~col("as_before").eqNullSafe(True))),
        {f"last_{name}": Running.latest(col(name)) for name in signals},
        include_current=False,
    )
    crossovers = (
        struct(
            lit(fast).alias("fast_bars"),
            lit(slow).alias("slow_bars"),
            when(col(name) != col(f"last_{name}"), col(name)).alias("direction"),
        )
        for name, (fast, slow) in signals.items()
    )
    return (
        signal_changes.select("ticker", "date", "close", inline(array(*crossovers)))
        .filter(col("direction").isNotNull())
        .select("ticker", "fast_bars", "slow_bars", "date", "direction", "close")
    )


def trend_rule_returns(
    daily_bars: DataFrame, fast: int = 7, slow: int = 30
) -> DataFrame:
    """Backtest a long-only moving average crossover strategy for each ticker.

    The position is held only when the fast average was above the slow one at the previous close.
    ``hold_return`` is the buy-and-hold return. Transaction costs are ignored.
    """
    window, is_held = daily_window(), col("held")
    is_above = coalesce(
        col(f"ma_{fast}") > (1 + FLOAT_TOLERANCE) * col(f"ma_{slow}"), lit(False)
    )
    return (
        with_moving_averages(daily_bars, DAILY_SLICES, (fast, slow))
        .withColumn("above", is_above)
        .withColumns(
            {
                "held": lag("above", 1, False).over(window),
                "held_before": lag("above", 2, False).over(window),
                "growth": col("close") / lag("close").over(window),
            }
        )
        .groupBy("ticker")
        .agg(
            count_if(is_held).alias("held_bars"),
            count_if(is_held & ~col("held_before")).alias("entries"),
            (product(when(is_held, col("growth")).otherwise(1.0)) - 1).alias(
                "rule_return"
            ),
            change(max_by("close", "date"), min_by("close", "date")).alias(
                "hold_return"
            ),
        )
    )


def rolling_price_range(
    daily_bars: DataFrame, weeks: int = 52, total: int | None = None
) -> DataFrame:
    """Compute the highest and lowest close over the last ``weeks``, and flag new highs and lows.

    A sliding frame would scan a year of bars for each row. Instead, the calendar is split into
    lookback-sized blocks and each bar is copied one block forward. A bar's window then consists of
    the preceding original bars and the copies from its day onward, all within its own block, so
    each extreme needs only two running aggregates.

    The partition count scales with the row count. Pass that count, or a bound on it, as ``total``
    to avoid a ``count()`` action.
    """
    total = daily_bars.count() if total is None else total
    block_days = 7 * weeks - 1
    close, is_copy = col("close"), col("echo")
    day = unix_date(col("date").cast("date")) + when(is_copy, block_days).otherwise(0)
    with_copies = (
        daily_bars.repartition(
            get_sort_partition_count(daily_bars.sparkSession, 2 * total), "ticker"
        )
        .select("ticker", "date", "close", explode(lit([False, True])).alias("echo"))
        .withColumns({"day": day, "block": floor(day / block_days)})
    )
    window = Window.partitionBy("ticker", "block")
    prefix = window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    suffix = window.orderBy(desc("day"), desc("echo")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    original = when(~is_copy, close)
    shifted = when(is_copy, close)
    with_prior_range = with_copies.withColumns(
        {
            "old_high": greatest(
                F.max(original).over(prefix), F.max(shifted).over(suffix)
            ),
            "old_low": least(F.min(original).over(prefix), F.min(shifted).over(suffix)),
        }
    )
    return with_prior_range.filter(~is_copy).select(
        "ticker",
        "date",
        "close",
        greatest(close, "old_high").alias(f"high_{weeks}w"),
        least(close, "old_low").alias(f"low_{weeks}w"),
        coalesce(close > col("old_high"), lit(False)).alias("new_high"),
        coalesce(close < col("old_low"), lit(False)).alias("new_low"),
    )


def find_swing_points(
    daily_bars: DataFrame, fall_ratio: float = 0.9, rise_ratio: float = 1.1
) -> DataFrame:
    """Find alternating peaks and troughs (ZigZag), each confirmed by a later price reversal.

    A peak is confirmed by a close of at most ``fall_ratio`` times its own, and a trough by one of
    at least ``rise_ratio`` times its own. The scan starts in an uptrend. Each ticker's daily bars
    are collected into one array, whose size is bounded by the number of calendar days.
    """

    def build_state(is_rising: Column, extreme: Column, swings: Column) -> Column:
        return struct(
            is_rising.alias("rising"), extreme.alias("extreme"), swings.alias("found")
        )

    def update_state(state: Column, bar: Column) -> Column:
        is_rising = state["rising"]
        extreme = state["extreme"]
        swings = state["found"]
        close = bar["close"]
        extreme_close = extreme["close"]
        is_new_extreme = when(is_rising, close > extreme_close).otherwise(
            close < extreme_close
        )
        is_reversal = when(is_rising, close <= fall_ratio * extreme_close).otherwise(
            close >= rise_ratio * extreme_close
        )
        confirmed = build_swing(
            extreme, when(is_rising, "peak").otherwise("trough"), bar
        )
        return (
            when(is_new_extreme, build_state(is_rising, bar, swings))
            .when(
                is_reversal,
                build_state(~is_rising, bar, concat(swings, array(confirmed))),
            )
            .otherwise(state)
        )

    def build_swing(extreme: Column, kind: Column, confirming_bar: Column) -> Column:
        return struct(
            extreme["date"].alias("date"),
            kind.alias("kind"),
            extreme["close"].alias("close"),
            confirming_bar["date"].alias("confirmed_date"),
        )

    series = daily_bars.groupBy("ticker").agg(
        sort_array(collect_list(struct("date", "close"))).alias("bars")
    )
    first_bar = col("bars")[0]
    initial = build_state(
        lit(True),
        first_bar,
        array_repeat(build_swing(first_bar, lit(""), first_bar), 0),
    )
    return series.select(
        "ticker", inline(aggregate("bars", initial, update_state)["found"])
    )
