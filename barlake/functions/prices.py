"""Column expressions for bar validation and return calculations."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, when

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

# Relative differences below this are floating-point summation error, not price changes.
FLOAT_TOLERANCE = 1e-9


def is_complete() -> Column:
    """Check that all OHLCV values are present. NaN counts as missing."""
    price_checks = (col(name).isNotNull() & ~isnan(name) for name in PRICE_COLUMNS)
    return reduce(operator.and_, price_checks, col("volume").isNotNull())


def is_plausible() -> Column:
    """Check that close is positive and volume is non-negative. Other prices are not checked."""
    return (col("close") > 0) & (col("volume") >= 0)


def is_valid_bar() -> Column:
    """Check that a row passes all validation rules. The result is never null."""
    return is_complete() & is_plausible()


def change(value: Column, base: Column) -> Column:
    """Compute the simple return from ``base`` to ``value``, as a fraction."""
    return value / base - 1


def open_to_close_return(first_open: Column, last_close: Column) -> Column:
    """Compute a period's return. A zero open passes validation and yields +Infinity."""
    infinity = lit(float("inf"))
    return when(first_open == 0, infinity).otherwise(
        (last_close - first_open) / first_open
    )
