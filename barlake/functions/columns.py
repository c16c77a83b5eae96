"""General-purpose column expressions and column name helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, lower, nanvl, translate, when


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_name(name: str | Column) -> str | Column:
    """Lowercase a name, or a column of names, and replace spaces with underscores."""
    if isinstance(name, str):
        return name.lower().replace(" ", "_")
    return translate(lower(name), " ", "_")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to the range ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))
