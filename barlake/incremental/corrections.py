"""A merge policy that applies provider corrections instead of keeping the earliest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from barlake.functions.columns import named
from barlake.functions.prices import OHLCV_COLUMNS, is_valid_bar
from barlake.incremental.arrivals import IS_VALID_COL, MergePolicy, arrival_order
from barlake.operators.cleaning import ARRIVAL_COLUMNS, BAR_KEY, drop_null_keys


def corrected_bars(copies: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return the latest valid version of each bar, so invalid updates never replace valid data.

    ``status`` compares it with the first version received: ``recovered`` if that was invalid,
    ``corrected`` if its values differed, otherwise ``same``. ``first_copy`` records that version,
    so later merges can use the result row in place of the full history. It is null when the row is
    itself the first version (the common case), to avoid storing and shuffling prices twice.
    """
    ohlcv = struct(*OHLCV_COLUMNS)
    first_version = struct(
        *ARRIVAL_COLUMNS, when(is_valid_bar(), ohlcv).alias("values")
    )
    if "first_copy" in copies.columns:
        first_version = coalesce("first_copy", first_version)
    payload_columns = copies.drop(*key, "first_copy", "status").columns
    latest_valid = max_by(
        struct(*map(named, payload_columns)),
        when(is_valid_bar(), struct(*ARRIVAL_COLUMNS)),
    )
    first_ohlcv = col("first_copy.values")
    status = (
        when(first_ohlcv.isNull(), "recovered")
        .when(first_ohlcv != ohlcv, "corrected")
        .otherwise("same")
    )
    is_first_version = (col("status") == "same") & (
        arrival_order() == arrival_order(col("first_copy"))
    )
    return (
        drop_null_keys(copies)
        .groupBy(*key)
        .agg(latest_valid.alias("newest"), F.min(first_version).alias("first_copy"))
        .filter(col("newest").isNotNull())
        .select(*key, "newest.*", "first_copy")
        .withColumn("status", status)
        .withColumn("first_copy", when(~is_first_version, col("first_copy")))
    )


def _is_superseded(stored: Column) -> Column:
    """Check whether ``stored`` supersedes the incoming version.

    Rejected rows have no ``status`` and never supersede anything. Fields of ``first_copy`` are
    read individually so that its prices are pruned from the join.
    """
    first_version = stored["first_copy"]
    first_arrival = when(
        first_version["snapshot"].isNull(), arrival_order(stored)
    ).otherwise(arrival_order(first_version))
    is_invalid_or_older = ~col(IS_VALID_COL) | (arrival_order() < arrival_order(stored))
    return (
        stored["status"].isNotNull()
        & (arrival_order() > first_arrival)
        & is_invalid_or_older
    )


CORRECTIONS_WIN = MergePolicy(corrected_bars, _is_superseded)
