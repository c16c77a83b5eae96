"""Flatten download requests and nested provider responses into bronze rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from barlake.functions.columns import nan_to_null, normalize_name
from barlake.functions.prices import OHLCV_COLUMNS
from barlake.functions.time import (
    format_iso_timestamp,
    parse_utc,
    snapshot_tag,
    to_utc_ntz,
)
from barlake.operators.relational import join_lookup, top_n_per_group
from barlake.sources.schemas import (
    BRONZE_TYPES,
    DERIVED_COLUMN_PATTERN,
    PROVIDER_PREFIX,
)

FETCHED = "fetched"
EMPTY = "empty"
FAILED = "failed"
NOT_REACHED = "not_reached"

_RESERVED_COLUMNS = sorted(
    {*BRONZE_TYPES, "request_id", "bar_interval"} - set(OHLCV_COLUMNS)
)
_RESERVED_NAME_PATTERN = f"^({'|'.join(_RESERVED_COLUMNS)}|{DERIVED_COLUMN_PATTERN})$"


def calls(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct ticker."""
    tickers = array_distinct(array_compact("tickers"))
    return requests.select(
        "request_id",
        "run_at",
        explode(tickers).alias("ticker"),
        "fetch_period",
        "bar_interval",
    )


def has_bars() -> Column:
    """Return whether a response succeeded and contains at least one bar."""
    return col("error_text").isNull() & (array_size("bars") > 0)


def to_column_name(field: Column) -> Column:
    """Normalize a header field to a column name, prefixing reserved names."""
    return regexp_replace(
        normalize_name(field), _RESERVED_NAME_PATTERN, f"{PROVIDER_PREFIX}$1"
    )


def field_names() -> Column:
    """Return the normalized column names for the first level of a response header."""
    return transform("header", lambda label: to_column_name(label["field"]))


def tag_lineage(responses: DataFrame) -> DataFrame:
    """Add the run's UTC timestamp as ``ingested_at`` and its date as ``snapshot``."""
    run_ts = to_utc_ntz(col("run_at"))
    return responses.withColumns(
        {"ingested_at": format_iso_timestamp(run_ts), "snapshot": snapshot_tag(run_ts)}
    )


def get_latest_daily_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful, non-empty response per interval, ticker and UTC day."""
    return top_n_per_group(
        tag_lineage(responses.filter(has_bars())),
        ("bar_interval", "ticker", "snapshot"),
        (desc("run_at"), desc("request_id")),
    )


def flatten(responses: DataFrame, extra_fields: Iterable[str] = ()) -> DataFrame:
    """Explode responses with lineage columns into one unvalidated bronze row per bar.

    OHLCV columns and ``extra_fields`` are read from the first header field with a matching
    name. Missing fields and NaN values become null.
    """
    value_cols = [*OHLCV_COLUMNS, *sorted(set(extra_fields) - set(OHLCV_COLUMNS))]
    positions = array(
        *(array_position("names", name).cast("int") - 1 for name in value_cols)
    )

    def extract_field(index: int, name: str) -> Column:
        value = nan_to_null(get("bar.cells", col("places")[index]))
        return (value.try_cast("long") if name == "volume" else value).alias(name)

    lineage_cols = ("ingested_at", "snapshot", "request_id")
    return (
        responses.withColumn("names", field_names())
        .withColumn("places", positions)
        .select(
            "ticker",
            *lineage_cols,
            "places",
            posexplode("bars").alias("row_pos", "bar"),
        )
        .select(
            "ticker",
            parse_utc(col("bar.bar_time")).alias("date"),
            *(extract_field(index, name) for index, name in enumerate(value_cols)),
            *lineage_cols,
            col("row_pos").cast("long"),
        )
    )


def with_request_outcomes(calls_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``outcome``, fetched ``bar_count`` and any ``error_text`` to each provider call."""
    outcome = when(col("error_text").isNotNull(), FAILED).when(has_bars(), FETCHED)
    outcomes_df = responses.select(
        "request_id",
        "ticker",
        outcome.otherwise(EMPTY).alias("outcome"),
        when(has_bars(), array_size("bars")).cast("long").alias("bar_count"),
        "error_text",
    ).distinct()
    joined_df = calls_df.join(outcomes_df, ["request_id", "ticker"], "left")
    return joined_df.fillna({"outcome": NOT_REACHED, "bar_count": 0})


def with_retry_flag(outcomes_df: DataFrame) -> DataFrame:
    """Add ``needs_retry``: the call failed or was not reached, and no later run fetched its feed."""
    feed_keys = ["bar_interval", "ticker"]
    run_order = struct("run_at", "request_id")
    fetched_df = outcomes_df.filter(col("outcome") == FETCHED)
    last_fetch_df = fetched_df.groupBy(*feed_keys).agg(
        F.max(run_order).alias("last_fetch")
    )
    has_later_fetch = coalesce(col("last_fetch") > run_order, lit(False))
    return (
        join_lookup(outcomes_df, last_fetch_df, feed_keys, "left")
        .withColumn(
            "needs_retry", col("outcome").isin(FAILED, NOT_REACHED) & ~has_later_fetch
        )
        .drop("last_fetch")
    )
