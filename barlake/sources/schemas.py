"""Schemas of the input tables and lake layers, as Spark DDL strings.

Bronze, silver and enriched prices also pass through any extra columns that the provider sends.
"""

from pyspark.sql.types import StructType

WATCHLIST_SCHEMA = "ticker string"
REQUESTS_SCHEMA = (
    "request_id bigint, run_at timestamp, tickers array<string>, "
    "fetch_period string, bar_interval string"
)
RESPONSE_PAYLOAD_SCHEMA = (
    "error_text string, index_name string, "
    "header array<struct<field: string, symbol: string>>, "
    "bars array<struct<bar_time: string, cells: array<double>>>"
)
RESPONSES_SCHEMA = f"request_id bigint, ticker string, {RESPONSE_PAYLOAD_SCHEMA}"

BRONZE_TYPES = {
    "ticker": "string",
    "date": "timestamp_ntz",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "ingested_at": "string",
    "snapshot": "string",
    "row_pos": "bigint",
}
BRONZE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in BRONZE_TYPES.items())
SILVER_SCHEMA = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, ingested_at string, daily_return double"
)
ENRICHED_SCHEMA = f"{SILVER_SCHEMA}, ma_7 double, ma_30 double, ma_90 double"
SUMMARY_SCHEMA = (
    "ticker string, year_month string, open double, close double, high double, low double, "
    "avg_volume double, total_volume bigint, avg_daily_return double, volatility double, "
    "trading_days bigint, monthly_return double"
)
SKIPPED_SCHEMA = (
    "stage string, ticker string, request_id bigint, cause string, error_text string"
)

# Regex matching the names of the derived columns that jobs add to bars.
DERIVED_COLUMN_PATTERN = (
    r"daily_return|ma_\d+|previous_close|previous_snapshot|first_copy|status|year_month"
    r"|part_(of_\d+|year|month|day)|_.*"
)
PROVIDER_PREFIX = "provider_"


def names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names
