"""Date and time expressions that are independent of the session time zone.

Bar timestamps are stored as ``timestamp_ntz`` values in UTC.
Spark's casts between ``timestamp`` and ``timestamp_ntz``, ``date_trunc`` and ``date_format`` all
depend on the session time zone, so these helpers use interval arithmetic from the epoch instead.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    expr,
    lag,
    least,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    regexp_extract,
    rpad,
    substring,
    translate,
    trunc,
    unix_micros,
    when,
)

from barlake.functions.columns import integer_divide

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 24 * 60

# A gap longer than this between consecutive bars ends a trading session.
SESSION_GAP_MINUTES = 30

# ISO 8601: a date with an optional time (group 1), then an optional Z or offset (group 2).
_ISO_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)"
    r" ?(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\s*$"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return _epoch() + micros * _microsecond()


def to_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return integer_divide(timestamp - _epoch(), _microsecond())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(timestamp))


def parse_utc(text: Column) -> Column:
    """Parse ISO 8601 to a UTC ``timestamp_ntz``, or null if invalid. The offset defaults to UTC."""
    local_time = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset_text = translate(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), ":", "")
    signed_hhmm = coalesce(offset_text.try_cast("long"), lit(0))
    offset_minutes = integer_divide(signed_hhmm, 100) * 60 + signed_hhmm % 100
    return local_time - offset_minutes * expr("INTERVAL '1' MINUTE")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, omitting a zero fraction."""
    text = translate(timestamp.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def floor_micros(micros: Column, minutes: Column | int) -> Column:
    """Round epoch microseconds down to the start of their ``minutes``-long bucket."""
    return micros - pmod(micros, lit(minutes).cast("long") * MICROS_PER_MINUTE)


def is_session_start(window: WindowSpec) -> Column:
    """Check whether a bar starts a new trading session. Null for the first bar in ``window``."""
    gap = col("date") - lag("date").over(window)
    return gap > make_dt_interval(mins=lit(SESSION_GAP_MINUTES))


def month_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def year_month(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` or date as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def first_day_of(month_text: Column) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return concat(month_text, lit("-01")).cast("date")


def month_number(month_text: Column) -> Column:
    """Convert ``yyyy-MM`` to a month index in which consecutive months differ by one."""
    year = substring(month_text, 1, 4)
    month = substring(month_text, 6, 2)
    return year.cast("int") * 12 + month.cast("int")


def snapshot_tag(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as a ``yyyyMMdd`` snapshot tag."""
    return translate(timestamp.cast("date").cast("string"), "-", "")


def snapshot_day(tag: Column) -> Column:
    """Parse a ``yyyyMMdd`` snapshot tag into a date."""
    parts = (substring(tag, 1, 4), substring(tag, 5, 2), substring(tag, 7, 2))
    return make_date(*(part.cast("int") for part in parts))


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """How many Monday-to-Friday days lie strictly between two days."""

    def count_weekdays_before(day: Column) -> Column:
        days_since_monday = datediff(day, expr("DATE '0001-01-01'"))
        return integer_divide(days_since_monday, 7) * 5 + least(
            days_since_monday % 7, lit(5)
        )

    return (
        count_weekdays_before(end_date) - count_weekdays_before(date_add(start_date, 1))
    ).cast("int")
