"""Partitioning schemes for stored tables. A partition directory is the unit of rewrite."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, pmod, to_date, xxhash64, year

Grain = Literal["year", "month", "day"]

# Number of leading digits of yyyyMMdd that identify a period.
PERIOD_DIGITS = {"year": 4, "month": 6, "day": 8}

_GIB = 2**30
_MAX_BUCKETS = 4096
_MAX_BUCKETS_PER_PERIOD = 64


@dataclass(frozen=True)
class ByTicker:
    """Partitioning by hash bucket of the ticker, which avoids one partition per ticker."""

    buckets: int
    source = "ticker"

    @property
    def column(self) -> str:
        """The partition column name. It encodes the layout so that mismatches are detected."""
        return f"part_of_{self.buckets}"

    @property
    def has_few_folders(self) -> bool:
        """Whether every task can write to every partition without creating too many files."""
        return self.buckets <= 4

    def number(self) -> Column:
        """Return the partition value for each row."""
        return pmod(xxhash64(self.source), self.buckets).cast("int")


@dataclass(frozen=True)
class ByTime:
    """Partitioning by year, month or day of the ``source`` column, as parsed by ``to_day``."""

    source: str
    grain: Grain
    to_day: Callable[[Column], Column] = to_date

    @property
    def column(self) -> str:
        """The partition column name. It encodes the layout so that mismatches are detected."""
        return f"part_{self.grain}"

    @property
    def has_few_folders(self) -> bool:
        """Whether every task can write to every partition without creating too many files."""
        return self.grain == "year"

    def day(self) -> Column:
        """Return the source column as a date."""
        return self.to_day(col(self.source))

    def number(self) -> Column:
        """Return the partition value for each row: ``yyyy``, ``yyyyMM`` or ``yyyyMMdd``."""
        day = self.day()
        if self.grain == "year":
            return year(day)
        month = year(day) * 100 + F.month(day)
        return month if self.grain == "month" else month * 100 + dayofmonth(day)

    def folder(self, day: date) -> int:
        """Return the partition value for a date."""
        return int(day.isoformat().replace("-", "")[: PERIOD_DIGITS[self.grain]])

    def span(self, first_day: date, grain: Grain) -> range:
        """Return a range covering all partition values of the period starting on ``first_day``."""
        extra_digits = max(PERIOD_DIGITS[self.grain] - PERIOD_DIGITS[grain], 0)
        start = self.folder(first_day)
        return range(start, (start // 10**extra_digits + 1) * 10**extra_digits)


Partitioning = ByTicker | ByTime


@dataclass(frozen=True)
class Layout:
    """The partition granularity of a lake. A table keeps the layout it was created with.

    Tables overwritten per ticker have ``ticker_buckets`` partitions. Tables updated by time
    have one partition per calendar ``grain``. Tables maintained by merges subpartition each
    time partition by ticker, into at most 64 buckets.
    """

    ticker_buckets: int = 16
    grain: Grain = "month"

    def __post_init__(self) -> None:
        if self.ticker_buckets < 1 or self.grain not in PERIOD_DIGITS:
            raise ValueError(
                f"Need at least one bucket and a grain of year, month or day: {self}"
            )

    @classmethod
    def sized_for(cls, size_in_bytes: int) -> "Layout":
        """Choose a layout for this data size, with partitions neither tiny nor slow to rewrite."""
        size_gib = max(math.ceil(size_in_bytes / _GIB), 1)
        grain = "year" if size_gib == 1 else "month" if size_gib <= 256 else "day"
        return cls(min(size_gib, _MAX_BUCKETS), grain)

    def by_ticker(self) -> ByTicker:
        """Return the partitioning for tables that are overwritten per ticker."""
        return ByTicker(self.ticker_buckets)

    def within_period(self) -> ByTicker:
        """Return the ticker subpartitioning for each time partition of a merged table."""
        return ByTicker(min(self.ticker_buckets, _MAX_BUCKETS_PER_PERIOD))

    def by_time(
        self, source: str, to_day: Callable[[Column], Column] = to_date
    ) -> ByTime:
        """Return the time partitioning for a table that is updated by its ``source`` column."""
        return ByTime(source, self.grain, to_day)
