"""Datasets in the shape that charts need: lines, histograms and month matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from barlake.functions.columns import integer_divide
from barlake.functions.time import to_micros
from barlake.operators.relational import with_binary_search
from barlake.operators.slices import ALL_TICKERS_COL, Slices, with_global_key

HISTOGRAM_BINS = 40
RETURN_MONTHS = 12
VOLUME_MONTHS = 6
LINE_BUCKETS = 500


def price_trend_series(enriched: DataFrame, slices: Slices) -> DataFrame:
    """Each ticker's closes and 30-bar average, with ``point_no`` giving their date order."""
    numbered = slices.numbered(enriched, "point_no")
    return numbered.select("ticker", "date", "point_no", "close", "ma_30")


def legend(tickers: DataFrame) -> DataFrame:
    """Add ``legend_position``, the place in byte order, to rows with distinct tickers."""
    one_list = with_global_key(tickers)
    slices = Slices.plan(one_list, ALL_TICKERS_COL, ("ticker",))
    return slices.numbered(one_list, "legend_position").drop(ALL_TICKERS_COL)


def percent_returns(bars: DataFrame) -> DataFrame:
    """The return of every bar that has one, in percent."""
    percent = (col("daily_return") * 100).alias("return_percent")
    return bars.filter(col("daily_return").isNotNull()).select(
        "ticker", "date", percent
    )


def return_histogram(
    bars: DataFrame, slices: Slices, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each ticker's percent returns in equal bins over its own range, empty bins included.

    A bin includes its lower edge, and the last one also its upper edge. If all returns are
    equal, the range reaches half a percent to either side.
    """
    value = col("return_percent")
    least = col("least")
    greatest = col("greatest")

    def edge(number: Column) -> Column:
        inner = least + number * ((greatest - least) / bins)
        return when(number == bins, greatest).otherwise(inner)

    ranged = slices.overall(
        percent_returns(bars), {"least": F.min(value), "greatest": F.max(value)}
    )
    margin = when(least == greatest, 0.5).otherwise(0.0)
    widened = ranged.withColumns(
        {"least": least - margin, "greatest": greatest + margin}
    )
    # Searching the edges themselves keeps counts and edges consistent where dividing would not.
    binned = with_binary_search(
        widened, "bin", bins - 1, lambda number: edge(number) <= value
    )
    counted = (
        binned.groupBy("ticker", "least", "greatest", "bin")
        .count()
        .groupBy("ticker", "least", "greatest")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    number = col("bin")
    return counted.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        "ticker",
        "bin",
        edge(number).alias("lower_edge"),
        edge(number + 1).alias("upper_edge"),
        coalesce(try_element_at("counts", number), lit(0)).alias("bar_count"),
    )


def get_latest_months(monthly: DataFrame, count: int) -> list[str]:
    """The ``count`` newest months in which any ticker has a row, oldest first. Runs a job."""
    newest = (
        monthly.select("year_month").distinct().orderBy(desc("year_month")).limit(count)
    )
    return sorted(month for (month,) in newest.collect())


def last_n_months(monthly: DataFrame, count: int) -> DataFrame:
    """The summary rows of the ``count`` newest months, which need not be adjacent."""
    return monthly.filter(col("year_month").isin(get_latest_months(monthly, count)))


def monthly_return_matrix(monthly: DataFrame, count: int = RETURN_MONTHS) -> DataFrame:
    """One row per ticker, with its percent returns of the newest months in ``m01``, ``m02``, ...

    ``months`` names those months. A ticker that has only older months keeps an empty row.
    """
    months = get_latest_months(monthly, count)
    padded = months + [None] * (count - len(months))
    percent = col("monthly_return") * 100
    cells = (
        F.max(when(col("year_month") == month, percent)).alias(f"m{number:02d}")
        for number, month in enumerate(padded, start=1)
    )
    return monthly.groupBy("ticker").agg(lit(",".join(months)).alias("months"), *cells)


def monthly_volume_matrix(monthly: DataFrame, count: int = VOLUME_MONTHS) -> DataFrame:
    """Average volume in millions for the newest months, one row per month and ticker.

    A ticker with a row in any of those months gets all of them, with null where it has none.
    """
    months = get_latest_months(monthly, count)
    by_month = map_from_entries(collect_list(struct("year_month", "avg_volume")))
    millions = try_element_at("by_month", col("year_month")) / 1e6
    return (
        monthly.filter(col("year_month").isin(months))
        .groupBy("ticker")
        .agg(by_month.alias("by_month"))
        .withColumn("year_month", explode(lit(months).cast("array<string>")))
        .select("year_month", "ticker", millions.alias("avg_volume_millions"))
    )


def volume_by_ticker(volume_matrix: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """The volume matrix with one column for each of a few chosen tickers, for a bar chart."""
    by_ticker = volume_matrix.groupBy("year_month").pivot("ticker", list(tickers))
    return by_ticker.agg(F.max("avg_volume_millions"))


def downsample(
    bars: DataFrame, slices: Slices, buckets: int = LINE_BUCKETS
) -> DataFrame:
    """Thin each series to the first, last, lowest and highest close of equal spans of time.

    A line through those points looks like the full one on a chart ``buckets`` pixels wide.
    Ties go to the earliest bar.
    """
    date, close = col("date"), col("close")
    timed = bars.select("ticker", "date", "close", to_micros(date).alias("micros"))
    spanned = slices.overall(timed, {"first": F.min("micros"), "last": F.max("micros")})
    elapsed = (col("micros") - col("first")).cast("decimal(19, 0)")
    bucket = integer_divide(elapsed * buckets, col("last") - col("first") + 1).cast(
        "int"
    )
    point = struct(date, close)
    corners = array(
        F.min(point),
        F.max(point),
        min_by(point, struct(close, date)),
        min_by(point, struct(-close, date)),
    )
    return (
        spanned.groupBy("ticker", bucket.alias("bucket"))
        .agg(array_distinct(corners).alias("points"))
        .select("ticker", "bucket", inline("points"))
        .select("ticker", "date", "bucket", "close")
    )
