"""Build the gold datasets from silver and publish them as SQL tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from barlake.operators.pieces import Pieces
from barlake.operators.series import with_moving_averages
from barlake.operators.slices import get_slices
from barlake.operators.summaries import monthly_summary, top_performers
from barlake.operators.tickers import (
    distinct_tickers,
    try_restrict_without_shuffle,
    restrict_to_tickers,
    find_missing_tickers,
    with_listed_flag,
)
from barlake.plans.concurrency import run_concurrently
from barlake.plans.outcome import NO_SILVER, JobResult, SkipReport
from barlake.sources.lake import (
    ENRICHED_PRICES,
    GOLD_DATASETS,
    MONTHLY_SUMMARY,
    TOP_PERFORMERS,
    Lake,
)
from barlake.sources.scratch import use_small_splits

log = logging.getLogger(__name__)

STAGE = "silver_to_gold"


def build_gold(
    lake: Lake, interval: str, tickers: DataFrame, report: SkipReport | None = None
) -> JobResult:
    """Rebuild the three gold datasets from the listed tickers' silver data.

    Each dataset is derived from the one written before it, so a completed run leaves all three
    consistent regardless of their previous state. Listed tickers without silver data are recorded
    in ``report`` (created if omitted). If no listed ticker has silver data, gold is unchanged.
    """
    report = report or SkipReport.new(lake)

    def record_skips(skipped: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        return report.add(STAGE, skipped.withColumn("cause", lit(NO_SILVER)))

    enriched = write_enriched_prices(lake, interval, tickers)
    if enriched is None:
        skipped = record_skips(distinct_tickers(tickers))
        log.error("No listed ticker has %s silver; gold is left as it is", interval)
        return JobResult({}, *skipped)
    summary_obs = Observation()
    top_obs = Observation()
    count_exprs = F.sum("trading_days").alias(ENRICHED_PRICES), count("*").alias(
        MONTHLY_SUMMARY
    )
    summary = monthly_summary(enriched).observe(summary_obs, *count_exprs)
    monthly = lake.write_gold(MONTHLY_SUMMARY, summary)
    ranked = top_performers(monthly).observe(top_obs, count("*").alias(TOP_PERFORMERS))
    top, skipped = run_concurrently(
        lake.spark,
        partial(lake.write_gold, TOP_PERFORMERS, ranked),
        partial(record_skips, find_missing_tickers(tickers, monthly)),
    )
    lake.mark_gold(finished=True)
    datasets = dict(zip(GOLD_DATASETS, (enriched, monthly, top)))
    return JobResult(datasets, *skipped, summary_obs.get | top_obs.get)


def clear_gold(lake: Lake) -> None:
    """Truncate the gold datasets. Used when none of their source data remains."""
    lake.mark_gold(finished=False)
    for name in GOLD_DATASETS:
        lake.write_gold(name, lake.read_gold(name).limit(0))
    lake.mark_gold(finished=True)


def write_enriched_prices(
    lake: Lake, interval: str, tickers: DataFrame
) -> DataFrame | None:
    """Write the listed tickers' silver rows with moving averages as the first gold dataset.

    Returns None without writing if there are no such rows.
    """
    if not lake.silver(interval).exists():
        return None
    silver = lake.silver(interval).read()
    unshuffled = try_restrict_without_shuffle(silver, tickers)
    listed_bars = (
        restrict_to_tickers(silver, tickers) if unshuffled is None else unshuffled
    )
    if listed_bars.isEmpty():
        return None
    with lake.working(), use_small_splits(lake.spark):
        pieces = None if unshuffled is None else Pieces.find(listed_bars)
        enriched = with_moving_averages(
            listed_bars, pieces or get_slices(silver, interval)
        )
        lake.mark_gold(finished=False)
        return lake.write_gold(ENRICHED_PRICES, enriched)


def publish_gold(lake: Lake) -> JobResult:
    """Publish each gold dataset to the SQL table of the same name.

    A missing dataset is skipped and its existing table is kept. Raises ``RuntimeError`` if an
    interrupted run left gold partially rebuilt.
    """
    if lake.gold_is_unfinished():
        raise RuntimeError(
            "The last rebuild of gold did not finish; run silver_to_gold again"
        )
    existing = [name for name in GOLD_DATASETS if lake.has_gold(name)]
    missing = [name for name in GOLD_DATASETS if name not in existing]
    if missing:
        log.warning("Gold datasets not found, so not published: %s", ", ".join(missing))

    def publish(name: str) -> int:
        obs = Observation()
        lake.warehouse.publish(
            name, lake.read_gold(name).observe(obs, count("*").alias(name))
        )
        return obs.get[name]

    counts = run_concurrently(
        lake.spark, *(partial(publish, name) for name in existing)
    )
    tables = {name: lake.warehouse.table(name) for name in existing}
    missing_names = explode(lit(missing).cast("array<string>")).alias("table_name")
    return JobResult(
        tables,
        lake.spark.range(1).select(missing_names),
        row_counts=dict(zip(existing, counts)),
    )


def count_layer_rows_by_ticker(
    lake: Lake, interval: str, tickers: DataFrame
) -> DataFrame:
    """Return silver and gold row counts and a ``listed`` flag for each ticker in silver."""

    def count_gold_rows(dataset: str, alias: str) -> DataFrame:
        return lake.read_gold(dataset).groupBy("ticker").agg(count("*").alias(alias))

    silver_stats = (
        lake.silver(interval)
        .read()
        .groupBy("ticker")
        .agg(count("*").alias("silver_rows"), F.max("date").alias("last_date"))
    )
    return (
        with_listed_flag(silver_stats, tickers)
        .join(count_gold_rows(ENRICHED_PRICES, "enriched_rows"), "ticker", "left")
        .join(count_gold_rows(MONTHLY_SUMMARY, "summary_rows"), "ticker", "left")
        .fillna(0, ["enriched_rows", "summary_rows"])
        .select(
            "ticker",
            "listed",
            "silver_rows",
            "last_date",
            "enriched_rows",
            "summary_rows",
        )
    )
