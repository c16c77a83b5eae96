"""Entry point for the end-to-end refresh pipeline."""

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barlake.operators import reports
from barlake.operators.frames import FAILED
from barlake.operators.tickers import distinct_tickers, to_ticker_df
from barlake.plans.concurrency import run_concurrently
from barlake.plans.gold import build_gold, publish_gold
from barlake.plans.ingest import ingest, build_requests
from barlake.plans.outcome import NO_BRONZE, JobResult, SkipReport
from barlake.plans.silver import build_silver
from barlake.sources.lake import ENRICHED_PRICES, MONTHLY_SUMMARY, TOP_PERFORMERS, Lake
from barlake.sources.providers import Provider
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Refresh stages, in execution order.
STAGES = ("ingest", "bronze_to_silver", "silver_to_gold", "load_db")

_REPORTS = {
    "latest_prices": (ENRICHED_PRICES, reports.latest_prices),
    "latest_monthly_rows": (MONTHLY_SUMMARY, reports.latest_monthly_rows),
    "latest_month_top_performers": (
        TOP_PERFORMERS,
        reports.latest_month_top_performers,
    ),
}


@dataclass(frozen=True)
class StageReport:
    """A stage's duration, resulting dataset row counts, skipped records and counts by cause."""

    seconds: float
    row_counts: dict[str, int]
    skipped: DataFrame
    causes: dict[str, int]


@dataclass(frozen=True)
class RefreshReport:
    """The stage reports, skip report and latest published rows of a refresh."""

    stages: dict[str, StageReport]
    skips: SkipReport
    latest: dict[str, DataFrame]

    @property
    def skip_counts(self) -> dict[str, int]:
        """The number of rows each stage added to ``skips``."""
        return {name: sum(stage.causes.values()) for name, stage in self.stages.items()}

    @property
    def failed_downloads(self) -> int:
        """The number of failed provider calls."""
        return sum(stage.causes.get(FAILED, 0) for stage in self.stages.values())

    @property
    def status(self) -> str:
        """The run status: ``failed`` if any download failed, even if other tickers refreshed."""
        return "failed" if self.failed_downloads else "succeeded"


def refresh(
    lake: Lake,
    tickers: DataFrame | Iterable[str],
    period: str = "1y",
    interval: str = "1d",
    stages: Iterable[str] | None = None,
    *,
    provider: Provider | None = None,
    run_at: datetime | None = None,
    requests: DataFrame | None = None,
) -> RefreshReport:
    """Run the selected stages (all by default), always in ``STAGES`` order.

    Each stage reads the previous layer from storage and is idempotent, so an interrupted refresh
    can be resumed by running its remaining stages. A failed download does not abort the run:
    check the result's ``status``.

    Ingestion requests ``period`` of history per ticker from ``provider`` and is timestamped with
    ``run_at`` (the current time by default). Pass ``requests`` to replay recorded runs instead.
    """
    selected = set(stages or STAGES)
    if unknown := selected - set(STAGES):
        raise ValueError(
            f"Unknown stage {', '.join(sorted(unknown))}; choose from {STAGES}"
        )
    if "ingest" in selected and provider is None:
        raise ValueError("The ingest stage needs a provider")
    ticker_df = to_ticker_df(lake.spark, tickers)
    if requests is None:
        requests = build_requests(
            ticker_df, period, interval, run_at or datetime.now(UTC)
        )
    requests = requests.where(requests["bar_interval"] == interval)
    skip_report = SkipReport.new(lake)
    jobs = {
        "ingest": lambda: ingest(lake, requests, provider, skip_report),
        "bronze_to_silver": lambda: _clean_stored_bronze(
            lake, interval, ticker_df, skip_report
        ),
        "silver_to_gold": lambda: build_gold(lake, interval, ticker_df, skip_report),
        "load_db": lambda: publish_gold(lake),
    }
    stage_reports = {}
    for stage in sorted(selected, key=STAGES.index):
        start_time = time.monotonic()
        result = jobs[stage]()
        counts = result.row_counts or {
            name: df.count() for name, df in result.datasets.items()
        }
        seconds = time.monotonic() - start_time
        stage_reports[stage] = StageReport(
            seconds, counts, result.skipped, result.causes
        )
        log.info("%s took %.1f s; rows: %s", stage, seconds, counts)
    return RefreshReport(
        stage_reports,
        skip_report,
        fetch_latest_reports(lake.warehouse) if "load_db" in selected else {},
    )


def fetch_latest_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Fetch the latest prices, monthly rows and top performers from whichever tables exist.

    The reports are small and are collected eagerly so that they stay valid after later refreshes.
    """

    def collect_report(name: str) -> DataFrame:
        table, build_report = _REPORTS[name]
        report_df = build_report(warehouse.table(table))
        arrow_table = report_df.toArrow()
        log.info("%s:\n%s", name, arrow_table.to_pandas().to_string(index=False))
        return warehouse.spark.createDataFrame(arrow_table, report_df.schema)

    names = [
        name for name, (table, _) in _REPORTS.items() if warehouse.has_table(table)
    ]
    results = run_concurrently(
        warehouse.spark, *(partial(collect_report, name) for name in names)
    )
    return dict(zip(names, results))


def _clean_stored_bronze(
    lake: Lake, interval: str, tickers: DataFrame, skip_report: SkipReport
) -> JobResult:
    bronze = lake.bronze(interval)
    if bronze.exists():
        return build_silver(lake, interval, bronze.read(), tickers, skip_report)
    log.warning("There is no %s bronze; silver is left as it is", interval)
    skipped = distinct_tickers(tickers).withColumn("cause", lit(NO_BRONZE))
    return JobResult({}, *skip_report.add("bronze_to_silver", skipped))
