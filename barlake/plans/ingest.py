"""Ingest bars into bronze as one raw snapshot per ticker and UTC day."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    struct,
    timestamp_micros,
    when,
)

from barlake.operators import frames
from barlake.operators.normalize import conform_bronze
from barlake.plans.concurrency import run_concurrently
from barlake.plans.outcome import JobResult, SkipReport
from barlake.sources.lake import Lake
from barlake.sources.providers import Provider
from barlake.sources.scratch import materialize, use_small_splits
from barlake.sources.table import PartitionedTable, Scope

STAGE = "ingest"
SNAPSHOT_KEY = ["ticker", "snapshot"]

_MAX_BRONZE_COLUMNS = 2_000


def build_requests(
    tickers: DataFrame, period: str, interval: str, run_at: datetime
) -> DataFrame:
    """Build one run's requests for a ticker list. A naive ``run_at`` is treated as UTC.

    ``request_id`` is the run timestamp in epoch microseconds. Each ticker gets its own row, so
    a large list is never collected on a single node.
    """
    aware_run_at = run_at if run_at.tzinfo else run_at.replace(tzinfo=UTC)
    micros = (aware_run_at - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    return tickers.distinct().select(
        lit(micros).cast("long").alias("request_id"),
        timestamp_micros(lit(micros)).alias("run_at"),
        array("ticker").alias("tickers"),
        lit(period).alias("fetch_period"),
        lit(interval).alias("bar_interval"),
    )


def ingest(
    lake: Lake,
    requests: DataFrame,
    provider: Provider,
    report: SkipReport | None = None,
) -> JobResult:
    """Fetch each requested ticker and write its bars to the bronze table for their interval.

    The result has one dataset per interval that received bars. Failed, empty and unanswered calls
    are recorded in ``report`` (created if omitted), along with the provider's error.
    """
    report = report or SkipReport.new(lake)
    calls = frames.calls(requests)
    with lake.working():
        # Several steps read the responses; materialize them to avoid repeating the download.
        responses = materialize(provider.answer(calls), "answers")
        unfetched_calls = (
            frames.with_request_outcomes(calls, responses)
            .filter(col("outcome") != frames.FETCHED)
            .select("ticker", "request_id", col("outcome").alias("cause"), "error_text")
        )
        intervals, skipped = run_concurrently(
            lake.spark,
            partial(store_answers, lake, responses),
            partial(report.add, STAGE, unfetched_calls),
        )
    return JobResult(
        {interval: lake.bronze(interval).read() for interval in intervals}, *skipped
    )


def store_answers(lake: Lake, answers: DataFrame) -> list[str]:
    """Upsert provider responses as bronze snapshots and return the intervals that received bars.

    A newer run replaces a ticker's snapshot for the same day, and a late-arriving older run is
    ignored, so writes are idempotent and order-independent.
    """
    fields = _get_fields_by_interval(answers)

    def write_interval(interval: str) -> None:
        latest = frames.get_latest_daily_responses(
            answers.filter(col("bar_interval") == interval)
        )
        _write_snapshots(
            lake.bronze(interval), materialize(latest, "frames"), fields[interval]
        )

    run_concurrently(
        lake.spark, *(partial(write_interval, interval) for interval in fields)
    )
    return list(fields)


def import_snapshots(lake: Lake, interval: str, raw: DataFrame) -> None:
    """Import external snapshots into bronze, overwriting any for the same ticker and day."""
    conformed = conform_bronze(raw)
    with use_small_splits(lake.spark):
        lake.bronze(interval).load(conformed, Scope.of(conformed, *SNAPSHOT_KEY))


def _get_fields_by_interval(answers: DataFrame) -> dict[str, set[str]]:
    """Return each interval's response header fields, which become its bronze columns."""
    field_rows = (
        answers.filter(frames.has_bars())
        .select("bar_interval", explode_outer(frames.field_names()))
        .distinct()
        .take(_MAX_BRONZE_COLUMNS + 1)
    )
    if len(field_rows) > _MAX_BRONZE_COLUMNS:
        raise ValueError(
            f"The provider's headers name over {_MAX_BRONZE_COLUMNS} fields; "
            "the first header level must be the field, not the ticker"
        )
    return {
        interval: {
            name
            for bar_interval, name in field_rows
            if bar_interval == interval and name
        }
        for interval in sorted({bar_interval for bar_interval, _ in field_rows})
    }


def _write_snapshots(
    bronze: PartitionedTable, latest: DataFrame, fields: set[str]
) -> None:
    incoming = frames.flatten(latest, fields)
    bronze.declare(incoming.schema)
    existing = bronze.read(Scope(latest.select(SNAPSHOT_KEY)))
    if existing.isEmpty():
        bronze.append(incoming)
        return
    # Imported snapshots have no request_id, so any download for the same day overwrites them.
    run_version = when(
        col("request_id").isNotNull(), struct("ingested_at", "request_id")
    )
    stored_runs = existing.groupBy(SNAPSHOT_KEY).agg(
        F.max(run_version).alias("stored_run")
    )
    upserts = latest.join(
        materialize(stored_runs, "stored-runs"), SNAPSHOT_KEY, "left"
    ).filter(col("stored_run").isNull() | (run_version >= col("stored_run")))
    bronze.replace(frames.flatten(upserts, fields), Scope(upserts.select(SNAPSHOT_KEY)))
