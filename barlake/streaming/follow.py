"""``foreachBatch`` sinks that run the batch jobs on each micro-batch.

Snapshots overlap and history can arrive months late, so any watermark would drop rows, and
Spark's state store would have to retain every bar indefinitely. The stored tables hold the state
instead. Checkpointing gives at-least-once delivery and the jobs are idempotent, so a restart
neither loses nor duplicates data.

Both functions return an unstarted writer so that the caller can choose a trigger.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barlake.incremental.views import BarStore, View, merge_and_refresh_views
from barlake.operators.frames import calls
from barlake.operators.tickers import restrict_to_tickers
from barlake.plans.ingest import store_answers
from barlake.sources.lake import Lake
from barlake.sources.providers import RecordedProvider
from barlake.sources.scratch import materialize, short_lived_intermediates


def follow_responses(
    responses: DataFrame, checkpoint: str, requests: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Write a stream of provider responses to bronze, dropping those with no matching request."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        responses_df = RecordedProvider(batch_df).answer(calls(requests))
        with short_lived_intermediates(lake.spark):
            store_answers(lake, materialize(responses_df, "answers"))

    return responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )


def follow_bronze(
    raw: DataFrame,
    checkpoint: str,
    store: BarStore,
    views: Sequence[View] = (),
    tickers: DataFrame | None = None,
) -> DataStreamWriter:
    """Merge a raw stream into ``store`` and refresh its views, optionally only for ``tickers``."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_and_refresh_views(
            batch_df if tickers is None else restrict_to_tickers(batch_df, tickers),
            store,
            views,
        )

    return raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merge_batch
    )
