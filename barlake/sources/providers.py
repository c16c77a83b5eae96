"""Price providers, which return responses for a DataFrame of download calls."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.sources import schemas

DownloadFn = Callable[[str, str, str], pd.DataFrame | None]

_CALL_KEY = ["request_id", "ticker"]


class Provider(Protocol):
    """A source of bars."""

    def answer(self, calls: DataFrame) -> DataFrame:
        """Return one row per call, with the ``schemas.RESPONSE_PAYLOAD_SCHEMA`` columns added.

        A call has ``request_id``, ``run_at``, ``ticker``, ``fetch_period`` and ``bar_interval``.
        Calls without a response are dropped.
        """


@dataclass(frozen=True)
class RecordedProvider:
    """A provider that replays a table of previously recorded responses."""

    responses: DataFrame

    def answer(self, calls: DataFrame) -> DataFrame:
        """Join calls to the deduplicated responses on request ID and exact ticker."""
        return calls.join(self.responses.dropDuplicates(_CALL_KEY), _CALL_KEY)


@dataclass(frozen=True)
class ClientProvider:
    """A provider that runs a market data client on the executors.

    ``download(ticker, period, interval)`` returns a pandas DataFrame indexed by bar time, with
    one or two column levels. At most ``concurrency`` downloads run at once, to stay within
    a provider's rate limit. An exception fails only the call that raised it.
    """

    download: DownloadFn
    concurrency: int = 8

    def answer(self, calls: DataFrame) -> DataFrame:
        """Fetch each call's response. Every action downloads again, so materialize the result."""
        download = self.download
        payload_schema = StructType.fromDDL(schemas.RESPONSE_PAYLOAD_SCHEMA)
        payload_fields = to_arrow_schema(payload_schema)

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_calls = batch.select(
                    ["ticker", "fetch_period", "bar_interval"]
                ).to_pylist()
                for row_idx, call in enumerate(batch_calls):
                    payload = _try_download(download, *call.values())
                    row = batch.slice(row_idx, 1)
                    for field in payload_fields:
                        value = pa.array([payload.get(field.name)], field.type)
                        row = row.append_column(field, value)
                    yield row

        schema = StructType([*calls.schema, *payload_schema])
        return calls.repartition(self.concurrency, *_CALL_KEY).mapInArrow(fetch, schema)


def _try_download(
    download: DownloadFn, ticker: str, period: str, interval: str
) -> dict[str, Any]:
    try:
        return _to_response_payload(download(ticker, period, interval))
    except Exception as error:
        return {"error_text": f"{type(error).__name__}: {error}"}


def _to_response_payload(pdf: pd.DataFrame | None) -> dict[str, Any]:
    """Convert ``pdf`` to ``schemas.RESPONSE_PAYLOAD_SCHEMA``. Non-numeric cells become NaN."""
    if pdf is None or pdf.empty:
        return {"header": [], "bars": []}
    levels = (
        pdf.columns.get_level_values(n).astype(str) for n in range(pdf.columns.nlevels)
    )
    cells = pdf.apply(pd.to_numeric, errors="coerce").astype(float).to_numpy().tolist()
    return {
        "index_name": pdf.index.name,
        "header": [dict(zip(("field", "symbol"), label)) for label in zip(*levels)],
        "bars": [
            {"bar_time": str(time), "cells": row} for time, row in zip(pdf.index, cells)
        ],
    }
