"""Job results and the persisted report of skipped tickers."""

import logging
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from barlake.operators.frames import EMPTY, FAILED, NOT_REACHED
from barlake.operators.relational import stack
from barlake.sources import files, schemas
from barlake.sources.lake import Lake
from barlake.sources.scratch import create_empty_df, write_and_read

log = logging.getLogger(__name__)

NO_BRONZE, NO_SILVER = "no_bronze", "no_silver"
_SKIP_CAUSES = (NOT_REACHED, FAILED, EMPTY, NO_BRONZE, NO_SILVER)


@dataclass(frozen=True)
class JobResult:
    """A job's output datasets and skipped records, both as stored, and skip counts by cause.

    ``row_counts`` covers only the datasets that were counted during the write. The DataFrames
    are lazy and remain readable until the next job overwrites the underlying data.
    """

    datasets: dict[str, DataFrame]
    skipped: DataFrame
    causes: dict[str, int] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class SkipReport:
    """The tickers skipped during a run and their causes, stored in one directory per stage."""

    spark: SparkSession
    path: str

    @classmethod
    def new(cls, lake: Lake) -> "SkipReport":
        """Create an empty report in the lake, named with the current timestamp."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return cls(lake.spark, f"{lake.work_folder('reports')}/{run_id}")

    def add(self, stage: str, skipped: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Write a stage's skipped rows, log the total, and return the rows and counts by cause.

        ``skipped`` requires ``ticker`` and ``cause``; ``request_id`` and ``error_text`` are
        optional.
        """
        obs, path = Observation(), f"{self.path}/{stage}"
        conformed = stack(create_empty_df(self.spark, schemas.SKIPPED_SCHEMA), skipped)
        count_exprs = (
            count_if(col("cause") == cause).alias(cause) for cause in _SKIP_CAUSES
        )
        stored = write_and_read(
            conformed.withColumn("stage", lit(stage)).observe(obs, *count_exprs), path
        )
        causes = {cause: count for cause, count in obs.get.items() if count}
        if causes:
            log.warning(
                "%s skipped %d: %s; see %s", stage, sum(causes.values()), causes, path
            )
        return stored, causes

    def read(self) -> DataFrame:
        """Read the skipped rows from all stages recorded so far."""
        stage_paths = [
            f"{self.path}/{stage}" for stage in files.children(self.spark, self.path)
        ]
        if not stage_paths:
            return create_empty_df(self.spark, schemas.SKIPPED_SCHEMA)
        return self.spark.read.schema(schemas.SKIPPED_SCHEMA).parquet(*stage_paths)
