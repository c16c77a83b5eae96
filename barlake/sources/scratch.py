"""Scratch storage for intermediate results, in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barlake.sources import files
from barlake.sources.encoding import compressed_parquet_writer

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_TEMP_PATHS: ContextVar[list[str]] = ContextVar("short_lived_intermediates")
_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_scratch_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or _JOB_FOLDER.get() or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_scratch_root(spark)}/barlake/{app_id}/{label}-{uuid.uuid4().hex[:12]}"
    )


def write_and_read(
    rows: DataFrame, path: str, mode: str = "errorifexists", *, compact: bool = False
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``compact`` enables bar-optimized encoding."""
    writer = compressed_parquet_writer(rows) if compact else rows.write
    writer.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, *, compact: bool = False) -> DataFrame:
    """Write ``rows`` to scratch storage so they are computed once for multiple consumers.

    The written table truncates the lineage, survives executor loss, and gives the planner
    accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, label)
    _TEMP_PATHS.get([]).append(path)
    return write_and_read(rows, path, compact=compact)


def materialize_with_metrics(
    rows: DataFrame, label: str, *, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return small aggregate metrics observed during the write."""
    observation = Observation()
    exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        materialize(rows.observe(observation, *exprs), label, compact=compact),
        observation.get,
    )


@contextmanager
def short_lived_intermediates(
    spark: SparkSession, folder: str | None = None
) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within this context.

    This keeps daily jobs and streams from filling the scratch directory. A job with its own
    shared storage can pass a ``folder`` there, which is used if spark.checkpoint.dir is unset.
    """
    temp_paths: list[str] = []
    paths_token = _TEMP_PATHS.set(temp_paths)
    folder_token = _JOB_FOLDER.set(folder or _JOB_FOLDER.get())
    try:
        yield
    finally:
        _JOB_FOLDER.reset(folder_token)
        _TEMP_PATHS.reset(paths_token)
        for path in temp_paths:
            file_system, location = files.resolve_hadoop_path(spark, path)
            file_system.delete(location, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write in this context completes.

    Otherwise they remain until garbage collection, so a job with several wide transformations
    needs enough local disk for all of them at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def preferred_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any the session has already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily shrink input splits so that a task can sort its bars without spilling.

    Bars take up to 30 times their on-disk size in a sort, too much for the default split size.
    This also keeps a scan's splits stable when executors are added or removed.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    return preferred_settings(spark, settings)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task to one input file, so that rows stay grouped as stored."""
    return preferred_settings(spark, {"spark.sql.files.openCostInBytes": "1g"})


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*columns).limit(0)
