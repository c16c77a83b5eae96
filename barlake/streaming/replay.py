"""Backfill a streaming job from stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from barlake.sources.encoding import compressed_parquet_writer


def replay(
    df: DataFrame,
    folder: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    batch_keys: Sequence[str],
    num_batches: int = 3,
) -> None:
    """Replay all of ``df``, unchanged, through the job from ``build_writer(stream, checkpoint)``.

    Rows are hashed on ``batch_keys`` into similarly sized batches that land in ``folder`` in no
    particular time order. After each batch, the job resumes from its checkpoint, processes the
    new files and stops, like a scheduled run. A live feed can then continue from the same folder.
    """
    spark = df.sparkSession
    landing_dir = f"{folder}/landing"
    assigned_batch = pmod(xxhash64(*batch_keys), num_batches)
    for batch_id in range(num_batches):
        compressed_parquet_writer(df.filter(assigned_batch == batch_id)).parquet(
            f"{landing_dir}/{batch_id}"
        )
        stream_df = spark.readStream.schema(df.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
        query = (
            build_writer(stream_df, f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
