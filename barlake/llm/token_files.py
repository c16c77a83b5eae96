"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds one stream of ids, sharded on document boundaries. Each shard has three files:

- ``<name>.bin``: little-endian unsigned ids, 16-bit if all ids fit and 32-bit otherwise.
- ``<name>.idx``: little-endian unsigned 64-bit offsets; document ``i`` is ``bin[idx[i]:idx[i+1]]``.
- ``<name>.docs``: the ``doc_id`` of each document, as Parquet.

The Parquet table ``manifest`` lists the shards in order, with their ``dtype``, their ``documents``
and ``tokens`` counts, and the corresponding prefix sums ``first_document`` and ``first_token``.
"""

import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count, lit, xxhash64
from tokenizers import Tokenizer

from barlake.llm.documents import split_batches, sanitized_text
from barlake.llm.encoding import TextEncoder
from barlake.sources import files

_ENCODE_BATCH_BYTES = 2**20
_TOKENS_PER_BATCH = 2_000_000


class _ShardChunk(NamedTuple):
    """Consecutive documents within a task that belong to the same shard."""

    shard: int
    doc_ids: pa.RecordBatch
    ids: np.ndarray
    ends: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    docs_per_task: int = 25_000,
    shard_tokens: int = 2**26,
) -> DataFrame:
    """Tokenize texts, append ``end_id`` to each, write in ``doc_id`` order and return the manifest.

    Documents are range-partitioned and sorted, and each task streams about ``docs_per_task`` of
    them into shards. Excluding its last document, a shard has fewer than ``shard_tokens`` ids,
    which bounds the memory a reader needs to fetch it regardless of text length.

    Each task attempt uses unique file names. The manifest is written last and lists only files from
    attempts that Spark accepted, so readers never see partial output from a lost executor.
    ``tokenizer_path`` is read on the driver and broadcast. ``folder`` must be on a file system
    that Arrow can access from the executors, and must not already contain a manifest.

    Null or empty text is encoded as just ``end_id``. Null document ids sort last, ties are broken
    by text hash, and duplicate rows are preserved. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    if docs_per_task < 1 or shard_tokens < 1:
        raise ValueError("A task needs room for a document, and a shard for a token.")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    write_partition = partial(
        _write_shards,
        folder=files.qualify_path(spark, folder),
        definition=spark.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        dtype="<u2" if max_token_id < 2**16 else "<u4",
        shard_tokens=shard_tokens,
    )
    num_tasks = math.ceil(docs.count() / docs_per_task)
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    shards = (
        docs.select("doc_id", sanitized_text())
        .repartitionByRange(
            max(num_tasks, spark.sparkContext.defaultParallelism), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "task long, shard long, name string, dtype string, documents long, tokens long, "
            f"first_doc_id {doc_id_type}",
        )
    )
    # This unpartitioned window only processes one row per shard.
    preceding_window = Window.orderBy("task", "shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shards.select(
        count("*").over(preceding_window).alias("shard"),
        *("name", "dtype", "documents", "tokens", "first_doc_id"),
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "first_document"
        ),
        coalesce(F.sum("tokens").over(preceding_window), lit(0)).alias("first_token"),
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document in a folder, one shard at a time.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, a
    binary value of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    doc_id_type = manifest.schema["first_doc_id"].dataType.simpleString()
    token_ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder=files.qualify_path(spark, folder), packed=packed),
        f"doc_id {doc_id_type}, start long, n_tokens long, ids {token_ids_type}",
    )


def load_shard(folder: str, name: str, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Load a shard's ids and offsets, memory-mapped on mounted file systems and fetched otherwise."""
    filesystem, path = files.resolve_arrow_path(folder, memory_map=True)

    def read_array(suffix: str, array_dtype: str) -> np.ndarray:
        with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), array_dtype)

    return read_array("bin", dtype), read_array("idx", "<u8")


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    dtype: str,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    text_batches = split_batches(chain([first_batch], batches), _ENCODE_BATCH_BYTES)
    chunks = _encode_chunks(
        text_batches, TextEncoder(definition.value), end_id, dtype, shard_tokens
    )
    for shard, shard_chunks in groupby(chunks, attrgetter("shard")):
        name = f"shard-{partition_id:07d}-{shard:05d}-{uuid.uuid4().hex[:12]}"
        metadata = {
            "task": [partition_id],
            "shard": [shard],
            "name": [name],
            "dtype": [dtype],
        }
        yield pa.record_batch(metadata | _write_shard(shard_chunks, folder, name))
    # Release the encoder's memory because Spark reuses this worker for later jobs.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _encode_chunks(
    text_batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    dtype: str,
    shard_tokens: int,
) -> Iterator[_ShardChunk]:
    """Encode a task's texts, assigning each to shard ``start_offset // shard_tokens``."""
    token_offset = 0
    for batch in text_batches:
        ids, ends = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(dtype), ends, end_id)
        offsets = np.r_[0, ends + np.arange(1, len(ends) + 1)]
        shards, starts = np.unique(
            (token_offset + offsets[:-1]) // shard_tokens, return_index=True
        )
        doc_ids = batch.select(["doc_id"])
        for shard, (start, stop) in zip(
            shards.tolist(), pairwise([*starts.tolist(), len(batch)])
        ):
            bounds = offsets[start : stop + 1]
            yield _ShardChunk(
                shard,
                doc_ids[start:stop],
                ids[bounds[0] : bounds[-1]],
                bounds[1:] - bounds[0],
            )
        token_offset += len(ids)


def _write_shard(
    chunks: Iterator[_ShardChunk], folder: str, name: str
) -> dict[str, list[int] | pa.Array]:
    """Write a shard's three files and return its counts and first ``doc_id`` as columns."""
    filesystem, path = files.resolve_arrow_path(folder)
    filesystem.create_dir(path)
    first_chunk = next(chunks)
    doc_count = 0
    token_count = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.bin") as id_file,
        filesystem.open_output_stream(f"{path}/{name}.idx") as offset_file,
        pq.ParquetWriter(
            f"{path}/{name}.docs", first_chunk.doc_ids.schema, filesystem
        ) as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            id_file.write(chunk.ids)
            offset_file.write((token_count + chunk.ends).astype("<u8"))
            doc_file.write_batch(chunk.doc_ids)
            doc_count, token_count = doc_count + len(chunk.ends), token_count + len(
                chunk.ids
            )
    return {
        "documents": [doc_count],
        "tokens": [token_count],
        "first_doc_id": first_chunk.doc_ids[0][:1],
    }


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, path = files.resolve_arrow_path(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        ids, offsets = load_shard(folder, shard["name"], shard["dtype"])
        offsets = offsets.astype(np.int64)
        with filesystem.open_input_file(f"{path}/{shard['name']}.docs") as file:
            doc_ids = pq.ParquetFile(file).read()["doc_id"].combine_chunks()
        start = 0
        while start < len(doc_ids):
            stop = min(
                np.searchsorted(offsets, offsets[start] + _TOKENS_PER_BATCH),
                len(doc_ids),
            )
            bounds = offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": _build_token_id_array(
                        ids[bounds[0] : bounds[-1]], bounds - bounds[0], packed
                    ),
                }
            )
            start = stop


def _build_token_id_array(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    offsets = offsets.astype(np.int32)
    if not packed:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
