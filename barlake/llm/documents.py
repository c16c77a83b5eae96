"""Shared helpers for text operators: sanitization, tokenization, hashing and join keys.

A documents table has ``doc_id`` and ``text`` columns. Operators isolate any other columns from
their own working columns, so the names cannot collide.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

# Table for bytes.translate: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
FOLD_ASCII = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Matches a character from a script without spaces (group 1), or non-ASCII punctuation and symbols.
_IDEOGRAPH_OR_SYMBOL = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 * 2**20


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def word_count() -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return regexp_count(sanitized_text(), lit(WORD)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the text and any ``extra_cols``.

    Unlike ``doc_id`` alone, the key is never null and distinguishes texts that share an id.
    """
    return struct(
        "doc_id", xxhash64(sanitized_text(), *extra_cols).alias("digest")
    ).alias("key")


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``keys`` on ``document_key``, preserving all columns."""
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(keys, "key", "left_anti").select("row.*")


def repeat_documents(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """For each ``(key, copies)`` in ``copy_counts``, emit one matching row ``copies`` times."""
    keyed_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    explode_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        keyed_docs.join(copy_counts, "key")
        .select("row", explode_copies)
        .select("row.*")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and every Python worker retain buffers sized for the largest batch they have processed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_SMALL_BATCH_BYTES))


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text`` each.

    Spark's default batches are several times larger, too large for operations that expand the data.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        chunk_ids = np.r_[0, ends[:-1]] // target_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, whose ``split`` and ``lower`` are ASCII-only, like ``WORD``."""
    return (text.as_buffer().to_pybytes() for text in texts)


def tokenize_words(texts: pa.Array) -> Iterator[list[str]]:
    """Split each text into lowercase alphanumeric words, treating each ideograph as a word."""
    spaced_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _IDEOGRAPH_OR_SYMBOL, r" \1 "
    )
    return (
        text.translate(FOLD_ASCII).decode().split()
        for text in iter_utf8_bytes(spaced_texts)
    )


def word_hashes(words: Sequence[str | bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def ngram_hash_multipliers(ngram_size: int) -> np.ndarray:
    """Return the odd multipliers that ``ngram_hashes`` uses for n-grams of ``ngram_size`` words."""
    return word_hashes([str(position) for position in range(ngram_size)]) | 1


def ngram_hashes(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``len(factors)`` words."""
    return (
        np.convolve(hashes, factors, "valid")
        if len(hashes) >= len(factors)
        else hashes[:0]
    )
