"""Remove passages that appear in an earlier document, using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the minimum hash of
its short n-grams, so equal windows have equal anchors. Adjacent windows usually share an anchor and
together form a *segment* (``stretch`` in column names). Phrases and segments are sharded by anchor,
so a segment is only matched against its own shard, regardless of the number of shards.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    collect_set,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from barlake.llm.documents import (
    document_key,
    ngram_hash_multipliers,
    ngram_hashes,
    iter_utf8_bytes,
    sanitized_text,
    word_hashes,
)
from barlake.operators.relational import join_lookup, broadcast_if_small
from barlake.sources.scratch import (
    materialize,
    scratch_path,
    short_lived_intermediates,
    short_lived_shuffles,
    write_and_read,
)

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_POSITION_MASK = 2**32 - 1

# Approximate ratio of the bytes an automaton scans to the bytes of its phrases.
_STREAM_FACTOR = 8

_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 250_000
) -> DataFrame:
    """Deduplicate passages and return ``(doc_id, text, n_words, n_removed, removed)`` per row.

    Text is split on ASCII whitespace and compared without normalization. A word is removed if it is
    part of a sequence of ``window`` words that also appears in the original text of a document with
    a smaller id. ``removed`` lists the spans as zero-based, end-exclusive word offsets. Each word
    remaining in ``text`` keeps its trailing whitespace.

    Documents are split into segments; a segment whose anchor is in no other document cannot match.
    In the rest, duplicate windows are confirmed and merged into phrases. The phrases are compiled
    into automata of about ``shard_bytes``, which find every occurrence by exact match. Shards with
    too many phrases or segments are split, so a very common passage does not cause task skew.

    A null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are kept. Rows with a null id have no ordering, so they are unchanged and cause no removals.
    Duplicate rows are preserved. Empty input produces an empty result. Other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    texts = docs.select(document_key(), sanitized_text())
    with short_lived_intermediates(spark), short_lived_shuffles(spark):
        texts_with_id = texts.where(F.col("key.doc_id").isNotNull())
        segments = materialize(
            _find_candidate_segments(texts_with_id, window), "stretches"
        )
        phrases = materialize(_find_duplicate_phrases(segments, window), "phrases")
        spans = _locate_duplicate_spans(phrases, segments, shard_bytes).groupBy("key")
        spans = spans.agg(collect_set(array("start", "end")).alias("spans"))
        spans = write_and_read(spans, scratch_path(spark, "repeats"))
    dedup_result = arrow_udf(_remove_spans_batch, from_arrow_type(_DEDUP_RESULT_TYPE))(
        "text", "spans"
    )
    joined = texts.join(spans, "key", "left")
    return joined.select("key.doc_id", dedup_result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(key, anchor, start, words)`` for segments whose anchor is in multiple documents."""
    key_type = texts.schema["key"].dataType.simpleString()
    segment_bounds = texts.mapInArrow(
        partial(_find_segments, window=window),
        f"key {key_type}, anchor long, start int, end int",
    )
    segment_bounds = materialize(segment_bounds, "anchors")
    shared_anchors = (
        segment_bounds.groupBy("anchor")
        .agg((F.min("key.doc_id") < F.max("key.doc_id")).alias("shared"))
        .where("shared")
    )
    candidates = (
        join_lookup(segment_bounds, shared_anchors, ["anchor"])
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "end")).alias("stretches"))
    )
    return texts.join(materialize(candidates, "suspects"), "key").mapInArrow(
        _extract_segments, f"key {key_type}, anchor long, start int, words binary"
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    factors = ngram_hash_multipliers(math.ceil(window / 5))
    for batch in batches:
        doc_segments = [
            _segment_document(text.split(), window, factors)
            for text in iter_utf8_bytes(batch["text"])
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [segments.shape[1] for segments in doc_segments]
        )
        anchors, starts, ends = np.concatenate(doc_segments, axis=1)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "anchor": anchors,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _segment_document(
    words: list[bytes], window: int, factors: np.ndarray
) -> np.ndarray:
    """Return a document's segments as a 3 x N array of anchors, start and end word offsets."""
    if len(words) < window:
        return np.empty((3, 0), np.int64)
    hashes = ngram_hashes(word_hashes(words), factors)
    # Pack the position into the low bits so the sliding minimum also gives the argmin. Each step
    # doubles the number of n-grams that the minimum covers.
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes))
    covered = 1
    ngrams_per_window = window - len(factors) + 1
    while step := min(covered, ngrams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    starts = bounds[:-1]
    return np.array(
        [hashes[minima[starts] & _POSITION_MASK], starts, bounds[1:] + window - 1]
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        # Use small batches: segments overlap, so they need several times their documents' memory.
        for batch in pa.Table.from_batches([input_batch]).to_batches(max_chunksize=500):
            segments = batch["stretches"].flatten()
            counts = batch["stretches"].value_lengths().to_numpy()
            bounds = zip(
                segments.field("start").to_numpy(), segments.field("end").to_numpy()
            )
            passages = []
            for text, count in zip(iter_utf8_bytes(batch["text"]), counts):
                words = text.split()
                passages += [
                    _join_space_padded(words[slice(*next(bounds))])
                    for _ in range(count)
                ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(np.repeat(np.arange(len(batch)), counts)),
                    "anchor": segments.field("anchor"),
                    "start": segments.field("start"),
                    "words": pa.array(passages, pa.binary()),
                }
            )


def _join_space_padded(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so matches align with word boundaries."""
    return b" " + b" ".join(words) + b" "


def _find_duplicate_phrases(stretches: DataFrame, window: int) -> DataFrame:
    """Return ``(anchor, owner, words)`` for phrases covering all windows in multiple documents.

    ``owner`` is the smallest id among those documents. Windows that appear in exactly the same
    segments always co-occur, so they are merged into one phrase, and every occurrence of a window
    is also an occurrence of its phrase.
    """
    distinct_segments = (
        stretches.groupBy("anchor", "words")
        .agg(
            F.min("key.doc_id").alias("first_doc"),
            F.max("key.doc_id").alias("last_doc"),
        )
        .withColumn("stretch", monotonically_increasing_id())
    )
    distinct_segments = materialize(distinct_segments, "distinct-stretches")
    passthrough_schema = distinct_segments.drop("words").schema
    windows = distinct_segments.mapInArrow(
        partial(_hash_windows, window=window),
        f"{passthrough_schema.toDDL()}, hash long, start int, end int",
    )
    duplicate_windows = (
        windows.groupBy("anchor", "hash")
        .agg(
            F.min("first_doc").alias("owner"),
            F.max("last_doc").alias("last_doc"),
            bit_xor(xxhash64("stretch")).alias("company"),
            F.min("stretch").alias("stretch"),
            *(min_by(bound, "stretch").alias(bound) for bound in ("start", "end")),
        )
        .where(F.col("owner") < F.col("last_doc"))
    )
    spans = duplicate_windows.groupBy("stretch", "company", "owner").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    words = substring("words", F.col("start") + 1, F.col("end") - F.col("start"))
    joined = materialize(spans, "phrase-spans").join(distinct_segments, "stretch")
    return joined.select("anchor", "owner", words.alias("words"))


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode each segment into one row per window, with the window's hash and byte offsets."""
    for batch in batches:
        hashes, starts, ends = [], [], []
        for words in iter_utf8_bytes(batch["words"]):
            space_offsets = list(
                accumulate((len(word) + 1 for word in words.split()), initial=0)
            )
            bounds = zip(space_offsets, space_offsets[window:])
            hashes.append(word_hashes([words[start:end] for start, end in bounds]))
            starts += space_offsets[:-window]
            ends += space_offsets[window:]
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, hashes)))
        yield (
            batch.drop_columns("words")
            .take(row_indices)
            .append_column("hash", pa.array(np.concatenate(hashes)))
            .append_column("start", pa.array(np.array(starts, np.int32)))
            .append_column("end", pa.array(np.array(ends, np.int32) + 1))
        )


def _locate_duplicate_spans(
    phrases: DataFrame, stretches: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return ``(key, start, end)`` word spans for each phrase match after its first document.

    Each shard is salted according to its size: phrases by ``part`` and segments by ``lane``. Both
    sides are replicated so that every ``(part, lane)`` combination is matched.
    """
    total_bytes = F.sum(F.length("words"))
    (phrase_bytes,) = phrases.agg(total_bytes).first()
    shard = pmod(xxhash64("anchor"), lit((phrase_bytes or 0) // shard_bytes + 1))
    phrases, stretches = (df.withColumn("shard", shard) for df in (phrases, stretches))
    part_counts = phrases.groupBy("shard").agg(
        ceil(total_bytes / (2 * shard_bytes)).alias("parts")
    )
    lane_bytes = _STREAM_FACTOR * shard_bytes
    lane_counts = stretches.groupBy("shard").agg(
        ceil(total_bytes / lane_bytes).alias("lanes")
    )
    salt_counts = materialize(part_counts.join(lane_counts, "shard"), "shards")
    salt_counts = broadcast_if_small(salt_counts, salt_counts.count())

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), F.col(count_col) - 1))

    salted_phrases = phrases.join(salt_counts, "shard").select(
        *("shard", "owner", "words"),
        pmod(xxhash64("words"), "parts").alias("part"),
        explode_salts("lanes").alias("lane"),
    )
    salted_segments = stretches.join(salt_counts, "shard").select(
        *("shard", "key", "start", "words"),
        explode_salts("parts").alias("part"),
        pmod(xxhash64("key", "start"), "lanes").alias("lane"),
    )
    group_keys = ("shard", "part", "lane")
    key_type = stretches.schema["key"].dataType.simpleString()
    return (
        salted_phrases.groupBy(*group_keys)
        .cogroup(salted_segments.groupBy(*group_keys))
        .applyInArrow(_run_automaton, f"key {key_type}, start long, end long")
    )


def _run_automaton(phrases: pa.Table, stretches: pa.Table) -> pa.Table:
    # Latin-1 decodes each byte to one character, which is enough for exact byte matching.
    automaton = ahocorasick.Automaton()
    for words, first_doc_id in zip(
        phrases["words"].to_pylist(), phrases["owner"].to_pylist()
    ):
        automaton.add_word(
            words.decode("latin-1"), (first_doc_id, words.count(b" ") - 1)
        )
    automaton.make_automaton()
    keys = stretches["key"].combine_chunks()
    columns = keys.field("doc_id"), stretches["start"], stretches["words"]
    matches = []
    if len(automaton):
        for row_index, (doc_id, start, words) in enumerate(
            zip(*(col.to_pylist() for col in columns))
        ):
            for end_index, (first_doc_id, length) in automaton.iter(
                words.decode("latin-1")
            ):
                if first_doc_id < doc_id:
                    end = start + words.count(b" ", 0, end_index)
                    matches.append((row_index, end - length, end))
    row_indices, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table({"key": keys.take(row_indices), "start": starts, "end": ends})


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_spans, iter_utf8_bytes(texts), spans.to_pylist()),
        _DEDUP_RESULT_TYPE,
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, int, int, list[tuple]]:
    if not spans:
        return text, len(text.split()), 0, []
    words = _WORD_AND_SPACE.findall(text)
    removed_mask = np.zeros(len(words), bool)
    for start, end in spans:
        removed_mask[start:end] = True
    bounds = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False)).tolist()
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    deduped_text = leading_whitespace + b"".join(
        compress(words, (~removed_mask).tolist())
    )
    return (
        deduped_text,
        len(words),
        int(removed_mask.sum()),
        list(zip(bounds[::2], bounds[1::2])),
    )
