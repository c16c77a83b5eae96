"""Detect exact and fuzzy benchmark contamination using n-gram seeds and local alignment."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    size,
    struct,
)

from barlake.llm.alignment import MATCH_SCORE, local_alignment
from barlake.llm.bloom import BloomFilter
from barlake.llm.documents import (
    document_key,
    tokenize_words,
    ngram_hash_multipliers,
    ngram_hashes,
    sanitized_text,
    exclude_documents,
    word_hashes,
)
from barlake.operators.relational import join_lookup, broadcast_if_small
from barlake.sources.scratch import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark item in a document.

    Seeds are the rarest ``seed_share`` of each item's n-grams of ``seed_words`` words. Alignment
    scores are normalized by the raw score of an exact match, with the item's length capped at
    ``enough_words``. A match needs a normalized score of at least ``min_score`` and a raw score
    equivalent to at least ``min_words`` exactly matched words, or the whole item if it is shorter.
    """

    seed_words: int = 3
    seed_share: float = 0.75
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the best match for each document and benchmark item.

    The output columns are ``(doc_id, item_id, score, start_word, end_word)``. ``benchmark`` must
    have ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters and digits.
    Word offsets are zero-based and ``end_word`` is exclusive.

    An n-gram is rare if few items share it and its words are infrequent across ``docs``. Rarity is
    ranked within each item, so even a heavily duplicated item keeps its seeds. All document n-grams
    are prefiltered with a Bloom filter and joined to the seeds. The passage around each hit is then
    aligned with the item using Smith-Waterman, allowing substitutions, insertions and deletions.

    Null or empty texts and items shorter than a seed never match. Null ids are preserved.
    Duplicate rows produce one result, and ties within a document go to the earliest match.
    Empty input produces an empty result, and extra columns are ignored.
    """
    matches = _find_best_matches(docs, benchmark, rule)
    return matches.select("key.doc_id", "item_id", "score", "start_word", "end_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item count and best match for each row of ``docs``.

    The best match uses the columns of ``find_contamination``, with ties going to the lowest item
    id. Clean documents have a score of 0 and nulls in the other match columns.
    """
    ranked_match = struct(-col("score"), "item_id", "score", "start_word", "end_word")
    doc_matches = _find_best_matches(docs, benchmark, rule).groupBy("key")
    doc_matches = doc_matches.agg(
        count("*").alias("n_items"), F.min(ranked_match).alias("best")
    )
    return join_lookup(
        docs.select(document_key()), doc_matches, ["key"], "left"
    ).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.score", lit(0.0)).alias("score"),
        *("best.item_id", "best.start_word", "best.end_word"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    keys = materialize(
        _find_best_matches(docs, benchmark, rule).select("key").distinct(),
        "contaminated",
    )
    return exclude_documents(docs, broadcast_if_small(keys, keys.count()))


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts = docs.select(document_key(), sanitized_text())
    factors = ngram_hash_multipliers(rule.seed_words)
    items = materialize(_hash_benchmark_items(benchmark, factors), "items")
    seeds = materialize(_select_rare_seeds(items, texts, rule), "seeds")
    exact_points = MATCH_SCORE * least(size("words"), lit(rule.enough_words))
    points_floor = least(exact_points, lit(MATCH_SCORE * rule.min_words))
    min_points = greatest(rule.min_score * exact_points, points_floor)
    align_udf = arrow_udf(_align, "points long, start long, end long")
    # Materialize first: extracting and aligning in one stage would need two workers per task.
    passages = materialize(_find_candidate_passages(texts, seeds, factors), "passages")
    alignments = (
        join_lookup(passages, items.drop("grams"), ["item"])
        .withColumn("found", align_udf("words", "passage", min_points))
        .select(
            *("key", "item_id"),
            least(col("found.points") / exact_points, lit(1.0)).alias("score"),
            (col("start") + col("found.start")).alias("start_word"),
            (col("start") + col("found.end")).alias("end_word"),
        )
    )
    best_match = F.min(struct(-col("score"), "score", "start_word", "end_word")).alias(
        "best"
    )
    return (
        materialize(alignments, "alignments")
        .filter(col("start_word").isNotNull())
        .groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.score", "best.start_word", "best.end_word")
    )


def _hash_benchmark_items(benchmark: DataFrame, factors: np.ndarray) -> DataFrame:
    """Deduplicate the items, hash their words and n-grams, and assign each a surrogate key."""

    def hash_items(texts: pa.Array) -> pa.Array:
        words = [word_hashes(item) for item in tokenize_words(texts)]
        ngrams = [ngram_hashes(hashes, factors) for hashes in words]
        columns = [
            pa.array(hash_lists, pa.list_(pa.int64())) for hash_lists in (words, ngrams)
        ]
        return pa.StructArray.from_arrays(columns, ["words", "grams"])

    item_hashes = arrow_udf(hash_items, "words array<long>, grams array<long>")("text")
    return (
        benchmark.select("item_id", sanitized_text())
        .distinct()
        .select("item_id", item_hashes.alias("hashed"))
        .select("item_id", "hashed.*", monotonically_increasing_id().alias("item"))
    )


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``(gram, item, offset, length)`` for the rarest n-grams of each item."""
    words = items.select(
        "item",
        size("words").alias("length"),
        posexplode(arrays_zip("words", "grams")).alias("offset", "at"),
    ).selectExpr("item", "length", "offset", "at.words AS word", "at.grams AS gram")
    count_words = partial(_count_words, wanted=BloomFilter.of(words, "word"))
    word_counts = texts.select("text").mapInArrow(count_words, "word long, uses long")
    word_counts = word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    ngram_counts = words.groupBy("gram").agg(count("*").alias("sharers"))
    ngram_window = (
        Window.partitionBy("item").orderBy("offset").rowsBetween(0, rule.seed_words - 1)
    )
    ngrams = join_lookup(words, word_counts, ["word"], "left").withColumn(
        "commonness", F.sum(log1p(coalesce("uses", lit(0)))).over(ngram_window)
    )
    rarity_window = Window.partitionBy("item").orderBy(
        "sharers", "commonness", "offset"
    )
    return (
        join_lookup(ngrams, ngram_counts, ["gram"])
        .withColumn("share", percent_rank().over(rarity_window))
        .filter(col("share") <= rule.seed_share)
        .select("gram", "item", "offset", "length")
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_hashes = map(word_hashes, tokenize_words(batch["text"]))
        counts = pc.value_counts(
            np.concatenate([h[wanted.passing(h)] for h in doc_hashes])
        )
        yield pa.record_batch(counts.flatten(), names=["word", "uses"])


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, factors: np.ndarray
) -> DataFrame:
    """Return ``(key, item, start, passage)`` with the word hashes around each candidate match.

    Hits are grouped by the item's implied start offset into bands one item length wide. Each band
    yields one passage, padded by an item length on both sides to allow for insertions.
    """
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    find_hits = partial(
        _find_ngrams, wanted=BloomFilter.of(seeds, "gram"), factors=factors
    )
    hits = join_lookup(
        texts.mapInArrow(find_hits, f"{key_ddl}, position long, gram long"),
        seeds,
        ["gram"],
    )
    length = col("length")
    band = floor((col("position") - col("offset")) / length)
    span = struct(
        "item",
        greatest((band - 1) * length, lit(0)).alias("start"),
        ((band + 3) * length).alias("end"),
    )
    candidates = materialize(
        hits.groupBy("key").agg(collect_set(span).alias("passages")), "hits"
    )
    # Few documents have a hit. Broadcast their keys when possible to avoid shuffling other texts.
    hit_texts = texts.join(
        broadcast_if_small(candidates.select("key"), candidates.count()), "key"
    )
    return hit_texts.join(candidates, "key").mapInArrow(
        _extract_passages, f"{key_ddl}, item long, start long, passage array<long>"
    )


def _find_ngrams(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter, factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions, hits = [], []
        for words in tokenize_words(batch["text"]):
            ngrams = ngram_hashes(word_hashes(words), factors)
            positions.append(wanted.passing(ngrams))
            hits.append(ngrams[positions[-1]])
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, hits)))
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "position": np.concatenate(positions),
                "gram": np.concatenate(hits),
            }
        )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = []
        for words, spans in zip(
            tokenize_words(batch["text"]), batch["passages"].to_pylist()
        ):
            passages += [
                word_hashes(words[span["start"] : span["end"]]) for span in spans
            ]
        item, start, _ = batch["passages"].flatten().flatten()
        yield pa.record_batch(
            {
                "key": batch["key"].take(batch["passages"].value_parent_indices()),
                "item": item,
                "start": start,
                "passage": pa.array(passages, pa.list_(pa.int64())),
            }
        )


def _align(items: pa.Array, passages: pa.Array, needed: pa.Array) -> pa.Array:
    """Return the best alignment per item-passage pair, or null if it scores below ``needed``."""

    def align_pair(
        item: np.ndarray, passage: np.ndarray, min_points: float
    ) -> tuple[int, int, int] | None:
        passage_words = set(passage.tolist())
        if (
            MATCH_SCORE * sum(word in passage_words for word in item.tolist())
            < min_points
        ):
            return None
        alignment = local_alignment(item, passage)
        return alignment if alignment[0] >= min_points else None

    alignments = [
        align_pair(item.values.to_numpy(), passage.values.to_numpy(), min_points)
        for item, passage, min_points in zip(items, passages, needed.to_pylist())
    ]
    return pa.array(
        alignments, pa.struct(dict.fromkeys(("points", "start", "end"), pa.int64()))
    )
