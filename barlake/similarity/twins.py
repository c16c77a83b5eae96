"""Near-duplicate detection, using locality-sensitive hashing (LSH) to avoid comparing all pairs."""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, exists, posexplode, size

from barlake.operators.relational import join_lookup, broadcast_if_small
from barlake.similarity.vectors import (
    RETURNS_PER_BLOCK,
    TileComparator,
    Panel,
    compare_within,
    split_into_panels,
    return_vectors,
)
from barlake.sources.scratch import materialize, materialize_with_metrics

_BUCKET_KEY = ["band", "code"]
_MIN_PLANES = 4

# Sketches quantize each return to int8; their error bound also covers floating-point summation.
_MAX_QUANTIZATION_LEVEL = 127
_SUM_TOLERANCE = 1e-9


def find_near_duplicate_listings(
    returns: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.998,
    min_returns: int = 60,
    bucket_tickers: int = 1_000,
    block_returns: int = RETURNS_PER_BLOCK,
) -> DataFrame:
    """Find ticker pairs whose returns have a cosine ``similarity`` of at least ``threshold``.

    Missing returns are treated as 0. Tickers are bucketed by random hyperplane LSH (Charikar,
    2002). Each band has at least four planes, and enough for about ``bucket_tickers`` tickers per
    bucket. There are enough bands for a pair at the threshold to collide in at least one with
    probability ``recall``.

    Only quantized sketches (one byte per return) are shuffled to every band. Their error is
    bounded, so they prune only tickers that cannot have a match in a bucket. The remaining
    candidates are compared exactly, with large buckets split into tiles, so there are no false
    positives.
    """
    has_nonzero_return = exists("returns", lambda value: value != 0)
    vectors = materialize(
        return_vectors(returns, min_returns).filter(has_nonzero_return),
        "return-vectors",
    )
    num_planes = max((vectors.count() // bucket_tickers).bit_length(), _MIN_PLANES)
    band_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** num_planes
    num_bands = math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1

    hashed = materialize(
        _normalise_and_hash(vectors, num_planes, num_bands), "hashed-vectors"
    )
    num_tasks = max(
        num_bands * 2**num_planes // 4,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )

    def compare_buckets(
        members: DataFrame, comparator: TileComparator, schema: str
    ) -> DataFrame:
        num_blocks = ceil(F.sum("length") / block_returns).alias("blocks")
        bucket_sizes, metrics = materialize_with_metrics(
            members.groupBy(_BUCKET_KEY).agg(num_blocks), "buckets", buckets=count("*")
        )
        with_sizes = members.join(
            broadcast_if_small(bucket_sizes, metrics["buckets"]), _BUCKET_KEY
        )
        return compare_within(with_sizes, _BUCKET_KEY, comparator, schema, num_tasks)

    hashed = hashed.withColumn("length", size("days"))
    sketches = hashed.drop("returns").withColumnRenamed("levels", "returns")
    candidates = compare_buckets(
        sketches.select("*", posexplode("codes").alias(*_BUCKET_KEY)),
        partial(_find_candidates_in_tile, threshold=threshold),
        "ticker string, band int, code bigint",
    )
    exact_vectors = hashed.drop("levels", "scale", "error")
    return compare_buckets(
        join_lookup(
            materialize(candidates.distinct(), "suspects"), exact_vectors, ["ticker"]
        ),
        partial(_find_near_duplicates_in_tile, threshold=threshold),
        "ticker_a string, ticker_b string, similarity double",
    )


def _normalise_and_hash(
    vectors: DataFrame, num_planes: int, num_bands: int
) -> DataFrame:
    """Normalise vectors to unit length and add ``codes``, their LSH bucket in each band.

    The sketch ``levels * scale`` is also a unit vector, less than ``error`` from the exact one.
    """

    def generate_plane_coordinates(day: int) -> np.ndarray:
        # Seed by day so every task generates the same hyperplanes without a broadcast.
        return np.random.default_rng(int(day) % 2**32).standard_normal(
            num_bands * num_planes
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_coordinates = cache(generate_plane_coordinates)
        for batch in batches:
            for panel in split_into_panels(pa.table(batch)):
                unit_vectors = panel.values / np.linalg.norm(
                    panel.values, axis=1, keepdims=True
                )
                hash_bits = (
                    unit_vectors
                    @ np.array([get_coordinates(day) for day in panel.days])
                    > 0
                )
                codes = hash_bits.reshape(
                    len(unit_vectors), num_bands, num_planes
                ) @ 2 ** np.arange(num_planes)
                quantized = np.rint(
                    unit_vectors
                    / abs(unit_vectors).max(axis=1, keepdims=True)
                    * _MAX_QUANTIZATION_LEVEL
                )
                scale = 1 / np.linalg.norm(quantized, axis=1)
                error = (
                    np.linalg.norm(unit_vectors - quantized * scale[:, None], axis=1)
                    + _SUM_TOLERANCE
                )
                sketches = zip(quantized.astype(np.int8), panel.present)
                yield pa.record_batch(
                    {
                        "ticker": batch["ticker"].take(panel.rows),
                        "days": batch["days"].take(panel.rows),
                        "returns": [
                            row[mask] for row, mask in zip(unit_vectors, panel.present)
                        ],
                        "codes": list(codes),
                        "levels": [row[mask] for row, mask in sketches],
                        "scale": scale,
                        "error": error,
                    }
                )

    schema = (
        "ticker string, days array<int>, returns array<double>, codes array<bigint>, "
        "levels array<tinyint>, scale double, error double"
    )
    return vectors.mapInArrow(hash_batches, schema)


def _find_candidates_in_tile(
    tile: pa.Table, pairs: Iterator[tuple[Panel, Panel]], threshold: float
) -> pa.Table:
    """Find candidate tickers in a tile of sketches, skipping pairs that collided in earlier bands.

    The cosine similarity of two sketches is within the sum of their errors of the exact value.
    """
    earlier_codes = np.stack(tile["codes"].to_numpy())[:, : tile["band"][0].as_py()]
    scale = tile["scale"].to_numpy()
    error = tile["error"].to_numpy()
    is_candidate = np.zeros(tile.num_rows, bool)
    for left, right in pairs:
        cosine = (
            left.values @ right.values.T * np.outer(scale[left.rows], scale[right.rows])
        )
        error_bound = np.add.outer(error[left.rows], error[right.rows])
        left_idx, right_idx = np.nonzero(cosine + error_bound >= threshold)
        left_rows = left.rows[left_idx]
        right_rows = right.rows[right_idx]
        is_new = (left_rows != right_rows) & (
            earlier_codes[left_rows] != earlier_codes[right_rows]
        ).all(axis=1)
        is_candidate[left_rows[is_new]] = is_candidate[right_rows[is_new]] = True
    return tile.select(["ticker", *_BUCKET_KEY]).filter(is_candidate)


def _find_near_duplicates_in_tile(
    tile: pa.Table, pairs: Iterator[tuple[Panel, Panel]], threshold: float
) -> pa.Table:
    """Find a tile's matches by exact similarity, skipping pairs that collided in earlier bands."""
    earlier_codes = np.stack(tile["codes"].to_numpy())[:, : tile["band"][0].as_py()]
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for left, right in pairs:
        cosine = left.values @ right.values.T
        is_match = cosine >= threshold
        left_idx, right_idx = np.nonzero(
            np.triu(is_match, 1) if left.rows is right.rows else is_match
        )
        left_rows = left.rows[left_idx]
        right_rows = right.rows[right_idx]
        is_new = (earlier_codes[left_rows] != earlier_codes[right_rows]).all(axis=1)
        matches.append(
            (left_rows[is_new], right_rows[is_new], cosine[left_idx, right_idx][is_new])
        )
    left_rows, right_rows, similarity = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(np.minimum(left_rows, right_rows)),
            "ticker_b": tile["ticker"].take(np.maximum(left_rows, right_rows)),
            "similarity": similarity.clip(max=1),
        }
    )
