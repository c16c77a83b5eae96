"""Detect near-duplicate documents using SimHash fingerprints and bit-sliced comparison."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
)

from barlake.llm.bit_slices import unpack_bits, find_hamming_pairs, pack_bits
from barlake.llm.documents import (
    document_key,
    repeat_documents,
    iter_utf8_bytes,
    sanitized_text,
)
from barlake.llm.tiles import crowded_buckets, assign_tiles, rebatch_by_tile
from barlake.operators.graph import connected_components, union_components
from barlake.operators.relational import join_lookup
from barlake.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_BUCKET_KEY = ["bits", "table"]


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component. See ``fingerprint`` for how
    fingerprints are computed.

    Null and empty texts have fingerprint 0 and are clustered normally. Long texts are not
    truncated. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Empty input produces an empty result. Other columns are ignored.
    """
    fingerprints, canonical_docs = _select_canonical_documents(
        docs, shingle_words, radius
    )
    return join_lookup(fingerprints, canonical_docs, ["node"]).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster, with all columns.

    Ties on id are broken by text hash. Exact duplicate rows are reduced to one.
    """
    _, canonical_docs = _select_canonical_documents(docs, shingle_words, radius)
    copy_counts = canonical_docs.select(
        col("keeper").alias("key"), lit(1).alias("copies")
    ).distinct()
    return repeat_documents(docs, document_key(), copy_counts)


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the text as a signed integer.

    Text is split on ASCII whitespace, and A-Z are lowercased. Each shingle of ``shingle_words``
    words (or all words, if fewer) is joined with spaces and hashed with XXH64, seed 42. A bit is
    set if it is set in more than half of the hashes, counting duplicates, so a tie gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in iter_utf8_bytes(texts)
        ]
        return pa.array(pack_bits(np.reshape(bits, (-1, 64))).ravel().view(np.int64))

    return arrow_udf(compute_fingerprints, "long")(sanitized_text())


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, key_blocks: int = 2, tile_rows: int = 32_768
) -> DataFrame:
    """Build ``(node, peer)`` edges between the distinct fingerprints in ``node``.

    The edges give the same connected components as linking every pair within ``radius``.

    The bits are split into ``radius + key_blocks`` blocks, so matching fingerprints share at least
    ``key_blocks`` of them. Each combination of that many blocks keys one hash table, so every
    matching pair shares a bucket. Each tile of a bucket uses bit-sliced comparison and emits a
    spanning forest, so a dense cluster costs one edge per member per tile rather than one per pair.
    """
    if not 0 <= radius <= 64 - key_blocks:
        raise ValueError(f"The radius must lie between 0 and {64 - key_blocks}.")
    blocks = np.array_split(np.int64(1) << np.arange(64), radius + key_blocks)
    masks = [
        int(np.bitwise_or.reduce(np.concatenate(selected_blocks)))
        for selected_blocks in combinations(blocks, key_blocks)
    ]
    keys = array(*(col("node").bitwiseAND(mask) for mask in masks))
    null_clique = lit(None).cast("int").alias("clique")
    members = fingerprints.select(
        "node", posexplode(keys).alias("table", "bits"), null_clique
    )
    tiles = assign_tiles(
        members, _BUCKET_KEY, crowded_buckets(members, _BUCKET_KEY, tile_rows)
    )
    return tiles.mapInArrow(
        partial(_spanning_edges, radius=radius), "node long, peer long"
    )


def _select_canonical_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Map documents to fingerprints (``node``) and those to canonical documents (``keeper``)."""
    fingerprints = docs.select(document_key(), fingerprint(shingle_words).alias("node"))
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("best")), "distinct"
    )
    components = connected_components(build_fingerprint_edges(nodes, radius))
    clustered = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    canonical_docs = clustered.groupBy("component").agg(
        F.min("best")["key"].alias("keeper")
    )
    return fingerprints, join_lookup(clustered, canonical_docs, ["component"]).select(
        "node", "keeper"
    )


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[offset : offset + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for rows, tiles in rebatch_by_tile(batches, _BUCKET_KEY):
        nodes = rows["node"].to_numpy()
        row_indices = np.arange(len(rows))
        _, split_points, stops = np.repeat(tiles, tiles[:, 2] - tiles[:, 0], axis=0).T
        starts = np.choose(
            rows["side"].to_numpy() + 1, [split_points, row_indices + 1, stops]
        )
        roots = row_indices.copy()
        for left, right in find_hamming_pairs(
            nodes.view(np.uint64), starts, stops, radius
        ):
            union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != row_indices)
        yield pa.record_batch(
            {"node": nodes[non_roots], "peer": nodes[roots[non_roots]]}
        )
