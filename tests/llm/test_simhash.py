"""Test SimHash fingerprints against a reference implementation, and edges against brute force."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from barlake.llm import queries
from barlake.llm.bit_slices import find_hamming_pairs
from barlake.llm.corpus import read_table
from barlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    least,
    generate_words,
    reference_components,
    join_words,
)
from tests.support import rows, get_sample_data_dir, settings


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42)
        for n in shingle_starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    return reference_components(len(fingerprints), edges)


def reference_clusters(records):
    fingerprints = [reference_simhash(text) for _, text in records]
    for (doc_id, _), simhash, cluster in zip(
        records, fingerprints, group_by_hamming_distance(fingerprints, 4)
    ):
        yield doc_id, simhash, least(records[member][0] for member in cluster)


def generate_clustered_fingerprints(count, num_clusters):
    """Generate fingerprints by flipping up to five bits of random cluster centres."""
    rng = Random(count)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    bit_flips = (rng.sample(range(64), rng.randrange(6)) for _ in range(count))
    return [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 33])
def test_hamming_pairs_match_brute_force_within_ragged_ranges(radius):
    fingerprints = generate_clustered_fingerprints(300, 3)
    starts, stops = np.random.default_rng(0).integers(0, 301, (2, 300))
    batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), starts, stops, radius
    )
    assert [pair for left, right in batches for pair in zip(left, right)] == [
        (i, j)
        for i, j in product(range(300), repeat=2)
        if starts[i] <= j < stops[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_tiling_buckets_preserves_connected_components(spark):
    fingerprints = sorted(set(generate_clustered_fingerprints(400, 8)))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 300}):
        edges = build_fingerprint_edges(
            make_df(spark, "node long", zip(signed)), 4, tile_rows=5
        ).collect()
    index_pairs = [(signed.index(node), signed.index(peer)) for node, peer in edges]
    assert reference_components(
        len(fingerprints), index_pairs
    ) == group_by_hamming_distance(fingerprints, 4)


@pytest.fixture(scope="module")
def records():
    base = generate_words(1, 300)
    edited_docs = [
        (50 - n, join_words(base[: 7 * n], ["edit"] * n, base[7 * n :]))
        for n in range(30)
    ]
    short_docs = [
        (2, "Two  WORDS"),
        (3, "two\nwords"),
        (4, "a tie in five words"),
        (None, "two words"),
    ]
    return [*edited_docs, *short_docs, (1, f"{LONG_TEXT} more"), *EDGE_CASE_DOCUMENTS]


def test_clusters_match_reference_on_edge_case_rows(spark, records):
    actual = cluster_by_simhash(documents(spark, records)).collect()
    unsigned = (
        (doc_id, simhash % 2**64, cluster_id) for doc_id, simhash, cluster_id in actual
    )
    assert Counter(unsigned) == Counter(reference_clusters(records))


def test_keeps_one_row_per_cluster(spark, records):
    docs_df = documents(spark, records)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = {
        row
        for row, ref in zip(records, reference_clusters(records))
        if ref[0] == ref[2]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        representatives
    )


def test_empty_table(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.001")
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{simhash:016x}", cluster_id)
        for doc_id, simhash, cluster_id in reference_clusters(docs)
    ]
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in expected)
    assert rows(queries.simhash_near_dedup(spark, data_dir)) == expected
