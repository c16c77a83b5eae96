"""Test LSH and tiled embedding deduplication against brute-force cosine similarity."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from barlake.llm import queries
from barlake.llm.corpus import read_table
from barlake.llm.definitions import EMBEDDING_NEAR_DEDUP_SQL
from barlake.llm.embedding_dedup import cluster_embeddings
from barlake.llm.tiles import crowded_buckets, assign_tiles
from barlake.sources.scratch import scratch_path
from tests.llm.corpora import count_row_occurrences, documents, run_corpus_sql
from tests.support import assert_same_rows, get_sample_data_dir

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_dense_clusters_and_chains_match_brute_force_with_tiled_buckets(spark):
    rng = np.random.default_rng(0)
    noise_scale = np.repeat([0.02, 0.15, 0.3], [50, 30, 20])[:, None]
    cluster = rng.normal(size=16) + noise_scale * rng.normal(size=(100, 16))
    near_threshold = rng.normal(size=(10, 16)).repeat(6, axis=0) + rng.normal(
        0, 0.25, (60, 16)
    )
    angles = np.arange(12) * 0.3
    chain = np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, 14)])
    matrix = np.vstack(
        [cluster, cluster[:5], near_threshold, chain, rng.normal(size=(40, 16))]
    )
    ids = rng.permutation(len(matrix)).tolist()
    records = [
        (vec_id, row.tolist(), int(vec_id % 11 == 0))
        for vec_id, row in zip(ids, matrix)
    ]
    embeddings_df = documents(spark, records, SCHEMA)
    expected = run_corpus_sql(EMBEDDING_NEAR_DEDUP_SQL, embeddings=embeddings_df)
    assert max(expected["n_links"].to_pylist()) > 50
    clusters_df = cluster_embeddings(
        embeddings_df, recall=1 - 1e-6, tile_rows=16, tables_per_pass=16
    )
    assert_same_rows(clusters_df, expected)


def test_scratch_directory_retains_one_copy_of_embeddings(spark):
    cluster = 1 + np.random.default_rng(0).normal(0, 0.01, (40, 8))
    embeddings_df = documents(
        spark, [(n, row.tolist(), 0) for n, row in enumerate(cluster)], SCHEMA
    )
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    clusters_df = cluster_embeddings(embeddings_df, recall=0.9, tile_rows=16)
    assert count_row_occurrences(clusters_df, "n_links", "component_id") == {
        (39, 0): 40
    }
    schemas = [
        pq.ParquetDataset(path).schema.names
        for path in set(scratch_dir.glob("*")) - existing_paths
    ]
    assert sum("embedding" in columns for columns in schemas) == 1


def test_clique_in_skewed_bucket_is_compared_only_with_non_members(spark):
    node_id = col("id")
    members_df = spark.range(2_000).select(
        node_id.alias("node"),
        (node_id % 2).alias("code"),
        when(node_id > 0, 7).alias("clique"),
    )
    tiles_df = assign_tiles(
        members_df, ["code"], crowded_buckets(members_df, ["code"], tile_rows=10)
    )
    # The 999 clique members each pair with node 0 once, across 100 tiles. Node 0 also gets its own tile.
    assert count_row_occurrences(tiles_df, "code", "side") == {
        (0, 1): 999,
        (0, -1): 100,
        (0, 0): 1,
    }


def test_clusters_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    near_duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e300, 1e299], 1),
    ]
    near_duplicates += [(None, [1e-300, 0.0], 1)]
    assert count_row_occurrences(
        cluster_embeddings(documents(spark, singletons + near_duplicates, SCHEMA))
    ) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id, *_ in singletons},
        (30, 3, 30, True): 1,
        (31, 3, 30, False): 2,
        (None, 3, 30, False): 1,
    }


def test_empty_table_and_invalid_threshold(spark):
    assert cluster_embeddings(
        documents(spark, [], SCHEMA), tables_per_pass=99
    ).isEmpty()
    with pytest.raises(ValueError, match="strictly between"):
        cluster_embeddings(documents(spark, [], SCHEMA), threshold=1)


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    embeddings_df = read_table(spark, data_dir, "embeddings")
    expected = run_corpus_sql(EMBEDDING_NEAR_DEDUP_SQL, embeddings=embeddings_df)
    assert_same_rows(queries.embedding_near_dedup(spark, data_dir), expected)
