"""Deduplicate embeddings with hyperplane LSH, exact cosine similarity and connected components."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    first,
    forall,
    lit,
    lpad,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
)

from barlake.llm.tiles import crowded_buckets, assign_tiles, rebatch_by_tile
from barlake.operators.graph import connected_components, union_components
from barlake.operators.relational import join_lookup, stack
from barlake.sources.scratch import (
    materialize,
    scratch_path,
    short_lived_intermediates,
    short_lived_shuffles,
    write_and_read,
)

_BUCKET_KEY = ["signature", "table", "label", "dimensions"]
_MIN_PLANES = 8

# Caps the clique centres serialized with each task. Other oversized buckets are compared in tiles.
_MAX_CLIQUES = 1_024
_ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    tile_rows: int = 512,
    tables_per_pass: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label are linked if their double-precision cosine similarity is at least
    ``threshold``. ``n_links`` counts the other rows linked directly, ``component_id`` is the lowest
    id in the connected component, and ``kept`` is true if that is the row's own id.

    Exact duplicates are collapsed first. The distinct vectors are bucketed by random-hyperplane
    LSH, with enough planes that a bucket of the largest label holds about ``tile_rows`` rows, and
    enough tables that a pair at the threshold collides with probability ``recall`` at any input
    size. All similarities within a bucket are computed in tiles, and a pair is counted only in the
    first table where it collides. During comparison, disk usage is one materialized copy of the
    vectors plus ``tables_per_pass`` shuffled copies, regardless of the number of tables.
    ``tables_per_pass`` does not affect the result.

    Oversized buckets mostly contain near-duplicates. Vectors within half the threshold angle of a
    given member are all linked to each other, so they are counted as a clique rather than pairwise.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Duplicate rows count as
    separate vectors. Rows with a null id are linked normally but never kept. Empty input produces
    an empty result, and extra columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1."
        )
    rows = vectors.select("vec_id", "label", "embedding", _node_id().alias("node"))
    valid_rows = rows.filter(col("node").isNotNull())
    labelled = vectors.filter(col("label").isNotNull())
    (max_label_count,) = labelled.groupBy("label").count().agg(F.max("count")).first()
    n_planes, n_tables = _choose_lsh_params(
        max_label_count or 1, tile_rows, threshold, recall
    )
    nodes = valid_rows.groupBy("node", "label").agg(
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    hashed = nodes.withColumn("signatures", _lsh_signatures(n_planes, n_tables, seed))
    spark = vectors.sparkSession
    with short_lived_intermediates(spark), short_lived_shuffles(spark):
        with_clique_ids = _with_cliques(
            materialize(hashed, "signatures"), threshold, tile_rows
        )
        nodes = write_and_read(with_clique_ids, scratch_path(spark, "vectors"))
    verified_links = _links(nodes, threshold, n_tables, tables_per_pass, tile_rows)
    links = stack(verified_links, _clique_links(nodes))

    components = (
        nodes.select("node", "copies", "least_id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    clustered_nodes = join_lookup(components, component_ids, ["component"])
    clustered_rows = join_lookup(
        valid_rows.select("vec_id", "node"), clustered_nodes, ["node"]
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    invalid_rows = rows.filter(col("node").isNull())
    return stack(
        clustered_rows.select("vec_id", n_links.alias("n_links"), "component_id"),
        invalid_rows.select(
            "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
        ),
    ).withColumn("kept", coalesce(col("vec_id") == col("component_id"), lit(False)))


def _node_id() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    hashes = (xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    return when(is_valid, unhex(concat(*(lpad(F.hex(h), 16, "0") for h in hashes))))


def _choose_lsh_params(
    n_rows: int, tile_rows: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the number of hyperplanes per hash table and the number of tables."""
    n_planes = max(_MIN_PLANES, math.ceil(math.log2(n_rows / tile_rows)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_planes
    return n_planes, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _lsh_signatures(n_planes: int, n_tables: int, seed: int) -> Column:
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        signatures = np.empty((len(dims), n_tables), np.int32)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            normals = np.random.default_rng([seed, dim]).normal(
                size=(dim, n_tables * n_planes)
            )
            values = embeddings.take(indices).flatten().to_numpy()
            bits = _l2_normalize_rows(values, len(indices)) @ normals > 0
            signatures[indices] = bits.reshape(-1, n_tables, n_planes) @ (
                1 << np.arange(n_planes)
            )
        return pa.FixedSizeListArray.from_arrays(signatures.ravel(), n_tables).cast(
            pa.list_(pa.int32())
        )

    return arrow_udf(compute_signatures, "array<int>")("embedding")


def _l2_normalize_rows(values: np.ndarray, n_rows: int) -> np.ndarray:
    matrix = values.reshape(n_rows, -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_cliques(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Add ``clique``, the index of the first centre within half the threshold angle, or null.

    One centre is taken from each of the largest buckets in the first hash table.
    """
    largest_buckets = (
        nodes.groupBy("label", size("embedding"), col("signatures")[0])
        .agg(count("*").alias("rows"), F.min("node").alias("node"))
        .filter(col("rows") > tile_rows / 2)
        .orderBy(desc("rows"), "node")
        .limit(_MAX_CLIQUES)
    )
    centre_nodes = nodes.join(broadcast(largest_buckets.select("node", "rows")), "node")
    centres = [
        vec
        for _, vec in sorted(centre_nodes.select(-col("rows"), "embedding").collect())
    ]
    if not centres:
        return nodes.withColumn("clique", lit(None).cast("int"))
    clique_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def assign_cliques(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        clique_ids = np.full(len(dims), -1, np.int32)
        for dim in set(map(len, centres)).intersection(dims.tolist()):
            indices = np.flatnonzero(dims == dim)
            centre_ids = np.flatnonzero([len(centre) == dim for centre in centres])
            unit_vectors = _l2_normalize_rows(
                embeddings.take(indices).flatten().to_numpy(), len(indices)
            )
            unit_centres = _l2_normalize_rows(
                np.array([centres[i] for i in centre_ids]), len(centre_ids)
            )
            is_member = unit_vectors @ unit_centres.T >= clique_threshold
            clique_ids[indices] = np.where(
                is_member.any(axis=1), centre_ids[is_member.argmax(axis=1)], -1
            )
        return pa.array(clique_ids, mask=clique_ids < 0)

    return nodes.withColumn("clique", arrow_udf(assign_cliques, "int")("embedding"))


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Return links between clique members that share a label, in the same schema as ``_links``."""
    members = nodes.filter(col("clique").isNotNull())
    totals = members.groupBy("label", "clique").agg(
        F.min("node").alias("peer"), F.sum("copies").alias("rows")
    )
    n_links = (col("rows") - col("copies")).alias("links")
    return join_lookup(members, totals, ["label", "clique"]).select(
        "node", "peer", n_links
    )


def _links(
    nodes: DataFrame,
    threshold: float,
    n_tables: int,
    tables_per_pass: int,
    tile_rows: int,
) -> DataFrame:
    """Return the linked row count (``links``) and a connected ``peer`` per vector and tile."""
    members = nodes.select(
        *("node", "label", "embedding", "copies", "signatures", "clique"),
        size("embedding").alias("dimensions"),
        posexplode("signatures").alias("table", "signature"),
    ).withColumn("signatures", F.slice("signatures", 1, col("table")))
    oversized_buckets = crowded_buckets(members, _BUCKET_KEY, tile_rows)
    verify = partial(_verify_tiles, threshold=threshold)
    pass_results = []
    with short_lived_shuffles(nodes.sparkSession):
        for start in range(0, n_tables, tables_per_pass):
            pass_members = members.filter(
                col("table").between(start, start + tables_per_pass - 1)
            )
            tiles = assign_tiles(pass_members, _BUCKET_KEY, oversized_buckets)
            links = tiles.mapInArrow(verify, "node binary, peer binary, links long")
            pass_results.append(materialize(links, "links"))
    return stack(*pass_results)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in rebatch_by_tile(batches, _BUCKET_KEY):
        copies = batch["copies"].to_numpy()
        peers = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, split, stop in tiles[tiles[:, 2] - tiles[:, 0] > 1].tolist():
            left, right = _find_new_pairs(batch[start:stop], split - start, threshold)
            np.add.at(
                link_counts,
                start + np.r_[left, right],
                copies[start + np.r_[right, left]],
            )
            roots = np.arange(stop - start)
            union_components(roots, left, right)
            peers[start:stop] = start + roots
        columns = {
            "node": batch["node"],
            "peer": batch["node"].take(peers),
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _find_new_pairs(
    tile: pa.RecordBatch, split: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's linked pairs that share neither a clique nor a bucket in an earlier table."""
    unit_vectors = _l2_normalize_rows(tile["embedding"].flatten().to_numpy(), len(tile))
    is_match = unit_vectors[: split or None] @ unit_vectors[split:].T >= threshold
    if tile["clique"].null_count < len(tile):
        # Null clique ids become NaN, which never compares equal, so those pairs are retained.
        clique_ids = tile["clique"].to_numpy(zero_copy_only=False)
        is_match &= clique_ids[: split or None, None] != clique_ids[split:]
    left, right = np.nonzero(is_match if split else np.triu(is_match, 1))
    right = right + split
    if len(left):
        for signature in (
            tile["signatures"].flatten().to_numpy().reshape(len(tile), -1).T
        ):
            different_bucket = signature[left] != signature[right]
            left = left[different_bucket]
            right = right[different_bucket]
    return left, right
