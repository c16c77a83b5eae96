"""Distributed connected components using star contraction."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from barlake.operators.relational import broadcast_if_small
from barlake.sources.scratch import materialize_with_metrics


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place so ``roots`` maps each node to the smallest one in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def connected_components(edges: DataFrame, batch_edges: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another by a ``(node, peer)`` edge.

    Each component is identified by one of its nodes. Every iteration ranks the nodes by a newly
    salted hash, contracts each batch of about ``batch_edges`` edges into stars centred on their
    minimum-rank nodes, and merges each node into its minimum-rank centre. This shrinks any graph,
    even a long path, by at least a constant factor, and repeats until no edges remain. Edges are
    partitioned by both endpoints, so high-degree nodes do not cause skew. Each iteration is
    materialized to truncate the lineage.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges, merges = _simplify_edges(edges), []
    for salt in count():
        stars, row_count = _materialize_and_count(
            _contract_to_stars(edges, salt, batch_edges), "stars"
        )
        if not row_count:
            break
        # Use fewer partitions as the graph shrinks, since full batches contract the most.
        num_partitions = max(math.ceil(row_count / batch_edges), parallelism)
        centre = F.min(struct("peer_rank", "peer"))["peer"].alias("component")
        merges.append(
            _materialize_and_count(
                stars.groupBy("node").agg(centre).coalesce(num_partitions), "merges"
            )
        )
        lookup = broadcast_if_small(*merges[-1])
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(stars, "node", lookup), "peer", lookup)
        ).coalesce(num_partitions)
    labels, row_count = (
        merges.pop() if merges else (stars.withColumnRenamed("peer", "component"), 0)
    )
    for merge_df, merge_count in reversed(merges):
        labels = _relabel_nodes(
            merge_df, "component", broadcast_if_small(labels, row_count)
        )
        row_count = merge_count
    return labels.select("node", "component")


def _materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(
        df, label, rows_written=F.count("*")
    )
    return materialized_df, metrics["rows_written"]


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = greatest("node", "peer").alias("node"), least("node", "peer").alias(
        "peer"
    )
    return edges.filter(col("node") != col("peer")).select(*endpoints).distinct()


def _contract_to_stars(edges: DataFrame, salt: int, batch_edges: int) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(salt))
        for endpoint in ("node", "peer")
    }
    ranked_df = edges.withColumns(ranks)
    contract = partial(_contract_batches, batch_edges=batch_edges)
    return ranked_df.mapInArrow(
        contract, ranked_df.drop("node_rank").schema.toNullable()
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], batch_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_edges:
            yield _contract(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pc.dictionary_encode(
        pa.concat_arrays([*edges["node"].chunks, *edges["peer"].chunks])
    )
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["node_rank"], edges["peer_rank"]])
    rank_order = np.argsort(ranks)
    roots = np.arange(len(ranks))
    union_components(roots, *np.split(np.argsort(rank_order)[endpoints.indices], 2))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {
            "node": nodes,
            "peer": nodes.take(roots),
            "peer_rank": ranks[rank_order][roots],
        }
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    lookup = labels.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    joined_df = df.join(lookup, column, "left")
    return joined_df.withColumn(column, coalesce("_renamed", column)).drop("_renamed")
