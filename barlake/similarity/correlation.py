"""Exact Pearson correlations between tickers, over the dates on which both have a return."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint

from barlake.operators.graph import connected_components, union_components
from barlake.operators.relational import join_lookup, top_n_per_group
from barlake.similarity.vectors import (
    RETURNS_PER_BLOCK,
    Panel,
    compare_all_pairs,
    return_vectors,
    has_variance,
)
from barlake.sources.scratch import materialize

MIN_SHARED_DAYS = 60

# Round correlations to nine decimals when ranking peers, so that identical series tie.
_RANKING_SCALE = 1e9

# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def find_correlated_peers(
    returns: DataFrame,
    count: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_returns: int = RETURNS_PER_BLOCK,
) -> DataFrame:
    """Find each ticker's ``count`` most correlated peers, breaking ties by peer name.

    All pairs are compared. Each tile emits only its local top ``count`` per ticker, and the
    global top ``count`` is always among those candidates.
    """

    def find_top_peers_in_tile(
        tile: pa.Table, pairs: Iterator[tuple[Panel, Panel]]
    ) -> pa.Table:
        top_peers = _TopPeers(tile.num_rows, count)
        for left, right in pairs:
            shared_days, correlation = _correlate(left, right, min_days)
            top_peers.offer(left.rows, right.rows, shared_days, correlation)
            if left.rows is not right.rows:
                top_peers.offer(right.rows, left.rows, shared_days.T, correlation.T)
        return top_peers.as_table(tile["ticker"])

    schema = "ticker string, peer string, shared_days bigint, correlation double"
    vectors = _materialize_vectors(returns, min_days)
    candidates = compare_all_pairs(
        vectors, find_top_peers_in_tile, schema, min_days, block_returns
    )
    sort_order = [rint(col("correlation") * _RANKING_SCALE).desc(), "peer"]
    return top_n_per_group(candidates, ["ticker"], sort_order, count)


def find_correlation_clusters(
    returns: DataFrame,
    tickers: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_SHARED_DAYS,
    block_returns: int = RETURNS_PER_BLOCK,
) -> DataFrame:
    """Cluster ``tickers`` into connected components, with edges where correlation >= ``threshold``.

    Each cluster is labelled with its alphabetically first ticker. A tile emits only a spanning
    forest (at most one edge per ticker), which avoids a quadratic edge count for large clusters.
    """

    def find_edges_in_tile(
        tile: pa.Table, pairs: Iterator[tuple[Panel, Panel]]
    ) -> pa.Table:
        nodes = tile["ticker"]
        roots = np.arange(tile.num_rows)
        for left, right in pairs:
            left_idx, right_idx = np.nonzero(
                _correlate(left, right, min_days)[1] >= threshold
            )
            union_components(roots, left.rows[left_idx], right.rows[right_idx])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(non_roots), "peer": nodes.take(roots[non_roots])}
        )

    schema = "node string, peer string"
    edges = compare_all_pairs(
        _materialize_vectors(returns, min_days),
        find_edges_in_tile,
        schema,
        min_days,
        block_returns,
    )
    members = connected_components(edges).withColumnRenamed("node", "ticker")
    members = materialize(members, "components")
    clusters = members.groupBy("component").agg(
        F.min("ticker").alias("least"), F.count("*").alias("size")
    )
    return tickers.join(
        join_lookup(members, clusters, ["component"]), "ticker", "left"
    ).select(
        "ticker",
        coalesce("least", "ticker").alias("cluster_ticker"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _materialize_vectors(returns: DataFrame, min_days: int) -> DataFrame:
    return materialize(
        return_vectors(returns, min_days).filter(has_variance()), "return-vectors"
    )


def _correlate(
    left: Panel, right: Panel, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared-day counts and correlations (NaN if undefined) for aligned panels."""
    x, y = left.values, right.values
    has_x = left.present.astype(float)
    has_y = right.present.astype(float)
    shared_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y.T - sum_x * sum_y / shared_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_defined = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_defined &= left.rows[:, None] != right.rows
    correlation[~is_defined] = np.nan

    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    is_unstable &= is_defined
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        peer_mask = is_unstable[row]
        shared_mask = left.present[row] & right.present[peer_mask]
        correlation[row, peer_mask] = _centred_correlation(
            x[row], y[peer_mask], shared_mask
        )
    return shared_days, correlation


def _centred_correlation(
    x: np.ndarray, y: np.ndarray, shared_mask: np.ndarray
) -> np.ndarray:
    """Correlate low-variance returns with a slower, numerically stable formula; NaN if constant."""

    def demean(values: np.ndarray) -> np.ndarray:
        masked = np.where(shared_mask, values, np.nan)
        shifted = masked - np.nanmin(masked, axis=1, keepdims=True)
        return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))

    x, y = demean(x), demean(y)
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


class _TopPeers:
    """Running top-N peers for each ticker in a tile, as (score, peer, shared days, correlation)."""

    def __init__(self, tickers: int, count: int) -> None:
        self._best = np.full((4, tickers, count), -np.inf)

    def offer(
        self,
        rows: np.ndarray,
        peers: np.ndarray,
        shared_days: np.ndarray,
        correlation: np.ndarray,
    ) -> None:
        """Merge the candidate ``peers`` into the top N of each ticker in ``rows``."""
        _, num_tickers, count = self._best.shape
        score = np.fmax(
            np.rint(correlation * _RANKING_SCALE) * num_tickers - peers, -np.inf
        )
        needs_update = score.max(axis=1) > self._best[0, rows].min(axis=1)
        new_entries = [
            array[needs_update]
            for array in np.broadcast_arrays(score, peers, shared_days, correlation)
        ]
        candidates = np.concatenate(
            [self._best[:, rows[needs_update]], new_entries], axis=2
        )
        top_idx = np.argpartition(candidates[:1], -count, axis=2)[:, :, -count:]
        self._best[:, rows[needs_update]] = np.take_along_axis(
            candidates, top_idx, axis=2
        )

    def as_table(self, tickers: pa.ChunkedArray) -> pa.Table:
        """Return the top peers as an Arrow table, omitting empty slots."""
        is_filled = np.isfinite(self._best[0])
        _, peers, shared_days, correlation = self._best[:, is_filled]
        return pa.table(
            {
                "ticker": tickers.take(np.nonzero(is_filled)[0]),
                "peer": tickers.take(peers.astype(np.int64)),
                "shared_days": shared_days.astype(np.int64),
                "correlation": correlation.clip(-1, 1),
            }
        )
