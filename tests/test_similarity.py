"""Test tiled and hash-based similarity search against brute force on the full matrix."""

import weakref
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from barlake.operators.graph import connected_components
from barlake.similarity.correlation import (
    find_correlated_peers,
    find_correlation_clusters,
)
from barlake.similarity.factors import compute_principal_component
from barlake.similarity.twins import find_near_duplicate_listings
from barlake.similarity.vectors import Panel, _compare_stored_tiles, compare_within
from tests.builders import make_df, make_returns_df
from tests.support import rows, settings


@pytest.fixture(scope="module")
def matrix():
    """Build a day-by-ticker returns matrix with near-duplicate groups, gaps and degenerate series."""
    rng = np.random.default_rng(0)
    market_returns = rng.normal(0, 0.005, (150, 1))
    group_returns = (market_returns + rng.normal(0, 0.01, (150, 30))).repeat(4, axis=1)
    noisy_returns = group_returns + rng.normal(0, 0.003, group_returns.shape)
    returns = (
        pd.DataFrame(noisy_returns)
        .add_prefix("T")
        .mask(rng.random(noisy_returns.shape) < 0.01)
    )
    days = np.arange(150)
    return returns.assign(
        SAME=returns["T0"],
        SAME_AGAIN=returns["T0"],
        FLAT=0.0,
        EARLY=returns["T4"].where(days < 70),
        LATE=returns["T4"].where(days >= 70),
        SHORT=returns["T8"].where(days < 59),
        STEADY_AT_FIRST=returns["T8"].where(days >= 70, 0.1),
        NEARLY_STEADY=0.1 + returns["T12"] * 1e-4,
    )


def reference_correlations(matrix):
    def correlation(left, right):
        return (
            np.corrcoef(left, right)[0, 1] if np.ptp(left) and np.ptp(right) else np.nan
        )

    pairs = matrix.corr(correlation, min_periods=60).stack()
    return {
        (ticker, peer): value
        for (ticker, peer), value in pairs.items()
        if ticker != peer
    }


def test_peers_from_many_tiles_match_brute_force(spark, matrix):
    correlations = reference_correlations(matrix)
    expected = {}
    for ticker in matrix:
        ticker_pairs = [pair for pair in correlations if pair[0] == ticker]
        top_pairs = sorted(
            ticker_pairs, key=lambda pair: (-round(correlations[pair], 9), pair)
        )[:5]
        expected.update({pair: correlations[pair] for pair in top_pairs})
    actual = rows(
        find_correlated_peers(make_returns_df(spark, matrix), block_returns=3_000)
    )
    assert {
        (ticker, peer): value for ticker, peer, _, value in actual
    } == pytest.approx(expected, abs=1e-9)
    assert all(
        days == len(matrix[[left, right]].dropna()) for left, right, days, _ in actual
    )


def test_clusters_are_transitive_across_tiles(spark):
    shocks = np.random.default_rng(0).normal(0, 0.003, (2_000, 50))
    chain = pd.DataFrame(
        {f"C{n:02d}": shocks[:, n : n + 7].sum(axis=1) for n in range(40)}
    )
    assert chain["C00"].corr(chain["C02"]) < 0.8
    tickers = make_df(spark, "ticker string", zip([*chain, "LONER", "NO RETURNS"]))
    returns = make_returns_df(
        spark, chain.drop(columns="C10").assign(LONER=shocks[:, -1])
    )
    assert rows(find_correlation_clusters(returns, tickers, block_returns=20_000)) == [
        *((f"C{n:02d}", "C00", 10) for n in range(10)),
        ("C10", "C10", 1),
        *((f"C{n:02d}", "C11", 29) for n in range(11, 40)),
        ("LONER", "LONER", 1),
        ("NO RETURNS", "NO RETURNS", 1),
    ]


@pytest.mark.parametrize("partner, pair_count", [(0, 30 * 31 // 2), (1, 30 * 30)])
def test_tile_comparison_limits_panels_in_memory(
    tmp_path, monkeypatch, partner, pair_count
):
    for block in range(2):
        tickers = [f"T{index}-{block}" for index in range(60)]
        vectors = pa.table(
            {"ticker": tickers, "days": [[1, 2]] * 60, "returns": [[0.1, 0.2]] * 60}
        )
        pq.write_to_dataset(vectors, tmp_path / f"block={block}")
    matrix_refs = []
    live_counts = []
    make_panel = Panel.of

    def panel_spy(vectors, selection):
        panel = make_panel(vectors, selection)
        matrix_refs.append(weakref.ref(panel.values))
        return panel

    def compare(tile, pairs):
        for left, right in pairs:
            live_counts.append(sum(ref() is not None for ref in matrix_refs))
            seen_pairs.add(frozenset([*left.rows, *right.rows]))
        return tile

    monkeypatch.setattr("barlake.similarity.vectors._PANEL_TICKERS", 2)
    monkeypatch.setattr(Panel, "of", panel_spy)
    tiles = [pa.record_batch({"block": [0], "partner": [partner]})]
    seen_pairs = set()
    list(_compare_stored_tiles(tiles, str(tmp_path), compare))
    assert len(seen_pairs) == len(live_counts) == pair_count and max(live_counts) <= 10


@pytest.mark.parametrize("batch_edges", [1, 30])
def test_connected_components_span_multiple_batches(spark, batch_edges):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(100)]
    star = [(f"star {n}", "star 0") for n in range(1, 50)]
    edges = make_df(
        spark, "node string, peer string", [*chain, *star, ("pair 0", "pair 1")]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges}):
        actual = rows(connected_components(edges, batch_edges))
    components = pd.DataFrame(actual, columns=["ticker", "component"])
    labels = components["ticker"].str.split().str[0]
    assert sorted(labels.groupby(components["component"]).agg(list)) == [
        ["chain"] * 101,
        ["pair"] * 2,
        ["star"] * 50,
    ]


@pytest.mark.parametrize("sizes", [{}, {"bucket_tickers": 8, "block_returns": 1_000}])
def test_near_duplicate_search_has_high_recall_and_no_false_positives(
    spark, matrix, sizes
):
    vectors = matrix.loc[:, (matrix.count() >= 60) & matrix.any()].fillna(0)
    normalized = vectors / np.linalg.norm(vectors, axis=0)
    cosines = normalized.T @ normalized
    true_pairs = {
        pair: cosines.at[pair]
        for pair in combinations(sorted(normalized), 2)
        if cosines.at[pair] >= 0.9
    }
    near_duplicates = find_near_duplicate_listings(
        make_returns_df(spark, matrix), **sizes
    )
    *columns, partition_ids = zip(
        *near_duplicates.select("*", spark_partition_id()).collect()
    )
    actual = list(zip(*columns))
    assert len(true_pairs) > 100 and len(set(partition_ids)) > 1
    assert all(
        value == pytest.approx(true_pairs[left, right]) for left, right, value in actual
    )
    assert len({pair[:2] for pair in actual}) == len(actual) >= 0.97 * len(true_pairs)


def test_only_near_duplicate_candidates_are_shuffled_at_full_precision(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    basis = pd.DataFrame(np.linalg.qr(rng.normal(size=(80, 40)))[0]).add_prefix("T")

    def make_vector(cosine, reference, orthogonal):
        return cosine * basis[reference] + np.sqrt(1 - cosine**2) * basis[orthogonal]

    def compare_spy(members, *args):
        if dict(members.dtypes)["returns"] == "array<double>":
            full_precision_tickers.update(
                ticker for (ticker,) in rows(members, "ticker")
            )
        return compare_within(members, *args)

    full_precision_tickers = set()
    monkeypatch.setattr("barlake.similarity.twins.compare_within", compare_spy)
    returns = basis.assign(
        IN=make_vector(0.900001, "T0", "T1"), OUT=make_vector(0.899999, "T2", "T3")
    )
    assert rows(find_near_duplicate_listings(make_returns_df(spark, returns))) == [
        ("IN", "T0", pytest.approx(0.900001, abs=1e-12))
    ]
    assert full_precision_tickers == {"IN", "OUT", "T0", "T2"}


@pytest.mark.parametrize(
    "basis_entries", [1_000_000, 1_500], ids=["one pass", "iterated"]
)
def test_principal_component_matches_a_dense_decomposition(
    spark, matrix, basis_entries
):
    valid_returns = matrix.loc[
        :, (matrix.count() >= 60) & (matrix.min() < matrix.max())
    ].sort_index(axis=1)
    z_scores = (
        ((valid_returns - valid_returns.mean()) / valid_returns.std())
        .fillna(0)
        .to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    actual = compute_principal_component(
        make_returns_df(spark, matrix), basis_entries=basis_entries
    )
    tickers, loadings, variance_ratios = zip(*rows(actual))
    assert list(tickers) == list(valid_returns)
    np.testing.assert_allclose(
        loadings, eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), atol=1e-8
    )
    np.testing.assert_allclose(variance_ratios, eigenvalues[-1] / (z_scores**2).sum())
