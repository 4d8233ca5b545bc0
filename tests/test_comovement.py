"""Test correlated peers, groups and market factor loadings against full correlation matrices."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.building import collect_sorted_tuples
from tests.comparing import run_named_sql
from tidegauge.operators import neighbours
from tidegauge.operators.components import find_connected_components
from tidegauge.operators.neighbours import (
    find_exact_neighbours,
    find_approx_neighbours,
    replicate_to_shards,
)
from tidegauge.plans import comovement
from tidegauge.session import checkpoint

parametrize_datasets = pytest.mark.parametrize("folder", ["sample", "awkward"])


def compute_correlation_matrix(source):
    returns = run_named_sql("log_returns", source).to_pandas()
    days = pd.date_range("2025-06-19", "2025-09-16").date
    pivoted = returns.pivot(index="close_date", columns="series", values="r").reindex(
        days
    )
    pivoted = pivoted.loc[:, pivoted.count() >= 60].fillna(0)
    return pivoted.loc[:, pivoted.nunique() > 1].corr()


def compute_expected_peers(matrix, k, min_correlation=-1.0):
    """Return the top ``k`` peers by brute force, as ``{(series, rank, peer): correlation}``."""
    peers = {}
    for series in matrix:
        correlations = matrix[series].drop(series).sort_index()
        ranked = correlations.round(12).sort_values(ascending=False, kind="stable")
        for rank, peer in enumerate(
            ranked[ranked >= min_correlation].index[:k], start=1
        ):
            peers[series, rank, peer] = matrix[series][peer]
    return peers


def compute_expected_groups(names, edges):
    groups = {name: {name} for name in names}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        ((name, min(group), len(group)) for name, group in groups.items()), key=repr
    )


def collect_peers(df):
    return {
        (row.series, row.peer_rank, row.peer): row.correlation for row in df.collect()
    }


def generate_sector_vectors(spark, n_series, copies=0, pull=(0, 2.5)):
    """Generate unit vectors in twelve noisy clusters; the first ``copies`` are identical."""
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(12, 90))[rng.integers(12, size=n_series)]
    vectors = centroids * rng.uniform(*pull, (n_series, 1)) + rng.normal(
        size=(n_series, 90)
    )
    vectors[:copies] = vectors[0]
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    names = [f"coin-{i}" for i in rng.permutation(n_series)]
    vectors_df = spark.createDataFrame(
        pa.table({"series": names, "vector": vectors.tolist()})
    )
    return checkpoint(vectors_df), pd.DataFrame(vectors @ vectors.T, names, names)


@parametrize_datasets
def test_correlated_peers(spark, request, folder):
    source = request.getfixturevalue(folder)
    expected = compute_expected_peers(compute_correlation_matrix(source), 5)
    assert collect_peers(comovement.correlated_peers(spark, source)) == pytest.approx(
        expected, abs=1e-11
    )


@parametrize_datasets
def test_correlation_groups(spark, request, folder):
    source = request.getfixturevalue(folder)
    matrix = compute_correlation_matrix(source)
    edges = [
        (series, peer) for series, _, peer in compute_expected_peers(matrix, 3, 0.7)
    ]
    assert collect_sorted_tuples(
        comovement.correlation_groups(spark, source)
    ) == compute_expected_groups(matrix, edges)


@parametrize_datasets
def test_factor_loadings(spark, request, folder):
    source = request.getfixturevalue(folder)
    matrix = compute_correlation_matrix(source)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    loadings = (
        eigenvectors[:, -1]
        * np.sign(eigenvectors[:, -1].sum())
        * np.sqrt(eigenvalues[-1])
    )
    rows = comovement.market_factor_loadings(spark, source).collect()
    assert {row.series: row.loading for row in rows} == pytest.approx(
        dict(zip(matrix, loadings)), abs=1e-9
    )
    assert [row.explained_share for row in rows] == pytest.approx(
        [eigenvalues[-1] / len(matrix)] * len(matrix)
    )


@pytest.mark.parametrize(
    ("floor", "copies", "shard_rows"), [(-1.0, 0, 4), (0.7, 0, 40), (0.7, 200, 40)]
)
def test_sharded_exact_search_matches_brute_force(
    spark, setting, floor, copies, shard_rows
):
    vectors_df, matrix = generate_sector_vectors(spark, 600, copies)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 33):
        actual = collect_peers(
            find_exact_neighbours(vectors_df, 3, floor, shard_rows=shard_rows)
        )
    assert actual == pytest.approx(compute_expected_peers(matrix, 3, floor), abs=1e-11)


@pytest.mark.parametrize("pull", [2.5, 0], ids=["sectors", "unrelated"])
def test_approx_search_meets_recall_target(spark, pull):
    vectors_df, matrix = generate_sector_vectors(spark, 3_000, pull=(0, pull))
    actual = collect_peers(find_approx_neighbours(vectors_df, 5, window=64))
    expected = {(series, peer) for series, _, peer in compute_expected_peers(matrix, 5)}
    assert len(actual) == len(expected)
    assert np.mean([(series, peer) in expected for series, _, peer in actual]) >= (
        0.95 if pull else 0.9
    )
    assert list(actual.values()) == pytest.approx(
        [matrix[series][peer] for series, _, peer in actual]
    )


def test_candidates_per_series_scale_with_sqrt_of_series_count(spark, monkeypatch):
    pair_count = spark.sparkContext.accumulator(0)
    original_best_pairs = neighbours._best_pairs

    def record_pair_count(queries, candidates, *args, **kwargs):
        pair_count.add(len(queries) * len(candidates))
        return original_best_pairs(queries, candidates, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_best_pairs", record_pair_count)
    candidates_per_series = []
    for n_series in (200, 3_200):
        pair_count.value = 0
        find_approx_neighbours(
            generate_sector_vectors(spark, n_series)[0], 5, window=16, effort=1
        ).collect()
        candidates_per_series.append(pair_count.value / n_series)
    assert candidates_per_series[1] < min(5 * candidates_per_series[0], 3_200 / 5)


def test_approx_search_returns_k_peers_for_outliers(spark):
    vectors_df, _ = generate_sector_vectors(spark, 2_000, copies=1_997)
    assert (
        find_approx_neighbours(vectors_df, 5, window=8, effort=0.1).count() == 5 * 2_000
    )


def test_well_separated_clusters_limit_shard_replication(spark):
    vectors_df, _ = generate_sector_vectors(spark, 2_400, pull=(3, 4))
    replicated_df = replicate_to_shards(vectors_df, 3, 0.7, centres=24, shard_rows=100)
    assert replicated_df.where("role = 'visiting'").count() < 2_400 * 24 / 8


def test_connected_components_merge_chains_and_hubs_across_tasks(spark, setting):
    rng = random.Random(2)
    names = [f"coin-{i:04}" for i in range(900)]
    edges = [
        *zip(names[:400], names[1:401]),
        *((name, names[700]) for name in names[401:700]),
    ]
    edges += [tuple(rng.sample(names[701:880], 2)) for _ in range(100)]
    rng.shuffle(edges)
    nodes_df = spark.createDataFrame(zip(names), "series STRING")
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        groups_df = find_connected_components(
            nodes_df, spark.createDataFrame(edges, "series STRING, peer STRING")
        )
    assert collect_sorted_tuples(groups_df) == compute_expected_groups(names, edges)
