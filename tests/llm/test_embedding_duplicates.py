"""Tests for cover-tree similarity search against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, compute_expected_components
from tidegauge.llm import cover_tree
from tidegauge.llm.cover_tree import (
    CoverTree,
    build_tree,
    chord,
    find_similar_node_pairs,
    normalise_vectors,
)
from tidegauge.llm.embedding_duplicates import group_embedding_duplicates

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_vectors(seed, count, dimensions, noise_scale=None):
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(count, dimensions))
    return (
        noise
        if noise_scale is None
        else rng.normal(size=dimensions) + noise_scale * noise
    )


def make_cover_tree(vectors):
    return build_tree(np.arange(len(vectors)), np.ones(len(vectors), np.int64), vectors)


def brute_force_groups(vectors, threshold):
    is_similar = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= threshold
    groups = compute_expected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [(i, is_similar[i].sum() - 1, groups[i], groups[i] == i) for i in groups]


@pytest.mark.parametrize(
    "vectors",
    [
        generate_vectors(1, 500, 3),
        generate_vectors(2, 700, 64),
        generate_vectors(3, 400, 16, 0.33),
        generate_vectors(4, 50, 8, 1e-9),
    ],
)
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.999])
def test_traversal_yields_each_similar_pair_once(vectors, threshold):
    left = make_cover_tree(vectors[::2])
    right = make_cover_tree(vectors[1::2])
    pair_counts = np.zeros((len(left.ids), len(right.ids)), int)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        spans = zip(
            left.start[left_nodes],
            left.size[left_nodes],
            right.start[right_nodes],
            right.size[right_nodes],
        )
        for a, m, b, n in spans:
            pair_counts[a : a + m, b : b + n] += 1
    assert (
        pair_counts
        == (
            normalise_vectors(left.vectors) @ normalise_vectors(right.vectors).T
            >= threshold
        )
    ).all()


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = make_cover_tree(generate_vectors(5, 600, 4))
    unit_vectors = normalise_vectors(tree.vectors)
    for node in np.flatnonzero(tree.size > 1):
        children = tree.child[node] + np.arange(tree.fanout[node])
        cover_radius = 2.0 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        centres = unit_vectors[tree.start[children]]
        assert tree.start[children[0]] == tree.start[node]
        assert tree.size[children].sum() == tree.size[node]
        assert tree.radius[children].max() <= cover_radius
        assert (
            chord(centres @ centres.T)[np.triu_indices(len(centres), 1)].min()
            > cover_radius
        )


def test_covering_radii_prune_most_pairs_in_low_dimensions(monkeypatch):
    tree = make_cover_tree(generate_vectors(6, 20_000, 3))
    comparison_counts = []
    monkeypatch.setattr(
        cover_tree, "chord", lambda c: comparison_counts.append(np.size(c)) or chord(c)
    )
    assert list(find_similar_node_pairs(tree, tree, 0.9999))
    assert sum(comparison_counts) < 0.1 * 20_000**2


@pytest.mark.parametrize(("dimensions", "threshold"), [(24, 0.9), (3, 0.997)])
def test_groups_match_brute_force(spark, dimensions, threshold):
    tight_cluster = generate_vectors(7, 300, dimensions, 0.002)
    loose_cluster = generate_vectors(8, 200, dimensions, 0.4)
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            generate_vectors(9, 300, dimensions),
            loose_cluster[[0] * 50],
            3 * loose_cluster[:20],
        ]
    )
    vectors = np.random.default_rng(0).permutation(vectors)
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    groups = group_embedding_duplicates(df, threshold, block_rows=64)
    assert to_multiset(groups) == to_multiset(brute_force_groups(vectors, threshold))


def test_float32_groups_match_float64_with_one_tree_per_batch(spark):
    vectors = np.vstack(
        [generate_vectors(10, 200, 12, 0.3), generate_vectors(11, 200, 12)]
    ).astype(np.float32)
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), SCHEMA.replace("DOUBLE", "FLOAT")
    )
    groups = group_embedding_duplicates(df, 0.9, block_rows=64, grove_bytes=1)
    assert to_multiset(groups) == to_multiset(
        brute_force_groups(vectors.astype(np.float64), 0.9)
    )


def test_serialisation_downcasts_to_float32_only_when_lossless():
    vectors = generate_vectors(12, 300, 64)
    float64_tree = make_cover_tree(vectors)
    float32_tree = make_cover_tree(vectors.astype(np.float32).astype(np.float64))
    assert len(float32_tree.to_bytes()) < 0.7 * len(float64_tree.to_bytes())
    for tree in (float64_tree, float32_tree):
        assert (
            CoverTree.from_bytes(tree.to_bytes()).vectors.tobytes()
            == tree.vectors.tobytes()
        )


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [3.0, None],
        [3.0, float("nan")],
        [float("inf"), 4.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        *[(1, [3.0, 4.0])] * 2,
        (2, [3e-300, 4e-300]),
        (3, [3e300, 4e300]),
        (4, [0.0, 5.0]),
        (5, [5.0, 0.0]),
        (6, [3.0, 4.0, 0.0]),
        (7, [3.0, 4.0, 0.1]),
        (8, [1.0]),
        (None, [3.0, 4.0]),
    ]
    name_collision_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS n_links"
    )
    assert to_multiset(
        group_embedding_duplicates(name_collision_df, 0.75)
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 5, 8, None)),
            *((vec_id, 4, 1, vec_id == 1) for vec_id in (1, 1, 2, 3, 4)),
            (6, 1, 6, True),
            (7, 1, 6, False),
        ]
    )


def test_similarity_threshold_is_inclusive():
    left = make_cover_tree(np.array([[3.0, 4.0]]))
    right = make_cover_tree(np.array([[0.0, 5.0]]))
    assert list(find_similar_node_pairs(left, right, 0.8))
    assert not list(find_similar_node_pairs(left, right, np.nextafter(0.8, 1)))


@pytest.mark.parametrize("dimensions", [2, 64, 3072])
def test_threshold_comparison_is_accurate_beyond_float32_precision(dimensions):
    [axis], noise = normalise_vectors(
        generate_vectors(13, 1, dimensions)
    ), generate_vectors(14, 200, dimensions)
    orthogonal = normalise_vectors(noise - np.outer(noise @ axis, axis))
    cosines = 0.9 + np.linspace(-1e-8, 1e-8, 200)[:, None]
    tree = make_cover_tree(cosines * axis + np.sqrt(1 - cosines**2) * orthogonal)
    nodes = np.concatenate(
        [
            right_nodes
            for _, right_nodes in find_similar_node_pairs(
                make_cover_tree(axis[None]), tree, 0.9
            )
        ]
    )
    matched_ids = [tree.ids[tree.start[node] :][: tree.size[node]] for node in nodes]
    assert sorted(np.concatenate(matched_ids)) == list(range(100, 200))


def test_empty_input_returns_no_groups(spark):
    assert group_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
