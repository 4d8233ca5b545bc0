"""Tests for large-star/small-star connected components against a union-find reference."""

import itertools
import random

from tests.llm.corpus import to_multiset, compute_expected_components
from tidegauge.llm.components import connected_components


def test_matches_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *itertools.pairwise(chain),
        *((700, node) for node in range(500, 900)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (5, None)], "low BIGINT, high BIGINT"
    )
    expected = compute_expected_components(itertools.chain(*edges), edges)
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        (a, b) for a, b in expected.items() if a != b
    )


def test_empty_input_returns_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a BIGINT, b BIGINT")
    ).isEmpty()
