"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    compute_expected_components,
    make_rows_with_edge_cases,
    tokenize_words,
)
from tidegauge.llm import near_duplicates
from tidegauge.llm.minhash import MISS_RATE, MinHash
from tidegauge.llm.near_duplicates import group_near_duplicates


def shingles(text):
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(rows, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = compute_expected_components(shingle_sets, edges)
    return [
        (i, len(shingles(text)), groups.get(i), groups.get(i) == i) for i, text in rows
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def generate_borderline_duplicates():
    """Generate texts that straddle the similarity threshold, so hub comparisons are not enough."""
    rng = random.Random(3)
    variants = [generate_words("tree", 150)]
    for _ in range(120):
        variants.append(
            apply_random_edits(rng.choice(variants), rng, rng.randint(1, 3))
        )
    boilerplate_docs = [
        generate_words("boilerplate", 100) + generate_words(n, rng.randint(7, 30))
        for n in range(120)
    ]
    sliding_windows = [
        generate_words("long", 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 of 19 falls just below it.
    borderline = [
        generate_words("on", 24),
        generate_words("on", 21),
        generate_words("off", 23),
        generate_words("off", 20),
    ]
    long_docs = [
        generate_words("huge", 30_000),
        apply_random_edits(generate_words("huge", 30_000), rng, 50),
    ]
    texts = [
        " ".join(words)
        for words in (
            *variants,
            *boilerplate_docs,
            *sliding_windows,
            *borderline,
            *long_docs,
        )
    ]
    texts += [
        "Two WORDS",
        "two\twords ",
        "two words more",
        "Ünï",
        "ünï",
        "a " * 40,
        "a " * 5,
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    rows = make_rows_with_edge_cases(generate_borderline_duplicates())
    docs_df = documents(
        spark, rows, ["size", "node", "component_id", "kept", "_result"]
    )
    assert to_multiset(group_near_duplicates(docs_df, MinHash(0.85))) == to_multiset(
        brute_force_groups(rows, 85)
    )


def test_skewed_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_beside = near_duplicates._beside

    def record_pair_count(pairs_df, nodes_df, column):
        pair_counts.append(pairs_df.count())
        return original_beside(pairs_df, nodes_df, column)

    monkeypatch.setattr(near_duplicates, "_beside", record_pair_count)
    rng, count = random.Random(4), 1500
    edited_copies = [
        apply_random_edits(generate_words("copied", 200), rng, 1) for _ in range(count)
    ]
    non_duplicates = [
        generate_words("boilerplate", 100) + generate_words(n, 14) for n in range(count)
    ]
    texts = [*edited_copies, *non_duplicates, *[generate_words("same", 50)] * count]
    groups_df = group_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    expected = [0] * count + list(range(count, 2 * count)) + [2 * count] * count
    assert [row.component_id for row in sorted(groups_df.collect())] == expected
    assert max(pair_counts) < 20 * count


def test_empty_input_returns_no_groups(spark):
    groups_df = group_near_duplicates(documents(spark, []))
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert groups_df.isEmpty()


def test_signatures_estimate_jaccard_similarity(spark):
    pairs = [
        (" ".join(generate_words(n, 104)), " ".join(generate_words(n, 84)))
        for n in range(200)
    ]
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    signatures = pairs_df.select(
        *(MinHash().sketch(col(side))["signature"] for side in "ab")
    ).collect()
    similarities = [sum(x == y for x, y in zip(*row)) / 256 for row in signatures]
    assert sum(similarities) / len(similarities) == pytest.approx(0.8, abs=0.01)
    assert min(similarities) > 0.7


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_band_size_meets_target_miss_rate(threshold):
    minhash = MinHash(threshold)
    assert minhash.miss_rate(minhash.band_rows) <= MISS_RATE


def test_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="too few"):
        MinHash(0.5, hashes=4)
