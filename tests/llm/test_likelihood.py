"""Test the sharded n-gram automaton against the smoothing formula applied token by token."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    documents,
    generate_words,
    make_rows_with_edge_cases,
    tokenize_words,
)
from tidegauge.llm.automaton import Smoothing
from tidegauge.llm.likelihood import score_documents
from tidegauge.llm.messages import pack_runs, unpack_runs

START, END = ("start",), ("end",)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.grams[context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.vocabulary = [token for context, token in self.grams if not context]

    def steps(self, text):
        tokens = (START, *tokenize_words(text), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token):
        ngram_count = self.grams[context, token]
        context_count = self.contexts[context]
        if not context:
            return (ngram_count + 0.5) / (
                context_count + 0.5 * (len(self.vocabulary) + 1)
            )
        backoff_prob = self.chance(context[1:], token)
        mass = 4 * context_count**0.75
        return (
            (ngram_count + mass * backoff_prob) / (context_count + mass)
            if context_count
            else backoff_prob
        )

    def figures(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.grams[(), token] > 0 for _, token in ngrams),
            sum(math.log10(self.chance((), token)) for _, token in ngrams),
            sum(math.log10(self.chance(*ngram)) for ngram in ngrams),
            self.contexts[()],
        )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 1 << 20), (3, 4000), (1, 9000), (5, 9000)]
)
def test_scores_match_reference_for_any_block_size(spark, order, block_bytes):
    texts = [" ".join(generate_words(n % 150, n % 40, 5 + n)) for n in range(1, 200)]
    rows = make_rows_with_edge_cases(
        [*texts, " ".join(generate_words("long", 20_000, 50)), "W1 w1 " * 300]
    )
    docs_df = documents(spark, rows, ["training", "block", "score"])
    is_training = col("doc_id") % 3 != 1
    scores = score_documents(
        docs_df, is_training, Smoothing(order), block_bytes
    ).collect()
    reference = ReferenceNgramModel(
        [text for i, text in rows if i is not None and i % 3 != 1], order
    )
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        metrics = (
            row.n_tokens,
            row.n_known,
            row.unigram_score,
            row.score,
            row.train_tokens,
        )
        assert metrics == pytest.approx(
            reference.figures(dict(rows)[row.doc_id]), rel=1e-9
        )
    for context in [(), (START,), ("w1",), ("w1", "w2"), ("unseen", "w3")]:
        probs = (
            reference.chance(context, token)
            for token in [*reference.vocabulary, "unseen"]
        )
        assert sum(probs) == pytest.approx(1)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(10)
    phrases = [generate_words(n, 4, 60) for n in range(30)]
    texts = [sum(rng.choices(phrases, k=10), []) for _ in range(101)]
    texts.append(rng.sample(texts[100], 40))
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    *_, original, shuffled = sorted(
        score_documents(docs_df, col("doc_id") < 100).collect()
    )
    assert original.score > original.unigram_score > shuffled.score
    assert original.perplexity < shuffled.perplexity / 10


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(
        documents(spark, [(0, "a b"), (1, None)]), lit(False), block_bytes=8
    )
    assert sorted(scores_df.select("n_tokens", "n_known", "score").collect()) == [
        (1, 0, 0),
        (3, 0, 0),
    ]
    assert score_documents(documents(spark, []), lit(True)).collect() == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1), st.integers(1, 100))
def test_pack_runs_round_trips_short_and_long_runs(numbers, repeats):
    numbers = np.array(numbers * repeats, np.uint64)
    packed = pack_runs(numbers, np.array([0, 1, len(numbers)]))
    assert (unpack_runs(pa.chunked_array([packed[:1], packed[1:]])) == numbers).all()
