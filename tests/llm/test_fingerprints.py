"""Test prefix hashes against direct character comparison."""

import itertools
import random
from os.path import commonprefix

from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS
from tidegauge.llm.fingerprints import (
    BASES,
    PRIMES,
    longest_common_extension,
    compare_texts,
    fingerprint,
    spans_equal,
)

PAIR_SCHEMA = "a STRING, b STRING"


def compute_horner_fingerprint(text):
    hashes = []
    for base, prime in zip(BASES, PRIMES):
        value = 0
        for char in reversed(text):
            value = (value * base + ord(char) + 1) % prime
        hashes.append(value)
    return "".join(f"{number:08x}" for number in (len(text), *hashes))


def generate_text(rng, length):
    return "".join(rng.choices("aaaaaab😀", k=length))


def test_fingerprints_and_common_prefix_suffix_match_reference(spark):
    rng = random.Random(8)
    long_text = generate_text(rng, 300_000)
    pairs = [
        *itertools.product(EDGE_CASE_TEXTS, repeat=2),
        *((generate_text(rng, n % 9), generate_text(rng, n % 7)) for n in range(300)),
        (long_text, long_text[:123_456] + "x" + long_text[123_457:]),
        ("\U0010ffff" * 9000, "\U0010ffff" * 8192),
        ("\0", "\0\0"),
    ]
    result_df = spark.createDataFrame(pairs, PAIR_SCHEMA).select(
        "*", compare_texts("a", "b"), fingerprint("a")
    )
    for a, b, comparison, standalone_fingerprint in result_df.collect():
        a, b = a or "", b or ""
        prefix_len = len(commonprefix([a, b]))
        suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
        similarity = 1.0 if a == b else (prefix_len + suffix_len) / max(len(a), len(b))
        assert tuple(comparison) == (
            compute_horner_fingerprint(a),
            compute_horner_fingerprint(b),
            prefix_len,
            suffix_len,
            similarity,
        )
        assert standalone_fingerprint == comparison.fingerprint


def test_longest_common_extension_and_span_equality(spark):
    rng = random.Random(9)
    offsets = [None, -1, *range(14)]
    cases = [
        (generate_text(rng, 12), generate_text(rng, n % 13), *rng.choices(offsets, k=3))
        for n in range(2000)
    ]
    span_args = "a", col("i"), "b", col("j")
    result_df = spark.createDataFrame(
        cases, f"{PAIR_SCHEMA}, i INT, j INT, n INT"
    ).select(
        "*", longest_common_extension(*span_args), spans_equal(*span_args, col("n"))
    )
    for a, b, i, j, n, extension, is_equal in result_df.collect():
        in_bounds = i in range(len(a) + 1) and j in range(len(b) + 1)
        assert extension == (len(commonprefix([a[i:], b[j:]])) if in_bounds else 0)
        assert is_equal == (in_bounds and n in range(extension + 1))


def test_empty_input_returns_no_rows(spark):
    assert (
        spark.createDataFrame([], PAIR_SCHEMA).select(compare_texts("a", "b")).collect()
        == []
    )
