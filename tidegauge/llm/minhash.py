"""Column functions that compute shingle sets, MinHash signatures and LSH band keys for text."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_remove, size, zip_with

from tidegauge.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    sliced_udf,
    struct_array,
)
from tidegauge.llm.words import extend_hashes, hash_words, dictionary_encode_words

# Maximum LSH false negative rate for a pair at the threshold. The rate drops steeply above it.
MISS_RATE = 1e-5

# Number of standard deviations by which signature similarity may fall below the threshold.
_TOLERANCE = 5

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and column functions for near-duplicate detection.

    A text's shingle set contains the 64-bit hashes of its distinct ``shingle_words``-word n-grams.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words forms
    a single shingle. Two texts are near duplicates if the Jaccard similarity of their shingle sets
    is at least ``threshold``. ``hashes`` is the number of hash functions.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )
        if self.miss_rate(1) > MISS_RATE:
            raise ValueError(f"{self.hashes} hashes are too few for {self.threshold}.")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``MISS_RATE``, to minimise false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self.miss_rate(rows) <= MISS_RATE
        )

    def miss_rate(self, band_rows: int) -> float:
        """Return the probability that a pair at the threshold shares no band of the given size."""
        return (1 - self.threshold**band_rows) ** (self.hashes // band_rows)

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``size``, ``digest``, ``signature`` and ``bands``.

        The signature stores one byte of each minimum hash, which is enough to estimate similarity.
        """
        schema = (
            "size BIGINT, digest BINARY, signature ARRAY<TINYINT>, bands ARRAY<BIGINT>"
        )
        return sliced_udf(self._sketches, schema)(text)

    def shingle_set(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``digest`` and all its ``shingles``."""
        return sliced_udf(self._shingle_sets, "digest BINARY, shingles ARRAY<BIGINT>")(
            text
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures are similar enough to justify an exact set comparison."""
        mean = self.hashes * self.threshold
        cutoff = mean - _TOLERANCE * math.sqrt(mean * (1 - self.threshold)) - 1
        return (
            size(array_remove(zip_with(left, right, lambda a, b: a == b), False))
            >= cutoff
        )

    def sets_match(self, left: Column, right: Column) -> Column:
        """Check whether the Jaccard similarity of two shingle sets meets the threshold."""
        num, denom = self.ratio
        overlap = size(array_intersect(left, right)).cast("bigint")
        return (denom + num) * overlap >= num * (
            size(left).cast("bigint") + size(right)
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        min_hashes = self._minima(shingle_sets)
        rows_per_band = self.band_rows
        num_bands = self.hashes // rows_per_band
        bands = np.arange(num_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            bands = extend_hashes(
                bands, min_hashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return struct_array(
            {
                "size": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "signature": _matrix_to_list_array(min_hashes.astype(np.int8)),
                "bands": _matrix_to_list_array(bands.view(np.int64)),
            }
        )

    def _shingle_sets(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        offsets = lengths_to_offsets(list(map(len, shingle_sets)))
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        return struct_array({"digest": digests, "shingles": shingles})

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = dictionary_encode_words(texts)
        hashes = hash_words(words.vocabulary)[words.codes]
        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts, text_indices = expand_ranges(words.bounds[:-1], counts)
        shingles, available_words = (
            np.zeros(len(starts), np.uint64),
            lengths[text_indices],
        )
        for offset in range(self.shingle_words):
            extended = extend_hashes(
                shingles, hashes.take(starts + offset, mode="clip")
            )
            shingles = np.where(offset < available_words, extended, shingles)
        return [
            _deduplicate_sorted(shingles[a:b])
            for a, b in itertools.pairwise(lengths_to_offsets(counts))
        ]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the per-set minimum of each multiply-add hash ``(a * x + b) mod 2**32``."""
        seeds = extend_hashes(np.arange(self.hashes, dtype=np.uint64), np.uint64(1))
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        addends = (seeds >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(
            (len(shingle_sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                keys = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                values = np.multiply.outer(keys, multipliers)
                values += addends
                np.minimum(signature, values.min(axis=0), out=signature)
        return min_hashes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
