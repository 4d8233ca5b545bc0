"""Column functions for fingerprinting and comparing texts with polynomial prefix hashes.

A single pass over a text computes the hash of every prefix modulo three primes. The hash of any
span is derived from the difference of two prefix hashes, so spans can be compared in constant time
and the longest common extension of two positions can be found by binary search (Karp and Rabin,
"Efficient Randomized Pattern-Matching Algorithms", 1987). The probability of an accidental
collision is about 2**-93, but the bases are public, so collisions can be crafted.

Positions are zero-based, and positions and lengths are measured in code points. Null text is
treated as empty. Rows are processed independently, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tidegauge.llm.batches import flatten_code_points, sliced_udf, struct_array
from tidegauge.llm.frames import text_or_empty

# The three largest primes below 2**31, and a base for each.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (742_938_285, 1_226_874_159, 1_343_714_438)

_PRIMES = np.array(PRIMES, np.uint64)[:, None]
_STRIDE = 1 << 12


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic hex fingerprint made of the text's length and full-text hashes."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _PrefixHashes(texts).fingerprints(0)

    return sliced_udf(fingerprint_batch, "STRING")(text_or_empty(text))


def compare_texts(text: Column | str, other_text: Column | str) -> Column:
    """Return a struct of both fingerprints, ``common_prefix``, ``common_suffix`` and ``likeness``.

    The common suffix never overlaps the common prefix. ``likeness`` is the fraction of the longer
    text that they cover: 1 for equal texts (including two empty ones) and 0 if both ends differ.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        hashes = _PrefixHashes(left, right)
        min_len = hashes.lengths.min(axis=0)
        max_len = hashes.lengths.max(axis=0)
        prefix = hashes.extension(hashes.starts, min_len)
        suffix = hashes.extension(
            hashes.starts + hashes.lengths, min_len - prefix, backwards=True
        )
        return struct_array(
            {
                "fingerprint": hashes.fingerprints(0),
                "other_fingerprint": hashes.fingerprints(1),
                "common_prefix": prefix,
                "common_suffix": suffix,
                "likeness": np.where(
                    max_len > 0, (prefix + suffix) / np.maximum(max_len, 1), 1.0
                ),
            }
        )

    result_schema = (
        "fingerprint STRING, other_fingerprint STRING, "
        "common_prefix BIGINT, common_suffix BIGINT, likeness DOUBLE"
    )
    return sliced_udf(compare_batch, result_schema)(
        text_or_empty(text), text_or_empty(other_text)
    )


def longest_common_extension(
    text: Column | str, start: Column, other_text: Column | str, other_start: Column
) -> Column:
    """Return the number of consecutive code points that match from the given start positions.

    Returns 0 if either position is null or out of bounds.
    """

    def compute_extension(
        left: pa.Array, right: pa.Array, *starts: pa.Array
    ) -> pa.Array:
        hashes = _PrefixHashes(left, right)
        offsets, remaining = hashes.locate(np.array(starts))
        return pa.array(hashes.extension(offsets, np.maximum(remaining, 0)))

    text_cols = text_or_empty(text), text_or_empty(other_text)
    return sliced_udf(compute_extension, "BIGINT")(
        *text_cols, *map(_normalise_position, (start, other_start))
    )


def spans_equal(
    text: Column | str,
    start: Column,
    other_text: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Return whether two spans of ``length`` match. Null or out-of-bounds spans never match."""

    def compare_spans(
        left: pa.Array, right: pa.Array, lengths: pa.Array, *starts: pa.Array
    ) -> pa.Array:
        hashes = _PrefixHashes(left, right)
        offsets, remaining = hashes.locate(np.array(starts))
        in_bounds = (lengths.to_numpy() >= 0) & (lengths.to_numpy() <= remaining)
        return pa.array(
            in_bounds & hashes.equal(offsets, np.where(in_bounds, lengths, 0))
        )

    text_cols = text_or_empty(text), text_or_empty(other_text)
    return sliced_udf(compare_spans, "BOOLEAN")(
        *text_cols, *map(_normalise_position, (length, start, other_start))
    )


def _normalise_position(column: Column) -> Column:
    return coalesce(column.cast("bigint"), lit(-1))


class _PrefixHashes:
    """Prefix hashes over the concatenated texts of one or more columns.

    ``starts`` and ``lengths`` hold each text's offset and length, with one row per input column.
    """

    def __init__(self, *columns: pa.Array) -> None:
        code_points, offsets = flatten_code_points(pa.concat_arrays(columns))
        self.starts = offsets[:-1].reshape(len(columns), -1)
        self.lengths = np.diff(offsets).reshape(len(columns), -1)
        self._inverse = _PowerTable(
            [pow(b, -1, p) for b, p in zip(BASES, PRIMES)], len(code_points)
        )
        self._prefixes = np.zeros((len(PRIMES), len(code_points) + 1), np.uint32)
        powers = _PowerTable(BASES, len(code_points))
        # A code point times a power is below 2**52, so summing _STRIDE terms cannot overflow.
        for chunk_idx, start in enumerate(range(0, len(code_points), _STRIDE)):
            chunk = code_points[start : start + _STRIDE] + np.uint64(1)
            terms = (
                _mod_primes(
                    powers.small[:, : len(chunk)] * powers.large[:, chunk_idx, None]
                )
                * chunk
            )
            terms[:, 0] += self._prefixes[:, start]
            self._prefixes[:, start + 1 : start + 1 + len(chunk)] = _mod_primes(
                terms.cumsum(axis=1)
            )

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hash of each span, normalised to be independent of its position."""
        difference = (
            _PRIMES + self._prefixes[:, starts + lengths] - self._prefixes[:, starts]
        )
        return _mod_primes(difference * self._inverse.at(starts))

    def equal(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return whether the spans starting at ``offsets[0]`` and ``offsets[1]`` are equal."""
        return (self.spans(offsets[0], lengths) == self.spans(offsets[1], lengths)).all(
            axis=0
        )

    def extension(
        self, offsets: np.ndarray, max_len: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest match length at each pair of ``offsets``, forwards or backwards."""
        min_len = np.zeros_like(max_len)
        while (min_len < max_len).any():
            mid = (min_len + max_len + 1) // 2
            is_equal = self.equal(offsets - mid if backwards else offsets, mid)
            min_len = np.where(is_equal, mid, min_len)
            max_len = np.where(is_equal, max_len, mid - 1)
        return min_len

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return absolute offsets and each pair's minimum remaining length (-1 if out of range)."""
        clipped = np.clip(positions, 0, self.lengths)
        remaining = np.where(clipped == positions, self.lengths - clipped, -1)
        return self.starts + clipped, remaining.min(axis=0)

    def fingerprints(self, column: int) -> pa.Array:
        """Return the fingerprint of each text in the given column."""
        hashes = self.spans(self.starts[column], self.lengths[column])
        rows = np.vstack([self.lengths[column].astype(np.uint64), hashes]).T.astype(
            ">u4"
        )
        return pa.array([row.tobytes().hex() for row in rows], pa.string())


class _PowerTable:
    """Modular powers of one base per prime, factored into ``small`` and ``large`` lookup tables."""

    def __init__(self, bases: list[int] | tuple[int, ...], max_exponent: int) -> None:
        self.small = self._table(bases, _STRIDE)
        stride_bases = [pow(base, _STRIDE, prime) for base, prime in zip(bases, PRIMES)]
        self.large = self._table(stride_bases, max_exponent // _STRIDE + 1)

    def at(self, exponents: np.ndarray) -> np.ndarray:
        return _mod_primes(
            self.small[:, exponents % _STRIDE] * self.large[:, exponents // _STRIDE]
        )

    @staticmethod
    def _table(bases: list[int] | tuple[int, ...], min_size: int) -> np.ndarray:
        table = np.ones_like(_PRIMES)
        factor = np.array(bases, np.uint64)[:, None]
        while table.shape[1] < min_size:
            table = np.hstack([table, _mod_primes(table * factor)])
            factor = _mod_primes(factor * factor)
        return table


def _mod_primes(values: np.ndarray) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    return values - values // _PRIMES * _PRIMES
