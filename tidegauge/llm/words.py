"""Vectorised word tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidegauge.llm.batches import binary_array, flatten_bytes, flatten_lists

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Words as indices into ``vocabulary``. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def dictionary_encode_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> DictionaryEncodedWords:
    """Split texts with ``tokenize_words`` and dictionary-encode the result."""
    words, offsets = flatten_lists(tokenize_words(texts, separators))
    encoded = words.dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    )


def tokenize_words(texts: pa.Array, separators: bytes = WHITESPACE) -> pa.Array:
    """Lowercase ASCII letters and split each text on runs of the given ASCII separators."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = ~isin_bytes(data, separators)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = data[is_word_byte]
    words = binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    list_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return pa.ListArray.from_arrays(list_offsets, words.view(pa.large_string()))


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next item using the SplitMix64 mixing function."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + items
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
