"""Shared helpers for byte-level tokenizers: vocabulary paths and cached word encoding."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.llm.batches import binary_array, flatten_bytes, flatten_lists
from tidegauge.llm.words import WHITESPACE, isin_bytes

# Pre-tokenization regex for byte-level BPE. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

_PUNCTUATION = b".,;:!?"

_MAX_CACHE_BYTES = 16 << 20


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise LookupError(
            "Pass the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return Path(tokenizer_dir) / filename


def serialize_token_ids(ids: pa.Array) -> pa.Array:
    """Serialize each list of token IDs as little-endian unsigned 32-bit integers."""
    flat_ids, offsets = flatten_lists(ids)
    return binary_array(flat_ids.to_numpy().astype("<u4"), 4 * offsets)


class WordEncoder:
    """Encodes texts word by word, using a size-bounded cache of token IDs.

    Texts are split at the start of each whitespace run and where punctuation follows an ASCII
    letter. ``SPLIT_PATTERN`` never matches or looks ahead across these boundaries, so the result
    is identical to encoding the whole text.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text."""
        words, text_offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return pa.ListArray.from_arrays(word_offsets[text_offsets], ids)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since the words seen first are the most likely to be frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = self._encode_words(
            cache_misses.cast(pa.large_string()).to_numpy(False).tolist()
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, ids.cast(self._ids.type)])
        return self._ids.take(cache_indices)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    is_space = isin_bytes(data, WHITESPACE)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    prev_bytes = (
        256 * data[np.maximum(space_starts - 2, 0)].astype(np.int32)
        + data[space_starts - 1]
    )
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[space_starts[~np.isin(prev_bytes, _MULTIBYTE_SPACE_SUFFIXES)]] = True
    is_boundary[1:-1] |= isin_bytes(data[1:], _PUNCTUATION) & isin_bytes(
        data[:-1], ascii_letters.encode()
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
