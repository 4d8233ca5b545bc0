"""Vectorised varint encoding and decoding of runs of small integers, to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tidegauge.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    struct_array,
)

PACKED_SCHEMA = "STRUCT<bytes: BINARY, compressed: BOOLEAN>"

# Below this size, the overhead of compressing a run outweighs the savings.
_MIN_COMPRESSION_BYTES = 256

# The smallest values that need two bytes, three bytes and so on, at seven bits per byte.
_VARINT_THRESHOLDS = 128 ** np.arange(1, 10, dtype=np.uint64)


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run ``values[offsets[i]:offsets[i + 1]]`` as a ``PACKED_SCHEMA`` struct."""
    byte_offsets = lengths_to_offsets(
        1 + _VARINT_THRESHOLDS.searchsorted(values, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values >= 128
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    should_compress = pa.array(np.diff(byte_offsets[offsets]) >= _MIN_COMPRESSION_BYTES)
    runs = binary_array(data, byte_offsets[offsets])
    runs = _transform_masked(
        runs, should_compress, zstandard.ZstdCompressor(level=1).compress
    )
    return struct_array(
        {"bytes": runs.cast(pa.binary()), "compressed": should_compress}
    )


def unpack_runs(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode all runs into a single flat array of integers."""
    runs, is_compressed = packed.combine_chunks().flatten()
    data, _ = flatten_bytes(
        _transform_masked(runs, is_compressed, zstandard.ZstdDecompressor().decompress)
    )
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, widths.max()):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values


def _transform_masked(
    runs: pa.Array, mask: pa.Array, transform: Callable[[bytes], bytes]
) -> pa.Array:
    transformed = pa.array(map(transform, runs.filter(mask).to_pylist()), runs.type)
    return pc.replace_with_mask(runs, mask, transformed)
