"""Helpers to view Arrow batches as flat NumPy arrays and slice them to bound memory usage."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def iter_slices(
    *columns: pa.Array, budget: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield row slices of about ``budget`` bytes across all columns. Rows are never split."""
    slice_ids = np.cumsum(sum(map(_row_bytes, columns))) // budget
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    for start, stop in itertools.pairwise(boundaries):
        yield tuple(column[start:stop] for column in columns)
    # Spark keeps idle Python workers alive, so Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of its input columns at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch_slice) for batch_slice in iter_slices(*columns)]
        )

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def struct_array(fields: Mapping[str, object]) -> pa.StructArray:
    """Build a struct array from one array or list per field."""
    return pa.record_batch(dict(fields)).to_struct_array()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Nulls are treated as empty."""
    utf32_bytes = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements and per-list offsets. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges and the index of the range each belongs to."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
        range_ids,
    )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    if pa.types.is_nested(column.type):
        return 8 + 4 * np.diff(flatten_lists(column)[1])
    return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
