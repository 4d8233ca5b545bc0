"""Packing of documents into training sequences, online and in bounded space.

Each partition keeps a fixed number of windows open and puts every piece into the one that it fills
best. If none has room, the fullest is emitted and a new one opened (Csirik and Johnson, "Bounded
Space On-Line Bin Packing: Best is Better than First", 2001). Only the windows that are still open
at the end are shuffled, to be merged with those of other partitions.
"""

from __future__ import annotations

import bisect
import itertools
import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidegauge.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    iter_slices,
    sliced_udf,
)
from tidegauge.llm.frames import text_or_empty, materialise
from tidegauge.llm.tokens import WordEncoder, serialize_token_ids

_PLACED_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)

# A sequence id is the number of its partition, then a bit for merged leftovers, then a counter.
_COUNTER_BITS = 32

# How many tokens the leftovers of one merge may hold, and how many go into one output batch.
_MERGE_TOKENS = 1 << 21
_BATCH_TOKENS = 1 << 20

_WORDS_PER_CALL = 256


class Piece(NamedTuple):
    """``length`` ids of a document from ``start`` on, as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = 2048,
    open_windows: int = 64,
) -> DataFrame:
    """Tokenize each ``text``, end it with ``end_id`` and place it in sequences.

    Returns a row per ``Piece``, with its ``sequence_id`` and its ``offset`` there. Only documents
    longer than a sequence are cut. Which pieces share a sequence depends on how the input is
    partitioned; the placement is stored, so it stays the same if an executor is lost.

    A null or empty text is its end id alone, and the spelling of a special token is ordinary text.
    Every row is packed, also a repeated one or one with a null id. Other columns are ignored.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError(
            "Packing needs a positive sequence length and at least one open window."
        )
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(
            batches, definition.value, end_id, sequence_length
        )
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS + 1
        return _windows_to_batches(
            pack_best_fit(pieces, sequence_length, open_windows),
            first_id,
            sequence_length,
        )

    def merge_leftovers(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = [Piece(**row) for row in table.select(Piece._fields).to_pylist()]
        pieces.sort(key=lambda piece: -piece.length)
        windows = pack_best_fit(pieces, sequence_length, len(pieces))
        first_id = (
            table["sequence_id"][0].as_py() >> _COUNTER_BITS | 1
        ) << _COUNTER_BITS
        return pa.Table.from_batches(
            _windows_to_batches(windows, first_id, sequence_length)
        )

    schema = from_arrow_schema(_PLACED_PIECES_SCHEMA)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    placed = materialise(texts.mapInArrow(pack_partition, schema), "leftover")
    partitions_per_merge = max(2, _MERGE_TOKENS // (open_windows * sequence_length))
    merge = expr(
        f"shiftright(sequence_id, {_COUNTER_BITS + 1}) DIV {partitions_per_merge}"
    )
    leftovers = placed.where("leftover").withColumn("merge", merge)
    merged = leftovers.groupBy("merge").applyInArrow(merge_leftovers, schema)
    return placed.where("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """One row per sequence: ``input_ids``, ``n_tokens``, and its pieces' doc_ids and offsets.

    A sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """
    in_order = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        in_order.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = sliced_udf(_id_lists, "ARRAY<INT>")(
        aggregate("pieces.ids", lit(b""), lambda joined, more: concat(joined, more))
    )
    missing = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        concat(ids, array_repeat(lit(pad_id), missing.cast("int"))).alias("input_ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Each window's pieces as it closes, and whether it was still open when the input ended."""
    rooms: list[int] = []
    windows: list[list[Piece]] = []
    for piece in pieces:
        tightest = bisect.bisect_left(rooms, piece.length)
        fits = tightest < len(rooms)
        room, window = (
            (rooms.pop(tightest), windows.pop(tightest)) if fits else (capacity, [])
        )
        window.append(piece)
        room -= piece.length
        if not room:
            yield window, False
            continue
        if len(windows) == open_windows:
            del rooms[0]
            yield windows.pop(0), False
        place = bisect.bisect_left(rooms, room)
        rooms.insert(place, room)
        windows.insert(place, window)
    for window in windows:
        yield window, True


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[Piece]:
    encode = _build_text_encoder(definition)
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        for doc_ids, texts in iter_slices(*batch.columns):
            for doc_id, ids in zip(
                doc_ids.to_pylist(), serialize_token_ids(encode(texts)).to_pylist()
            ):
                ids += end
                count = len(ids) // 4
                for start in range(0, count, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    yield Piece(doc_id, start, len(part) // 4, count, part)


def _build_text_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """From texts to their ids: word by word where that is sure to give the same, or else whole."""
    # A task has one core, so the library must not start a thread for each of the machine's.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_each(texts: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([each.ids for each in encodings], pa.list_(pa.int32()))

    settings = json.loads(definition)
    if not _is_plain_byte_level(settings):
        return lambda texts: encode_each(texts.to_pylist())
    vocabulary = settings["model"]["vocab"]
    token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> pa.Array:
        # A call costs more than a word, so words that stay apart end to end are passed together.
        texts = []
        for apart, run in itertools.groupby(words, _preserves_token_boundaries):
            while some := "".join(
                itertools.islice(run, _WORDS_PER_CALL if apart else 1)
            ):
                texts.append(some)
        ids = encode_each(texts).flatten()
        word_bounds = flatten_bytes(pa.array(words, pa.large_string()))[1]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_sizes[ids]).searchsorted(word_bounds), ids
        )

    return WordEncoder(encode_words).encode


def _preserves_token_boundaries(word: str) -> bool:
    return word[0] in " \n" and not word[-1].isspace()


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether a tokenizer only splits by the byte-level pattern and then merges bytes."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and all(token["special"] for token in settings["added_tokens"])
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _windows_to_batches(
    windows: Iterator[tuple[list[Piece], bool]], first_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    numbered = enumerate(windows, first_id)
    while some := list(itertools.islice(numbered, max(1, _BATCH_TOKENS // capacity))):
        rows = []
        for sequence_id, (pieces, leftover) in some:
            offsets = itertools.accumulate(
                (piece.length for piece in pieces), initial=0
            )
            rows += [
                (*piece, sequence_id, at, leftover)
                for piece, at in zip(pieces, offsets)
            ]
        yield pa.record_batch(list(zip(*rows)), schema=_PLACED_PIECES_SCHEMA)


def _id_lists(packed: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(packed)
    return pa.ListArray.from_arrays(bounds // 4, data.view("<u4").astype(np.int32))
