"""Byte-level BPE using SentencePiece, with a model built directly from a token ranks file.

SentencePiece merges characters rather than bytes and applies the highest-scoring merge first.
Each byte is therefore mapped to a unique character, and each token is scored by its negative rank.
With normalisation disabled, this produces the same ids as merging the lowest rank first.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tidegauge.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    iter_slices,
    struct_array,
)
from tidegauge.llm.frames import text_or_empty, with_fields
from tidegauge.llm.tokens import SPLIT_PATTERN, WordEncoder, serialize_token_ids

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Piece type and model type enum values from sentencepiece_model.proto.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model that uses the given ranks as token ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    if len(tokens_by_rank) < len(ranks) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError("Ranks must be distinct, and every single byte must have one.")
    pieces = [
        (
            _encode_piece(_token_to_chars(tokens_by_rank[rank]), -rank, _NORMAL)
            if tokens_by_rank.get(rank)
            else _encode_piece(f"<free {rank}>", 0, _CONTROL)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    pieces.append(_encode_piece("<unk>", 0, _UNKNOWN))
    trainer_spec = _encode_field(3, _BPE_MODEL_TYPE) + _encode_field(4, len(pieces))
    # Disable fields 3 to 5, which would add a leading space, collapse whitespace and escape it.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(pieces)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, replacing it if it exists.

    Null or empty text produces no ids, and special token strings are encoded as ordinary text.
    Rows are encoded independently, so duplicate rows and other columns are preserved.
    """

    def encode_slice(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": codec.encode(texts)}

    return _with_codec(
        docs, model, text_or_empty(), encode_slice, "token_ids ARRAY<INT>"
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it exists.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """

    def decode_slice(codec: _Codec, ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": codec.decode(ids)}

    return _with_codec(
        df, model, col("token_ids").cast("array<int>"), decode_slice, "decoded BINARY"
    )


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two.

    Adds ``ids``, as little-endian unsigned 32-bit integers, and the ``decoded`` bytes.
    """

    def round_trip_slice(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {"ids": serialize_token_ids(ids), "decoded": codec.decode(ids)}

    return _with_codec(
        docs, model, text_or_empty(), round_trip_slice, "ids BINARY, decoded BINARY"
    )


def _with_codec(
    df: DataFrame,
    model: bytes,
    column: Column,
    transform_slice: Callable[[_Codec, pa.Array], dict[str, pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Add the fields ``transform_slice`` derives from ``column``. The model loads once per task."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(output_schema)
    def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_model.value)
        for batch in batches:
            for (batch_slice,) in iter_slices(batch):
                yield struct_array(transform_slice(codec, batch_slice))

    return with_fields(df, apply_codec(column))


class _Codec:
    """An encoder and decoder backed by a loaded SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        piece_ids = {piece: token_id for token_id, piece in enumerate(pieces)}
        self._encoder = WordEncoder(partial(_encode_words, processor, piece_ids))
        # Placeholders are the only ASCII pieces, and they decode to empty bytes.
        self._tokens = pa.array(
            (
                b""
                if piece.isascii()
                else piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._encoder.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, list_offsets = flatten_lists(id_lists)
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        data, token_offsets = flatten_bytes(
            self._tokens.take(pc.if_else(in_vocab, ids, None))
        )
        return binary_array(data, token_offsets[list_offsets])


def _encode_words(
    processor: SentencePieceProcessor, piece_ids: Mapping[str, int], words: list[str]
) -> pa.Array:
    """Return the token ids for each word, encoding each of its pre-tokens separately."""
    word_pretokens = list(map(regex.compile(SPLIT_PATTERN).findall, words))
    pretoken_chars = {
        pretoken: _token_to_chars(pretoken)
        for pretokens in word_pretokens
        for pretoken in pretokens
    }
    encoded = (
        processor.encode(list(pretoken_chars.values()), num_threads=1)
        if pretoken_chars
        else []
    )
    # A pre-token in the vocabulary maps to a single id, even if no merge sequence produces it.
    pretoken_ids = {
        pretoken: [piece_ids[chars]] if chars in piece_ids else bpe_ids
        for (pretoken, chars), bpe_ids in zip(pretoken_chars.items(), encoded)
    }
    word_token_ids = [
        [token_id for pretoken in pretokens for token_id in pretoken_ids[pretoken]]
        for pretokens in word_pretokens
    ]
    return pa.array(word_token_ids, pa.list_(pa.int32()))


def _token_to_chars(token: str | bytes) -> str:
    token_bytes = token.encode() if isinstance(token, str) else token
    return token_bytes.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def _encode_piece(text: str, score: int, piece_type: int) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, text.encode())
        + _encode_field(2, float(score))
        + _encode_field(3, piece_type),
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
