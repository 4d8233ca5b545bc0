"""Tests for the SentencePiece model's parity with tiktoken and its encode/decode round trip."""

import random

import pytest
import tiktoken

from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    make_rows_with_edge_cases,
)
from tidegauge.llm.byte_bpe import (
    decode,
    encode,
    read_ranks,
    round_trip,
    serialise_model,
)
from tidegauge.llm.tokens import SPLIT_PATTERN, get_vocabulary_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def generate_mixed_texts():
    rng = random.Random(6)
    symbols = [*" \n\t\r\x1c  \u0085'sdtlLéß9٣.!я漢😀́", "  ", "the", "aaa", "'re"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(600)]
    return [
        *texts,
        " ".join(generate_words("long", 700_000, 10**7)),
        " " * 500,
        "=" * 333,
    ]


def assert_encodes_like_tiktoken(spark, ranks, rows):
    reference_encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    model = serialise_model(ranks)
    result = decode(
        encode(documents(spark, rows, ["token_ids", "decoded"]), model), model
    )
    assert result.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert to_multiset(
        (r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in result.collect()
    ) == to_multiset(
        (
            doc_id,
            tuple(reference_encoding.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark):
    ranks = read_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    assert_encodes_like_tiktoken(
        spark, ranks, make_rows_with_edge_cases(generate_mixed_texts())
    )


def test_handles_merge_ties_rank_gaps_and_unreachable_tokens(spark):
    ranks = SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 300}
    assert_encodes_like_tiktoken(
        spark, ranks, list(enumerate(["aaa", "aaaaa", "xyz", "xyzw"]))
    )


def test_round_trip_returns_packed_ids_and_decoded_text(spark):
    docs = documents(spark, [(0, "hé"), (1, None)], ["ids"])
    rows = (
        round_trip(docs, serialise_model(SINGLE_BYTE_RANKS))
        .select("ids", "decoded")
        .collect()
    )
    assert rows == [(b"h\0\0\0\xc3\0\0\0\xa9\0\0\0", "hé".encode()), (b"", b"")]


def test_decode_skips_unknown_and_null_ids(spark):
    token_id_lists = [[104, None, -1, 256, 10**6, 105], None, []]
    df = spark.createDataFrame(zip(token_id_lists), "token_ids ARRAY<INT>")
    decoded = decode(df, serialise_model(SINGLE_BYTE_RANKS))
    assert [bytes(row.decoded) for row in decoded.collect()] == [b"hi", b"", b""]


def test_invalid_utf8_encodes_as_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    encoded = encode(docs, serialise_model(SINGLE_BYTE_RANKS)).select("token_ids")
    assert encoded.first().token_ids == list("a�".encode())


def test_empty_input_returns_no_rows(spark):
    assert (
        encode(documents(spark, []), serialise_model(SINGLE_BYTE_RANKS)).collect() == []
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        serialise_model({b"a": 0})
