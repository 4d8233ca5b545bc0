"""Test sequence packing against tokenizer output and hand-computed best-fit placements."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    make_rows_with_edge_cases,
)
from tidegauge.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tidegauge.llm.tokens import get_vocabulary_path

END, PAD, LENGTH = 1, 0, 256


def compute_expected_pieces(rows, vocabulary_name):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(vocabulary_name)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for start in range(0, len(ids), LENGTH):
            yield doc_id, start, len(ids), tuple(ids[start : start + LENGTH])


def unpack_token_ids(piece):
    return tuple(np.frombuffer(piece.ids, "<u4").tolist())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_each_token_once_without_gaps(spark, name):
    rng = random.Random(7)
    lengths = [*(rng.randrange(60) for _ in range(1500)), 30_000]
    rows = make_rows_with_edge_cases(
        [
            " ".join(generate_words(seed, n_words))
            for seed, n_words in enumerate(lengths)
        ]
    )
    docs_df = documents(spark, rows, ["ids", "offset", "sequence_id"])
    packed_df = pack_documents(
        docs_df, get_vocabulary_path(name), END, LENGTH, open_windows=16
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, unpack_token_ids(p)) for p in pieces
    ) == to_multiset(compute_expected_pieces(rows, name))

    ids_by_sequence = defaultdict(list)
    for piece in pieces:
        assert (piece.offset, piece.length) == (
            len(ids_by_sequence[piece.sequence_id]),
            len(unpack_token_ids(piece)),
        )
        ids_by_sequence[piece.sequence_id] += unpack_token_ids(piece)
    assert max(map(len, ids_by_sequence.values())) == LENGTH
    assert sum(map(len, ids_by_sequence.values())) > 0.95 * LENGTH * len(
        ids_by_sequence
    )

    for sequence in assemble_sequences(packed_df, PAD, LENGTH).collect():
        ids = ids_by_sequence.pop(sequence.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else LENGTH - len(ids)
        assert sequence.input_ids == ids + [PAD] * padding
    assert not ids_by_sequence


def test_merges_partial_sequences_across_partitions(spark):
    docs_df = documents(spark, [(n, "one two three") for n in range(16)]).repartition(8)
    packed_df = pack_documents(
        docs_df, get_vocabulary_path("byte_bpe_50k.json"), END, LENGTH
    )
    (sequence,) = assemble_sequences(packed_df, PAD, LENGTH).collect()
    assert len(sequence.input_ids) == sequence.n_tokens == 64
    assert Counter(sequence.doc_ids) == Counter(range(16))


def test_best_fit_fills_tightest_window_and_emits_fullest():
    pieces = [Piece(0, 0, length, length, b"") for length in (6, 7, 2, 8, 4, 10, 1)]
    windows = [
        ([p.length for p in window], is_leftover)
        for window, is_leftover in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([10], False), ([8, 1], True)]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), get_vocabulary_path("byte_bpe_50k.json"), END
    ).isEmpty()
