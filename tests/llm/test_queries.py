"""Test the corpus queries on the sample tables."""

import hashlib
import re
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, tokenize_words
from tidegauge import cli
from tidegauge.jobs import discover_jobs
from tidegauge.llm import queries, statements
from tidegauge.llm.byte_bpe import read_ranks
from tidegauge.llm.tokens import SPLIT_PATTERN, get_vocabulary_path


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def get_hash_bucket(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_report, statements.COMMON_LICENSE_LOCATIONS_SQL),
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["licenses", "documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert to_multiset(query(spark, sample).select(columns)) == to_multiset(expected)


def test_token_digests_match_tiktoken(spark, sample, docs):
    ranks = read_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, doc in docs.items():
        ids = encoding.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), doc["text"].encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.token_round_trip(spark, sample)) == to_multiset(expected)


def test_packed_pieces_cover_documents_with_little_padding(spark, sample, docs):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(doc["text"]).ids, 1] for doc_id, doc in docs.items()
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_token_ids(expected_ids))
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_language_accuracy_on_held_out_documents(spark, sample, docs):
    rows = queries.document_languages(spark, sample).collect()
    assert to_multiset((row.doc_id, row.held_out) for row in rows) == to_multiset(
        (i, get_hash_bucket(i) == 0) for i in docs
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_likelihoods_count_all_training_tokens(spark, sample, docs):
    token_counts = {
        doc_id: len(tokenize_words(doc["text"])) + 1 for doc_id, doc in docs.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if get_hash_bucket(doc_id) != 1
    )
    result_df = queries.document_likelihoods(spark, sample)
    assert to_multiset(
        result_df.select("doc_id", "held_out", "n_tokens", "train_tokens")
    ) == to_multiset(
        (doc_id, get_hash_bucket(doc_id) == 1, count, train_tokens)
        for doc_id, count in token_counts.items()
    )


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, sample, docs):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-fA-F]{16,}"
    )
    rows = queries.pseudonymised_documents(spark, sample).collect()
    assert len(rows) == len(docs) and any(row.n_replaced for row in rows)
    for row in rows:
        pii_values = pii_pattern.findall(docs[row.doc_id]["text"])
        assert not any(value in row.text for value in pii_values)
        assert (
            (row.text == docs[row.doc_id]["text"])
            == (not pii_values)
            == (row.n_replaced == 0)
        )


def test_query_runs_from_cli(spark, sample, docs, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    arguments = [
        "pseudonymised_documents",
        "--source",
        sample,
        "--save-to",
        output,
        "--show",
        "0",
    ]
    assert cli.main(arguments, discover_jobs(queries)) == 0
    assert spark.read.parquet(output).count() == len(docs)
