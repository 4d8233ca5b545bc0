"""Queries that run each corpus operator on a full source table with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
)

from tidegauge.llm import byte_bpe
from tidegauge.llm.embedding_duplicates import group_embedding_duplicates
from tidegauge.llm.language import fit_language_model, identify_language
from tidegauge.llm.license_templates import COMMON_NAMES
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.likelihood import score_documents
from tidegauge.llm.minhash import MinHash
from tidegauge.llm.near_duplicates import group_near_duplicates
from tidegauge.llm.packing import pack_documents
from tidegauge.llm.pseudonyms import pseudonymise
from tidegauge.llm.tables import read_documents, read_table
from tidegauge.llm.tokens import get_vocabulary_path
from tidegauge.sources.inputs import Source

log = logging.getLogger(__name__)

PSEUDONYM_KEY_CONF = "spark.tidegauge.pseudonym.secret"
EOS_TOKEN_ID = 1


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the licenses mentioned or quoted in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe matches of the four
    common license names. ``labels`` and ``score`` (the highest span score, or 0 if there are no
    spans) also cover other license names and reworded notices.
    """
    common_spans = F.filter("spans", lambda span: span["template"] < len(COMMON_NAMES))
    return scan_licenses(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        size(common_spans).cast("bigint").alias("n_base"),
        array_min(common_spans["start"]).alias("first_word"),
        array_max(common_spans["start"]).alias("last_word"),
        _concat_distinct(common_spans["label"]).alias("base_labels"),
        _concat_distinct(col("spans.label")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return group_near_duplicates(read_documents(spark, source), MinHash(threshold=0.85))


def token_round_trip(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary and hash both results."""
    ranks = byte_bpe.read_ranks(
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    model = byte_bpe.serialise_model(ranks)
    return byte_bpe.round_trip(read_documents(spark, source), model).select(
        "doc_id",
        expr("length(ids) DIV 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document chunk packed into 2,048-token sequences."""
    chunks = pack_for_training(read_documents(spark, source), tokenizer_dir)
    return chunks.drop("ids")


def pseudonymised_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's pseudonymised text, replacement count and PII kinds."""
    return pseudonymise(read_documents(spark, source), get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        size("pii_spans").cast("bigint").alias("n_replaced"),
        _concat_distinct(col("pii_spans.kind")).alias("kinds"),
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, source).select(
        "doc_id", "text", "lang", _is_held_out(0)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit with a 20% holdout.

    ``base_score`` is the equivalent score under the unigram backoff model.
    """
    return score_documents(read_documents(spark, source), ~_is_held_out(1)).selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def near_duplicate_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each embedding's neighbour count and duplicate group at cosine similarity >= 0.9."""
    return group_embedding_duplicates(
        read_table(spark, source, "embeddings"), threshold=0.9
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the production tokenizer and add a checksum of each chunk's token IDs."""
    chunks = pack_documents(
        docs, get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from ``PSEUDONYM_KEY_CONF``, with an insecure default for trial runs only."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_CONF
        )
    return (key or "public key for trial runs").encode()


def _is_held_out(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % 5 == fold).alias("held_out")


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
