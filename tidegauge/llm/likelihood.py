"""Document likelihood under an n-gram model trained on the corpus itself.

The model keeps every n-gram of every training text, so it grows with the corpus and is never
collected or broadcast. Instead, documents are hash-partitioned into blocks of bounded size. Each
block looks up the corpus-wide counts of its own n-grams (``ngrams``), builds the part of the
backoff automaton reachable from its texts (``automaton``), and scores them in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tidegauge.llm.automaton import Automaton, Smoothing
from tidegauge.llm.batches import iter_slices, sliced_udf
from tidegauge.llm.frames import text_or_empty
from tidegauge.llm.ngrams import (
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    TokenBlock,
    answer_requests,
    read_replies,
    tally_requests,
)

_SCORES_SCHEMA = (
    "doc_id BIGINT, training BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
    "unigram_score DOUBLE, score DOUBLE"
)

# Per-row overhead, in addition to the text, used when sizing blocks.
_ROW_BYTES = 32


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the ``text`` of every row.

    Text is split on ASCII whitespace, A-Z are lowercased, and an end token is appended. Each output
    row has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10
    probabilities ``unigram_score`` and ``score``, ``perplexity`` and ``train_tokens``. A task needs
    about 30 times ``block_bytes`` of memory; the block size does not affect the results.

    Null or empty text has only the end token, and a null ``is_training`` is treated as false.
    Duplicate rows and rows with null IDs are counted and scored once per occurrence. With no
    training data, every token is unknown and every score is 0. Other columns are ignored.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"),
        coalesce(is_training, lit(False)).alias("training"),
        text_or_empty().alias("text"),
    )
    total_bytes = texts_df.select(
        F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    train_tokens, vocab_size = _count_total_and_distinct_tokens(
        texts_df.filter("training"), n_blocks, block_bytes
    )
    smoothed_total = train_tokens + 0.5 * (vocab_size + 1)

    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_block(rows, smoothing.order).requests(
            rows["block"][0].as_py(), n_blocks
        )

    def score_block(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _build_block(rows, smoothing.order)
        counts = read_replies(replies, smoothing.order)
        automaton = Automaton(block, counts, smoothed_total, smoothing)
        starts = block.bounds[:-1]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "training": rows["training"],
                "n_tokens": np.diff(block.bounds),
                "n_known": np.add.reduceat((counts[0] > 0)[block.tokens], starts),
                "unigram_score": np.add.reduceat(
                    automaton.root_weights[block.tokens], starts
                ),
                "score": np.add.reduceat(automaton.traverse(block.tokens), starts),
            }
        )

    # Assign blocks by content hash so that a recomputed block contains the same rows.
    docs_by_block = texts_df.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block"),
        "doc_id",
        "training",
        sliced_udf(_compress, "BINARY")("text").alias("compressed"),
    ).groupBy("block")
    requests_df = docs_by_block.applyInArrow(build_requests, REQUEST_SCHEMA)
    replies_df = requests_df.groupBy("length", "shard").applyInArrow(
        answer_requests, REPLY_SCHEMA
    )
    scores_df = docs_by_block.cogroup(replies_df.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    return scores_df.select(
        "*",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
    )


def _count_total_and_distinct_tokens(
    texts: DataFrame, n_shards: int, block_bytes: int
) -> tuple[int, int]:
    """Return the total and distinct token counts of ``texts``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (chunk,) in iter_slices(batch["text"], budget=block_bytes):
                block = TokenBlock(chunk, np.ones(len(chunk), np.bool_), order=1)
                yield from block.requests(0, n_shards).to_batches()

    counts_df = texts.select("text").mapInArrow(count_words, REQUEST_SCHEMA)
    shard_totals_df = counts_df.groupBy("shard").applyInArrow(
        tally_requests, "tokens BIGINT, types BIGINT"
    )
    n_tokens, n_distinct = shard_totals_df.select(
        F.sum("tokens"), F.sum("types")
    ).first()
    return n_tokens or 0, n_distinct or 0


def _compress(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(map(compressor.compress, texts.cast(pa.large_binary()).to_pylist()))


def _build_block(rows: pa.Table, order: int) -> TokenBlock:
    texts = map(zstandard.ZstdDecompressor().decompress, rows["compressed"].to_pylist())
    return TokenBlock(
        pa.array(texts, pa.large_string()), rows["training"].to_numpy(), order
    )
