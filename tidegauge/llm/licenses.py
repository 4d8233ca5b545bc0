"""Detect license names and notices in documents using diagonal voting.

Each document's word k-grams are joined to their positions in the templates. A match votes for a
diagonal (document position minus template position), which is the implied start of the template.
Inserting or deleting a word shifts later votes to a neighbouring diagonal, so neighbours are
merged. The words around each diagonal with enough votes are then aligned with the template to
verify the span. Only votes are shuffled, never full documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidegauge.llm.batches import sliced_udf, struct_array
from tidegauge.llm.frames import text_or_empty, with_fields
from tidegauge.llm.license_templates import TEMPLATES, Template
from tidegauge.llm.words import tokenize_words

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Template positions are broadcast, so cap their total number.
MAX_TEMPLATE_WORDS = 1_000_000

_MAX_NGRAM_SIZE = 3
_DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def scan_licenses(
    docs_df: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan ``text`` for licenses and return ``doc_id``, ``n_words`` and verified ``spans`` per row.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. Each span holds a
    zero-based word range from ``start`` (inclusive) to ``stop`` (exclusive), its ``template`` index
    in ``templates``, that template's ``label``, and a ``score``. The score is the number of words
    matched in order, divided by the length of the span or template, whichever is longer. Spans are
    sorted by those fields and may overlap.

    Null or empty text has no words and no spans. Rows with duplicate or null IDs each get the
    result for their own text. Other columns are ignored.
    """
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    span = struct("start", "stop", "template", "label", "score")
    spans_df = (
        _verify_candidates(
            _merge_diagonals(_count_diagonal_votes(texts_df, templates)), templates
        )
        .groupBy(struct(*_DOC_KEY_COLUMNS).alias("row"))
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    n_words = sliced_udf(_count_words, "BIGINT")("text")
    return (
        texts_df.select(
            struct(*_DOC_KEY_COLUMNS).alias("row"), n_words.alias("n_words")
        )
        .join(spans_df, "row", "left")
        .select("row.doc_id", "n_words", coalesce("spans", array()).alias("spans"))
    )


def _count_diagonal_votes(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Count ``votes`` per diagonal and attach the surrounding document words as ``context``."""
    ngram_sizes = sorted({_choose_ngram_size(template) for template in templates})
    words_df = texts.select(
        *_DOC_KEY_COLUMNS, sliced_udf(_split, "ARRAY<STRING>")("text").alias("words")
    )
    ngrams_df = _explode_ngrams(
        words_df.withColumn("k", explode(lit(ngram_sizes).cast("array<int>")))
    )
    template_ngrams_df = _explode_ngrams(
        _create_templates_df(texts.sparkSession, templates)
    ).select(
        "gram", "template", "slack", "quorum", "length", col("position").alias("offset")
    )
    votes_df = (
        ngrams_df.join(broadcast(template_ngrams_df), "gram")
        .withColumn("diagonal", expr("position - offset"))
        .withColumn("origin", expr("greatest(diagonal - slack, 0)"))
    )
    # Slice the context before aggregating, or every vote would carry the document's full word array.
    context_expr = "struct(array_join(slice(words, origin + 1, length + 2 * slack), ' ') AS context)"
    return (
        with_fields(votes_df, expr(context_expr))
        .groupBy(*_DOC_KEY_COLUMNS, "template", "slack", "quorum", "diagonal", "origin")
        .agg(
            size(collect_set("offset")).alias("votes"),
            F.first("context").alias("context"),
        )
    )


def _merge_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Return the top-voted diagonal of each band whose total votes reach ``quorum``.

    Consecutive diagonals share a band if they are at most ``slack`` apart, which is the number of
    word insertions or deletions the template allows.
    """
    window = Window.partitionBy(*_DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("slack")
    return (
        diagonals_df.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
        .groupBy(*_DOC_KEY_COLUMNS, "template", "quorum", "band")
        .agg(
            F.sum("votes").alias("votes"),
            expr("max(struct(votes, origin, context)) AS best"),
        )
        .filter("votes >= quorum")
        .select(*_DOC_KEY_COLUMNS, "template", "best.origin", "best.context")
    )


def _verify_candidates(
    candidates_df: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    words_by_template = [_words(template) for template in templates]

    def align_batch(
        template_ids: pa.Array, offsets: pa.Array, contexts: pa.Array
    ) -> pa.Array:
        spans = []
        for template_id, offset, context in zip(
            *(c.to_pylist() for c in (template_ids, offsets, contexts))
        ):
            start, stop, score = _find_best_span(
                words_by_template[template_id], context.split(" ")
            )
            label, _, min_score = templates[template_id]
            spans.append(
                (offset + start, offset + stop, label, score, score >= min_score)
            )
        return struct_array(
            dict(zip(("start", "stop", "label", "score", "holds"), zip(*spans)))
        )

    result_schema = (
        "start BIGINT, stop BIGINT, label STRING, score DOUBLE, holds BOOLEAN"
    )
    alignment = sliced_udf(align_batch, result_schema)("template", "origin", "context")
    return with_fields(candidates_df, alignment).filter("holds")


def _find_best_span(
    template_words: list[str], context: list[str]
) -> tuple[int, int, float]:
    """Return ``(start, stop, score)`` for the highest-scoring run of matching blocks."""
    blocks = SequenceMatcher(
        None, template_words, context, autojunk=False
    ).get_matching_blocks()[:-1]
    best_span = (0, 0, 0.0)
    for i, first in enumerate(blocks):
        n_matched = 0
        for last in blocks[i:]:
            n_matched += last.size
            score = n_matched / max(len(template_words), last.b + last.size - first.b)
            if score > best_span[2]:
                best_span = (first.b, last.b + last.size, score)
    return best_span


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``k``-gram, with its start ``position`` and hash."""

    def get_word(offset: int) -> Column:
        return when(col("k") > offset, get("words", col("position") + offset))

    return (
        df.select("*", posexplode_outer("words").alias("position", "word"))
        .filter("position + k <= size(words)")
        .withColumn("gram", xxhash64("k", *map(get_word, range(_MAX_NGRAM_SIZE))))
    )


def _create_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = _words(template)
        k = _choose_ngram_size(template)
        rows.append(
            (
                template_id,
                words,
                len(words),
                k,
                _max_edits(template),
                _min_votes(template, k),
            )
        )
    if sum(length for _, _, length, *_ in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_WORDS:,} words in all."
        )
    schema = (
        "template INT, words ARRAY<STRING>, length INT, k INT, slack INT, quorum INT"
    )
    return spark.createDataFrame(rows, schema).coalesce(1)


def _split(texts: pa.Array) -> pa.Array:
    return tokenize_words(texts, _SEPARATORS)


def _count_words(texts: pa.Array) -> pa.Array:
    return pc.list_value_length(_split(texts))


def _words(template: Template) -> list[str]:
    words = _split(pa.array([template.text]))[0].as_py()
    if not words or not 0.5 < template.min_score <= 1:
        raise ValueError(
            f"A template needs words and a least score in (0.5, 1]: {template}"
        )
    return words


def _max_edits(template: Template) -> int:
    """Return the maximum number of word edits a span can have and still match the template."""
    return math.floor(len(_words(template)) * (1 / template.min_score - 1) + 1e-9)


def _min_votes(template: Template, k: int) -> int:
    """Return a lower bound on a matching span's votes; each edit affects at most ``k`` k-grams."""
    return len(_words(template)) - k + 1 - k * _max_edits(template)


def _choose_ngram_size(template: Template) -> int:
    return max(k for k in range(1, _MAX_NGRAM_SIZE + 1) if _min_votes(template, k) > 0)
