"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known n-grams. A text's score is the sum
of its word scores (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    log10,
    row_number,
    struct,
    xxhash64,
)

from tidegauge.llm.batches import (
    flatten_code_points,
    expand_ranges,
    iter_slices,
    sliced_udf,
    struct_array,
)
from tidegauge.llm.frames import text_or_empty, with_fields, with_group_aggregates
from tidegauge.llm.words import (
    DictionaryEncodedWords,
    extend_hashes,
    hash_words,
    dictionary_encode_words,
)
from tidegauge.session import broadcast_if_small, checkpoint

UNDETERMINED = "und"

# N-gram lengths in the order they are tried. Zero means the whole word.
_BACKOFF_ORDER = (0, 5, 4, 3, 2, 1)

# Log10 penalty for a feature unseen in a language, relative to the model's rarest feature.
_PENALTY = 0.5

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())


class LanguageModel(NamedTuple):
    """Per-language log10 frequencies of hashed words and n-grams.

    Frequencies are stored as gains over the score of an unseen feature. The entries for
    ``features[i]`` are the slice ``bounds[i]:bounds[i + 1]`` of ``speakers`` (indices into
    ``languages``) and ``gains``. Languages are sorted by entry count, descending.
    """

    languages: list[str]
    features: np.ndarray
    bounds: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 2000, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows with no label or no letters add no features.

    Up to ``texts_per_language`` distinct texts per language are sampled by hash and read in full.
    The model keeps the ``max_entries`` highest relative frequencies, at up to 28 bytes each, which
    bounds the amount of data collected and broadcast.
    """
    features = _sample_per_language(labelled_df, texts_per_language).mapInArrow(
        _count_features, "lang STRING, length INT, feature BIGINT, count BIGINT"
    )
    counts_df = features.groupBy("lang", "length", "feature").agg(
        F.sum("count").alias("n")
    )
    entries = (
        with_group_aggregates(
            checkpoint(counts_df), ["lang", "length"], F.sum("n").alias("total")
        )
        .select("feature", "lang", log10(col("n") / col("total")).alias("frequency"))
        .orderBy(desc("frequency"), "feature", "lang")
        .limit(max_entries)
        .toArrow()
        .sort_by([("feature", "ascending"), ("lang", "ascending")])
    )
    entry_counts = {
        row["values"]: row["counts"]
        for row in pc.value_counts(entries["lang"]).to_pylist()
    }
    languages = sorted(entry_counts, key=lambda lang: (-entry_counts[lang], lang))
    features, starts = np.unique(entries["feature"].to_numpy(), return_index=True)
    frequencies = entries["frequency"].to_numpy()
    return LanguageModel(
        languages,
        features,
        np.append(starts, len(entries)),
        pc.index_in(
            entries["lang"], pa.array(languages, entries["lang"].type)
        ).to_numpy(),
        frequencies - frequencies.min(initial=0) + _PENALTY,
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, computed from the full ``text``.

    The score is the language's posterior probability times the fraction of words with a known
    feature, so text in an unknown script scores 0. Ties go to the language listed first. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Rows
    are scored independently, and other columns pass through unchanged.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        return _predict_language(LanguageModel(*broadcast_model.value), texts)

    predict_udf = sliced_udf(predict_batch, "lang_pred STRING, score DOUBLE")
    return with_fields(docs_df, predict_udf(text_or_empty()))


def filter_identified_documents(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Return the rows, unchanged, whose language score is positive and at least ``min_score``.

    An empty model cannot identify languages, so it only drops texts that have no letters.
    """
    if not model.languages:
        return docs_df.filter(text_or_empty().rlike(r"\p{L}"))
    scored_df = identify_language(
        docs_df.select("text", struct("*").alias("row")), model
    )
    return scored_df.filter((col("score") >= min_score) & (col("score") > 0)).select(
        "row.*"
    )


def _sample_per_language(labelled_df: DataFrame, limit: int) -> DataFrame:
    texts_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts_df = texts_df.filter(col("lang").isNotNull()).withColumn(
        "lot", xxhash64("text")
    )
    counts_df = checkpoint(
        texts_df.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
    )
    # Downsample to about twice the limit first, so a dominant language does not skew one task.
    sampled_df = texts_df.join(broadcast_if_small(counts_df), "lang").filter(
        (col("lot") / 2.0**64 + 0.5) * col("texts") <= 2 * limit + 20
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked_df = sampled_df.dropDuplicates(["lang", "lot"]).withColumn("rank", rank)
    n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    return (
        ranked_df.filter(col("rank") <= limit)
        .repartition(n_partitions, "lot")
        .select("lang", "text")
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for (texts,) in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                tokens = dictionary_encode_words(texts, _ASCII_NON_LETTERS)
                words, token_idx = _extract_words(tokens)
                word_counts = np.bincount(tokens.codes)[token_idx]
                for length in _BACKOFF_ORDER:
                    hashes, word_idx = _hash_ngrams(words, length)
                    features, codes = np.unique(hashes, return_inverse=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(features)),
                            "length": np.full(len(features), length, np.int32),
                            "feature": features,
                            "count": np.bincount(codes, word_counts[word_idx]).astype(
                                np.int64
                            ),
                        }
                    )


def _predict_language(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return struct_array(
            {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
        )
    tokens = dictionary_encode_words(texts, _ASCII_NON_LETTERS)
    words, token_idx = _extract_words(tokens)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        token_sums = np.bincount(token_idx, values, len(tokens.vocabulary))
        return np.bincount(text_idx, token_sums[tokens.codes], len(texts))

    gains = _compute_word_gains(model, words)
    totals = np.column_stack([sum_per_text(column) for column in gains.T])
    posterior = 1 / np.power(10.0, totals - totals.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    n_words = sum_per_text(np.ones(len(words)))
    n_known = sum_per_text(gains.any(axis=1))
    predictions = np.array(model.languages, object)[totals.argmax(axis=1)]
    return struct_array(
        {
            "lang_pred": np.where(n_words > 0, predictions, UNDETERMINED),
            "score": posterior * n_known / np.maximum(n_words, 1),
        }
    )


def _compute_word_gains(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return the mean gain of each word's longest known features, per language."""
    n_languages = len(model.languages)
    gains = np.zeros((len(words), n_languages))
    pending = np.arange(len(words))
    for length in _BACKOFF_ORDER:
        hashes, word_idx = _hash_ngrams(words.take(pending), length)
        feature_idx = np.searchsorted(model.features, hashes)
        is_known = model.features.take(feature_idx, mode="clip") == hashes
        feature_idx = feature_idx[is_known]
        word_idx = word_idx[is_known]
        entry_idx, match_idx = expand_ranges(
            model.bounds[feature_idx],
            model.bounds[feature_idx + 1] - model.bounds[feature_idx],
        )
        flat_idx = word_idx[match_idx] * n_languages + model.speakers[entry_idx]
        sums = np.bincount(
            flat_idx, model.gains[entry_idx], len(pending) * n_languages
        ).reshape(-1, n_languages)
        match_counts = np.bincount(word_idx, minlength=len(pending))
        gains[pending] = sums / np.maximum(match_counts, 1)[:, None]
        pending = pending[match_counts == 0]
    return gains


def _extract_words(tokens: DictionaryEncodedWords) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in the distinct tokens, and each word's source token index."""
    lowercased = pc.utf8_lower(tokens.vocabulary.cast(pa.string()))
    parts = pc.split_pattern_regex(lowercased, r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(parts.flatten(), r"\pL")
    return (
        parts.flatten().filter(is_word),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their word indices. Words are space-padded if ``length > 1``."""
    if not length:
        return hash_words(words).view(np.int64), np.arange(len(words))
    padding = " " if length > 1 else ""
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise(padding, words, padding, "")
    )
    starts, word_idx = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(length):
        hashes = extend_hashes(hashes, code_points[starts + i])
    return hashes.view(np.int64), word_idx
