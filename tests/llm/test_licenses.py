"""Test license span detection against a brute-force search and hand-computed results."""

import random

import pytest

from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    make_rows_with_edge_cases,
    tokenize_words,
)
from tidegauge.llm.license_templates import COMMON_NAMES, NOTICES, Template
from tidegauge.llm.licenses import scan_licenses

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_expected_spans(text):
    words = tokenize_words(text, WORD_PATTERN)
    names = [
        (tokenize_words(name.text, WORD_PATTERN), name.label) for name in COMMON_NAMES
    ]
    return tuple(
        (start, start + len(name), label)
        for start in range(len(words))
        for name, label in names
        if words[start : start + len(name)] == name
    )


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(5)
    parts = "gnu general public license Apache CC by MIT mİt byé".split()
    parts += ["GNU general", "public License"]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", "-", "_", ".\n", " "])
            for _ in range(n)
        )
        for n in (*range(40, 0, -1), 20_000)
    ]
    rows = make_rows_with_edge_cases(
        [*texts, "cc by cc by cc by", "gnu general public", "mit"]
    )
    rows.append((0, "another text under the same id: mit license"))
    result_df = scan_licenses(
        documents(spark, rows, ["words", "spans", "row", "k"]), COMMON_NAMES
    )
    assert to_multiset(
        (row.doc_id, row.n_words, tuple((s.start, s.stop, s.label) for s in row.spans))
        for row in result_df.collect()
    ) == to_multiset(
        (doc_id, len(tokenize_words(text, WORD_PATTERN)), find_expected_spans(text))
        for doc_id, text in rows
    )


def test_notice_matching_tolerates_insertions_and_deletions(spark):
    notice = tokenize_words(NOTICES[0].text, WORD_PATTERN)
    filler = generate_words("lead", 30)
    notice_len = len(notice)
    variants = [
        notice,
        [*notice[:8], "inserted", "words", *notice[8:16], "more", *notice[16:]],
        notice[:9] + notice[11:],
        notice * 2,
        notice[: notice_len // 2],
        notice[notice_len // 2 :] + notice[: notice_len // 2],
    ]
    docs_df = documents(
        spark, enumerate(" ".join(filler + words + filler) for words in variants)
    )
    spans = [
        [(span.label, span.start, span.stop, span.score) for span in row.spans]
        for row in sorted(scan_licenses(docs_df).collect())
    ]
    assert spans == [
        [("mit", 30, 30 + notice_len, 1.0)],
        [("mit", 30, 33 + notice_len, notice_len / (notice_len + 3))],
        [("mit", 30, 28 + notice_len, (notice_len - 2) / notice_len)],
        [
            ("mit", 30, 30 + notice_len, 1.0),
            ("mit", 30 + notice_len, 30 + 2 * notice_len, 1.0),
        ],
        [],
        [],
    ]


def test_scan_scales_to_long_text_of_repeated_license_names(spark):
    result_df = scan_licenses(documents(spark, [(0, "MIT License " * 100_000)]))
    assert result_df.selectExpr("n_words", "size(spans)").collect() == [
        (200_000, 100_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(documents(spark, []), [Template("none", "--")])
