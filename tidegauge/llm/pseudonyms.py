"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each valid value is mapped through a keyed permutation of its format. The mapping is one-to-one and
deterministic across documents, tasks and runs, and needs no lookup table or shuffle. Anyone with
the key can reverse it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tidegauge.llm.batches import sliced_udf, struct_array
from tidegauge.llm.feistel import Permutation
from tidegauge.llm.frames import sanitise_utf8, with_fields
from tidegauge.llm.personal_formats import PII_FORMATS, PII_KINDS, PiiFormat

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "length": pa.int64()})
)
_RESULT_SCHEMA = (
    "text STRING, pii_spans ARRAY<STRUCT<kind: STRING, start: BIGINT, length: BIGINT>>"
)


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS, undo: bool = False
) -> DataFrame:
    """Pseudonymise PII in ``text`` and add ``pii_spans`` (kind, start, length per pseudonym).

    Span offsets are zero-based and measured in code points of the output text. Values that fail
    validation, such as an impossible date or an IBAN with wrong check digits, are left unchanged.
    A 16-digit sequence that is not a valid card number has kind ``account``. ``undo`` restores the
    original values, although dates may differ in leading zeros or month abbreviation.

    Null text stays null and has no spans. Rows are processed independently, other columns pass
    through, and an existing ``pii_spans`` column is overwritten.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    if unknown := set(kinds) - set(PII_KINDS):
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown)}")
    formats = [
        (fmt, Permutation(key, fmt.kind, undo))
        for fmt in PII_FORMATS
        if fmt.kind in kinds
    ]

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        rewritten = [None] * len(texts)
        spans = [[] for _ in range(len(texts))]
        for row_idx, candidates in _find_candidate_formats(texts, formats).items():
            rewritten[row_idx], spans[row_idx] = _replace_pii(
                texts[row_idx].as_py(), candidates
            )
        return struct_array(
            {
                "text": pc.coalesce(pa.array(rewritten, texts.type), texts),
                "pii_spans": pa.array(spans, _SPANS_TYPE),
            }
        )

    return with_fields(
        docs, sliced_udf(pseudonymise_batch, _RESULT_SCHEMA)(sanitise_utf8())
    )


def pseudonymise_in_place(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise ``text`` without adding columns, adjusting ``n_chars`` if present."""
    rewritten = pseudonymise(docs.select("text", struct("*").alias("row")), key)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("row.text"), lit(0))
        row = row.withField("n_chars", col("row.n_chars") + length_delta)
    return rewritten.select(row.alias("row")).select("row.*")


def _find_candidate_formats(
    texts: pa.Array, formats: Sequence[tuple[PiiFormat, Permutation]]
) -> dict[int, list[tuple[PiiFormat, Permutation]]]:
    """Map row indices to candidate PII formats using a vectorised, linear-time regex prefilter."""
    patterns = [f"{fmt.lead}(?:{fmt.value})" for fmt, _ in formats]
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(patterns))
    )
    matched_texts = texts.take(row_indices)
    candidates = defaultdict(list)
    for entry, pattern in zip(formats, patterns):
        for row_idx in row_indices.filter(
            pc.match_substring_regex(matched_texts, pattern)
        ).to_pylist():
            candidates[row_idx].append(entry)
    return candidates


def _replace_pii(
    text: str, formats: Sequence[tuple[PiiFormat, Permutation]]
) -> tuple[str, list[tuple[str, int, int]]]:
    replacements = []
    masked_text = text
    for fmt, permutation in formats:

        def record_and_mask(match: re.Match) -> str:
            pseudonym = fmt.rewrite(match[2], permutation)
            if pseudonym is None:
                return match[0]
            replacements.append((*match.span(2), fmt.kind, pseudonym))
            return match[1] + "\0" * len(match[2])

        pattern = f"{fmt.before}({fmt.lead})({fmt.value}){fmt.after}"
        masked_text = re.sub(pattern, record_and_mask, masked_text)
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, pseudonym in sorted(replacements):
        parts += [text[cursor:start], pseudonym]
        spans.append((kind, start + shift, len(pseudonym)))
        cursor = stop
        shift = shift + len(pseudonym) - (stop - start)
    return "".join(parts) + text[cursor:], spans
