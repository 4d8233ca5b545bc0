"""Test the corpus pipeline, running each stage on the previous stage's output."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import to_multiset
from tidegauge.llm.frames import materialise
from tidegauge.llm.tokens import get_vocabulary_path

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING"

# The texts and the email address are synthetic test data.
SAMPLE_TEXT = " ".join(
    f"the {animal} saw {n} birds" for n in range(20) for animal in ("cat", "dog")
)
EMAIL_ADDRESS = "sam.roe@example.com"


def test_each_stage_produces_expected_output(spark):
    texts = {
        1: SAMPLE_TEXT,
        2: SAMPLE_TEXT.upper(),
        3: f"{SAMPLE_TEXT} at last",
        4: f"write to {EMAIL_ADDRESS} about the birds",
        5: "1234 !!",
        6: None,
        7: "",
        8: "the dog " * 50_000,
        None: "the cat without a number",
    }
    rows = [
        (i, text, "en", "web", text and len(text) or 0, "extra")
        for i, text in texts.items()
    ]
    rows += [rows[0], (9, "the birds saw", None, None, None, None)]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        docs_df = materialise(stage(spark, docs_df, "unused"))
        outputs.append(docs_df.collect())
    identified, deduplicated, pseudonymised, pieces = outputs

    assert to_multiset(identified) == to_multiset(
        row for row in rows if row[0] not in (5, 6, 7)
    )
    assert to_multiset(deduplicated) == to_multiset(
        {row for row in rows if row[0] in (1, 4, 8, 9, None)}
    )
    (changed,) = set(pseudonymised) - set(deduplicated)
    assert (changed.doc_id, len(pseudonymised)) == (4, len(deduplicated))
    assert EMAIL_ADDRESS not in changed.text and changed.n_chars == len(changed.text)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    for doc in pseudonymised:
        doc_pieces = sorted(
            (piece.start, piece.ids) for piece in pieces if piece.doc_id == doc.doc_id
        )
        ids = np.frombuffer(b"".join(part for _, part in doc_pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text).ids, 1]


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
