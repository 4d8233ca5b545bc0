"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory,
and processes the full output of the previous stage. All stages except the last preserve the
columns of ``docs``, including extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.llm.frames import materialise
from tidegauge.llm.language import fit_language_model, filter_identified_documents
from tidegauge.llm.near_duplicates import drop_near_duplicates
from tidegauge.llm.pseudonyms import pseudonymise_in_place
from tidegauge.llm.queries import pack_for_training, get_pseudonym_key
from tidegauge.llm.tables import read_documents


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop texts in no known language.

    Null texts and texts with no letters are also dropped. A missing or incorrect label does not
    cause a text to be dropped.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Exact duplicate rows are kept once. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, and null texts remain null."""
    return pseudonymise_in_place(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 2,048-token sequences; return one row per chunk with its ids.

    A null or empty text produces only the end-of-text token id.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
