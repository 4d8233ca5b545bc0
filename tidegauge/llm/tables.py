"""Readers for the corpus tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources.inputs import Inputs, Source, repartition_if_small


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the raw ``documents``, ``embeddings`` or ``conversations`` table."""
    inputs = Inputs.of(source)
    if name in inputs.readers:
        return inputs.readers[name]()
    return spark.read.parquet(inputs.path(name))


def read_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read the documents, repartitioning if there are too few input files to use every core."""
    return repartition_if_small(read_table(spark, source, "documents"), "doc_id")
