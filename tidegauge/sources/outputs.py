"""Resolve a job's ``output`` argument to a store."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidegauge.session import new_scratch_path
from tidegauge.sources.csv_store import CsvStore
from tidegauge.sources.store import Store
from tidegauge.sources.warehouse import Warehouse

Output = str | Store | None


def open_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    """Open the Parquet warehouse at ``folder``, defaulting to a new shared scratch path."""
    return Warehouse(spark, folder or new_scratch_path(spark))


def open_csv_store(spark: SparkSession, folder: str | None) -> CsvStore:
    """Open the CSV store at ``folder``, defaulting to a new shared scratch path."""
    return CsvStore(spark, folder or new_scratch_path(spark))


def open_store(spark: SparkSession, output: Output) -> Store:
    """Return ``output`` if it is a store; otherwise open it as a Parquet warehouse."""
    return output if isinstance(output, Store) else open_warehouse(spark, output)
