"""The storage interface that jobs use to read and write tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.session import cached
from tidegauge.sources.schema import Table


class Store(ABC):
    """A namespace of declared tables, each stored in ``<root>/<table name>``.

    Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def folder(self, table: Table) -> str:
        """Return the directory path of ``table``."""
        return f"{self.root}/{table.name}"

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether a write to ``table`` has ever completed."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append all rows of ``df`` to ``table``."""

    @contextmanager
    def tallying(
        self, table: Table, aggregates: Sequence[str]
    ) -> Iterator[dict[str, object]]:
        """Yield a dict that receives SQL ``aggregates`` over ``table`` as of context exit.

        The dict stays empty unless the store can compute them solely from writes in the context.
        """
        yield {}

    def find(self, table: Table) -> DataFrame | None:
        """Read ``table``, or return None if it has never been written."""
        return self.read(table) if self.exists(table) else None

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Read rows dated on or after ``start_date``, pruning any older partitions."""
        return self.read(table).filter(f"{table.date_column} >= DATE '{start_date}'")

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored rows whose dates appear in ``df``. Other rows may be included."""
        return self.read(table)

    def rebuild(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back."""
        self.replace(table, df)
        return self.read(table)

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Idempotently append the rows whose keys are not already in ``table``.

        Keys must be unique within ``df``, and a given key must always have the same date.
        """
        if not self.exists(table):
            self.replace(table, df)
            return
        with cached(table.project(df)) as incoming_df:
            existing_df = self.read_around(table, incoming_df)
            self.append(
                table, incoming_df.join(existing_df, list(table.key), "left_anti")
            )
