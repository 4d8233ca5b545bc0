"""The declaration of a stored table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date, trunc
from pyspark.sql.types import DataType, StructField, StructType


class SchemaError(ValueError):
    """Rows or files are not what their table declares."""


def described_field(name: str, data_type: DataType, description: str) -> StructField:
    """A column whose description is stored with the data."""
    return StructField(name, data_type, metadata={"comment": description})


@dataclass(frozen=True)
class Table:
    """A stored table: what it holds, its typed and described columns, and how it is laid out.

    ``key`` identifies a row. The table is partitioned by the ``grain`` of ``date_column``, if it
    has one, and into ``buckets`` by the hash of ``series``, if it has any. A write shuffles each
    partition's rows together if they are to be ``gathered``; otherwise every task writes its own
    share of each. ``newest_first`` is the order of a series' lines in a CSV export, which
    shuffles the rows by series unless they come ``pregrouped``, each series whole in one task.
    """

    name: str
    description: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ("series", "close_date")
    date_column: str | None = "close_date"
    grain: Literal["day", "month", "quarter", "year"] | None = None
    buckets: int = 0
    gathered: bool = True
    newest_first: bool = False
    pregrouped: bool = False

    @property
    def schema(self) -> StructType:
        """The columns with their types and descriptions."""
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        """The column names, in stored order."""
        return [field.name for field in self.fields]

    @property
    def partition_columns(self) -> list[str]:
        """The columns that ``with_partition`` adds."""
        return [
            name
            for name, used in (("period", self.grain), ("bucket", self.buckets))
            if used
        ]

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the ``period`` and the ``bucket`` of each row, as far as the table has them."""
        values = {"period": self.period, "bucket": self.bucket}
        return rows.withColumns(
            {name: values[name]() for name in self.partition_columns}
        )

    def bucket(self) -> Column:
        """The bucket that holds a row's series."""
        return expr(f"int(pmod(xxhash64(series), {self.buckets}))")

    def period(self, day: Column | None = None) -> Column:
        """The first day of the partition that holds ``day``, by default a row's own date."""
        day = to_date(self.date_column if day is None else day)
        return day if self.grain == "day" else trunc(day, self.grain)

    def project(self, rows: DataFrame) -> DataFrame:
        """Keep the declared columns of ``rows``, all of which it must have."""
        present = set(rows.columns)
        missing = [name for name in self.columns if name not in present]
        if missing:
            raise SchemaError(f"Rows for table {self.name} lack: {', '.join(missing)}")
        return rows.selectExpr(*self.columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Keep the declared columns of ``rows``, cast to their types and described."""
        return self.project(rows).select(*map(_cast_to_field, self.fields))


def _cast_to_field(field: StructField) -> Column:
    typed = expr(f"CAST({field.name} AS {field.dataType.simpleString()})")
    return typed.alias(field.name, metadata=field.metadata)
