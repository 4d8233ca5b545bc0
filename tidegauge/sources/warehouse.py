"""Parquet tables with atomic overwrites, so an interrupted job never leaves a partial replacement.

Spark's overwrite mode clears a directory before writing and cannot read from the directory it
overwrites. New data is therefore written to an inactive location, and a small metadata record is
updated once the write completes. The next write reuses the location that became inactive::

    <root>/<table>/_table.*.json                    descriptions and the active file layout
    <root>/<table>/<a|b>/                           a replace alternates between the two directories
    <root>/<table>/<a|b>/copy=<0|1>/<partition>/    a merge alternates a partition's two copies

A partition is ``period=<date>``, ``bucket=<number>`` or both, depending on the table definition.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, IntegerType

from tidegauge.session import cached, observe_metrics
from tidegauge.sources import catalog
from tidegauge.sources.files import Bookmark, PersistentDateSet, Record
from tidegauge.sources.schema import SchemaError, Table
from tidegauge.sources.store import Store

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN_TYPES = {
    "copy": IntegerType(),
    "period": DateType(),
    "bucket": IntegerType(),
}


class _TableLayout(NamedTuple):
    """A table's active directory (``side``) and the partitions whose active copy is 1, not 0."""

    side: str
    flipped: frozenset[str] = frozenset()

    def live_copy(self, table: Table) -> str:
        """Return a SQL expression for the active copy number of a row's partition."""
        return f"int({_build_partition_filter(table, self.flipped)})"


class _AggregateCache(NamedTuple):
    """The aggregate expressions requested for a table, and their cached values while valid."""

    aggregates: Sequence[str]
    values: dict[str, object]


class Warehouse(Store):
    """The Parquet store that jobs use by default."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._tallies: dict[str, _AggregateCache] = {}

    def exists(self, table: Table) -> bool:
        return self._layout(table) is not None

    def read(self, table: Table) -> DataFrame:
        return self._scan(table).drop(*_PARTITION_COLUMN_TYPES)

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        start = expr(f"DATE '{start_date}'")
        df = self._scan(table).filter(col(table.date_column) >= start)
        if table.grain:
            df = df.filter(col("period") >= table.period(start))
        return df.drop(*_PARTITION_COLUMN_TYPES)

    def read_periods(self, table: Table, periods: Collection[date]) -> DataFrame:
        """Read the partitions whose periods start on the given dates."""
        period_filter = col("period").cast("string").isin([str(day) for day in periods])
        return self._scan(table).filter(period_filter).drop(*_PARTITION_COLUMN_TYPES)

    def read_series(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored rows for the series in ``df``, scanning only their buckets."""
        buckets = [row[0] for row in df.select(table.bucket()).distinct().collect()]
        stored = (
            self._scan(table)
            .filter(col("bucket").isin(buckets))
            .drop(*_PARTITION_COLUMN_TYPES)
        )
        return stored.join(df.select("series"), "series", "left_semi")

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.partition_columns:
            return self.read(table)
        return self._read_partitions(table, _collect_partitions(table, df))

    def describe(self, table: Table) -> dict[str, object]:
        """Return the stored table description and column metadata."""
        metadata = self._record(table).read()
        return {"description": metadata["description"], "columns": metadata["columns"]}

    def bookmark(self, table: Table, name: str) -> Bookmark:
        """Return a named bookmark of a job's progress on ``table``, stored in its directory."""
        return Bookmark(self._record(table, name))

    def day_set(self, table: Table, name: str) -> PersistentDateSet:
        """Return a named set of dates that a job tracks for ``table``, stored in its directory."""
        return PersistentDateSet(self._record(table, name))

    def publish(self, database: str, tables: Iterable[Table]) -> None:
        """Register each table as the view ``<database>.<table>``, refreshed after every write."""
        catalog.warn_if_transient(self.spark, database)
        for table in tables:
            self._record(table, "database").write(database)
            if self.exists(table):
                self._update_view(table)

    @contextmanager
    def tallying(
        self, table: Table, aggregates: Sequence[str]
    ) -> Iterator[dict[str, object]]:
        """Yield a dict of aggregate values, populated on replace and cleared on append or merge."""
        agg_cache = self._tallies[table.name] = _AggregateCache(aggregates, {})
        try:
            yield agg_cache.values
        finally:
            del self._tallies[table.name]

    def replace(self, table: Table, df: DataFrame) -> None:
        """Truncate and reload the table, dropping any partitions not present in ``df``."""
        active_layout = self._layout(table)
        new_layout = _TableLayout(
            "b" if active_layout and active_layout.side == "a" else "a"
        )
        prepared = _prepare_for_write(table, df)
        if agg_cache := self._tallies.get(table.name):
            # Observe after the last shuffle: only there does Spark count a retried task once.
            observation = Observation()
            prepared = observe_metrics(prepared, observation, agg_cache.aggregates)
        writer = _build_writer(table, prepared, new_layout).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._path(table, new_layout), mode="overwrite")
        self._switch(table, new_layout)
        if agg_cache:
            agg_cache.values.update(observation.get)

    def append(self, table: Table, df: DataFrame) -> None:
        active_layout = self._layout(table)
        if active_layout is None:
            self.replace(table, df)
            return
        # With a shared attempt ID, this write would also commit files left by a killed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._clear_tally(table)
        writer = _build_writer(
            table, _prepare_for_write(table, df), active_layout
        ).options(**attempt_options)
        writer.parquet(self._path(table, active_layout), "append")
        self._update_view(table)

    def merge(
        self, table: Table, df: DataFrame, merge_fn: MergeFunction | None = None
    ) -> frozenset[date]:
        """Upsert ``df`` atomically and return the periods written to the existing table.

        Only the partitions affected by ``df`` are read. ``merge_fn(stored, incoming)`` returns
        their new contents and must preserve every key. By default, an incoming row replaces the
        stored row with the same key.
        """
        active_layout = self._layout(table)
        merge_fn = merge_fn or _make_upsert(table.key)
        if active_layout is None:
            self.replace(table, df)
            return frozenset()
        with cached(table.project(df)) as incoming:
            if not table.partition_columns:
                self.replace(table, merge_fn(self.read(table), incoming))
                return frozenset()
            partitions = _collect_partitions(table, incoming)
            if partitions:
                self._clear_tally(table)
                merged = _prepare_for_write(
                    table, merge_fn(self._read_partitions(table, partitions), incoming)
                )
                new_layout = _TableLayout(
                    active_layout.side, active_layout.flipped ^ partitions
                )
                writer = _build_writer(table, merged, new_layout).option(
                    "partitionOverwriteMode", "dynamic"
                )
                writer.parquet(self._path(table, new_layout), mode="overwrite")
                self._switch(table, new_layout)
        return frozenset(
            date.fromisoformat(name.split("/")[0]) for name in partitions if table.grain
        )

    def merge_changes(
        self, table: Table, df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Upsert like ``merge``, but skip rewriting partitions that ``df`` leaves unchanged."""
        if not self.exists(table):
            self.replace(table, df)
            return
        with cached(table.project(df)) as incoming:
            stored = self.read_around(table, incoming).join(
                incoming, list(table.key), "left_semi"
            )
            changed = table.project(merge_fn(stored, incoming)).subtract(
                table.project(stored)
            )
            self.merge(table, changed)

    def _clear_tally(self, table: Table) -> None:
        if agg_cache := self._tallies.get(table.name):
            agg_cache.values.clear()

    def _read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        return (
            self._scan(table)
            .filter(_build_partition_filter(table, partitions))
            .drop(*_PARTITION_COLUMN_TYPES)
        )

    def _scan(self, table: Table) -> DataFrame:
        path, active_filter = self._locate(table)
        schema = table.schema
        for name in (
            ["copy", *table.partition_columns] if table.partition_columns else []
        ):
            schema = schema.add(name, _PARTITION_COLUMN_TYPES[name])
        return self.spark.read.schema(schema).parquet(path).filter(active_filter)

    def _locate(self, table: Table) -> tuple[str, str]:
        """Return the table's active Parquet directory and the SQL predicate for its active rows."""
        metadata = self._record(table).read()
        if metadata is None:
            raise FileNotFoundError(
                f"No table has been written to {self.folder(table)}."
            )
        if missing := [
            name for name in table.columns if name not in metadata["columns"]
        ]:
            raise SchemaError(
                f"The stored table {table.name} lacks: {', '.join(missing)}"
            )
        if metadata.get("partitioning") != [table.grain, table.buckets]:
            raise SchemaError(
                f"The stored table {table.name} is partitioned otherwise; reload it."
            )
        active_layout = _TableLayout(metadata["side"], frozenset(metadata["flipped"]))
        active_filter = (
            f"copy = {active_layout.live_copy(table)}"
            if table.partition_columns
            else "TRUE"
        )
        return self._path(table, active_layout), active_filter

    def _path(self, table: Table, layout: _TableLayout) -> str:
        return f"{self.folder(table)}/{layout.side}"

    def _record(self, table: Table, name: str = "table") -> Record:
        return Record(self.spark, f"{self.folder(table)}/_{name}")

    def _layout(self, table: Table) -> _TableLayout | None:
        metadata = self._record(table).read()
        return metadata and _TableLayout(
            metadata["side"], frozenset(metadata["flipped"])
        )

    def _switch(self, table: Table, layout: _TableLayout) -> None:
        columns = {
            field.name: {"type": field.dataType.simpleString(), **field.metadata}
            for field in table.fields
        }
        self._record(table).write(
            {
                "description": table.description,
                "columns": columns,
                "partitioning": [table.grain, table.buckets],
                "side": layout.side,
                "flipped": sorted(layout.flipped),
            }
        )
        self._update_view(table)

    def _update_view(self, table: Table) -> None:
        if database := self._record(table, "database").read():
            location = self._locate(table) if self.read(table).inputFiles() else None
            catalog.sync_table_view(
                self.spark, database, f"{self.root}/_database", table, location
            )


def _prepare_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table schema, add partition columns and rebalance if configured."""
    df = table.conform(df)
    if not table.partition_columns:
        return df
    prepared = table.with_partition(df)
    if table.gathered:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        prepared = prepared.hint("rebalance", *table.partition_columns)
    return prepared


def _build_writer(table: Table, df: DataFrame, layout: _TableLayout) -> DataFrameWriter:
    if not table.partition_columns:
        return df.write
    df = df.withColumn("copy", expr(layout.live_copy(table)))
    return df.write.partitionBy("copy", *table.partition_columns)


def _collect_partitions(table: Table, df: DataFrame) -> frozenset[str]:
    """Collect the partition names for ``df``. The count is bounded by periods and buckets."""
    names = (
        table.with_partition(df)
        .selectExpr(_build_partition_name_expr(table))
        .distinct()
    )
    return frozenset(row[0] for row in names.collect())


def _build_partition_name_expr(table: Table) -> str:
    return " || '/' || ".join(f"string({column})" for column in table.partition_columns)


def _build_partition_filter(table: Table, partitions: Collection[str]) -> str:
    names = ", ".join(f"'{name}'" for name in sorted(partitions))
    return (
        f"({_build_partition_name_expr(table)}) IN ({names})" if partitions else "FALSE"
    )


def _make_upsert(key_columns: Iterable[str]) -> MergeFunction:
    def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return stored.join(incoming, list(key_columns), "left_anti").unionByName(
            incoming
        )

    return upsert
