"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tidegauge.defaults import PRICE_MEASURES
from tidegauge.sources.files import is_file
from tidegauge.sources.schema import Table
from tidegauge.sources.tables import DAILY_PRICES, MARKET_SNAPSHOTS, SNAPSHOT_MEASURES
from tidegauge.sources.warehouse import Warehouse

_PRICE_FIELDS = dict.fromkeys(PRICE_MEASURES, "DOUBLE")
_RESPONSE_FIELDS = {
    "payload_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "http_status": "INT",
    "payload": "STRING",
}
_SERIES_FIELD = {"series": "STRING"}

INPUT_SCHEMAS: dict[str, dict[str, str]] = {
    "price_points": {
        "point_id": "BIGINT",
        **_SERIES_FIELD,
        "ts": "TIMESTAMP",
        "received_at": "TIMESTAMP",
        **_PRICE_FIELDS,
    },
    "daily_prices": {**_SERIES_FIELD, "close_date": "DATE", **_PRICE_FIELDS},
    "quote_bars": {
        "download_id": "BIGINT",
        **_SERIES_FIELD,
        "kind": "STRING",
        "bar_date": "DATE",
        "open_price": "DOUBLE",
        "high_price": "DOUBLE",
        "low_price": "DOUBLE",
        "close_price": "DOUBLE",
        "adj_close": "DOUBLE",
        "volume": "BIGINT",
    },
    "chain_blocks": {
        "block_hash": "STRING",
        **_SERIES_FIELD,
        "block_number": "BIGINT",
        "block_time": "TIMESTAMP",
        "timestamp_month": "DATE",
        "transaction_count": "BIGINT",
    },
    "market_snapshots": {
        "payload_id": "BIGINT",
        "status_timestamp": "DATE",
        **dict.fromkeys(SNAPSHOT_MEASURES, "DOUBLE"),
    },
    "price_exports": {"file_id": "BIGINT", **_SERIES_FIELD, "csv_text": "STRING"},
    "chart_payloads": {**_SERIES_FIELD, "kind": "STRING", **_RESPONSE_FIELDS},
    "metric_payloads": {**_SERIES_FIELD, **_RESPONSE_FIELDS},
    "sentiment_payloads": {**_SERIES_FIELD, **_RESPONSE_FIELDS},
    "macro_payloads": {**_SERIES_FIELD, **_RESPONSE_FIELDS},
    "snapshot_payloads": _RESPONSE_FIELDS,
}

RESPONSE_TABLES = tuple(name for name in INPUT_SCHEMAS if name.endswith("_payloads"))

# The ID column of each table that stores one raw document per row.
_DOCUMENT_ID_COLUMNS = {
    "price_exports": "file_id",
    **dict.fromkeys(RESPONSE_TABLES, "payload_id"),
}

# Input tables that the daily refresh also writes.
_REFRESHED_TABLES = {table.name: table for table in (DAILY_PRICES, MARKET_SNAPSHOTS)}


@dataclass(frozen=True)
class Inputs:
    """Locations of the input tables.

    Table ``name`` is read from the Parquet file or directory ``<folder>/<name>.parquet``, unless
    ``readers`` overrides it, for example to read from a catalog. ``folder`` may also be the output
    directory of a refresh, in which case its stored prices and snapshots are used as inputs.
    """

    folder: str | None = None
    readers: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    @classmethod
    def of(cls, source: Source) -> Inputs:
        """Normalize a job's ``source`` argument to an ``Inputs`` instance."""
        return source if isinstance(source, Inputs) else cls(str(source))

    def with_readers(self, **readers: Callable[[], DataFrame]) -> Inputs:
        """Return a copy with custom readers for the given tables."""
        return replace(self, readers={**self.readers, **readers})

    def path(self, name: str) -> str:
        """Return the path to a table's Parquet data."""
        if self.folder is None:
            raise LookupError(
                f"The inputs have neither a folder nor a reader for {name}."
            )
        return f"{self.folder.rstrip('/')}/{name}.parquet"


Source = str | Inputs


def read_input(
    spark: SparkSession, source: Source, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read an input table, converting NaN to null in double columns.

    File scans go through ``repartition_if_small`` with ``spread_by`` as the key, if given.
    Document tables default to their ID column.
    """
    inputs = Inputs.of(source)
    if name in inputs.readers:
        return _select_declared_columns(inputs.readers[name](), name)
    if name in _REFRESHED_TABLES and (
        warehouse := open_source_warehouse(spark, source, _REFRESHED_TABLES[name])
    ):
        df = warehouse.read(_REFRESHED_TABLES[name])
    else:
        df = spark.read.schema(get_input_ddl(name)).parquet(inputs.path(name))
    partition_key = spread_by or _DOCUMENT_ID_COLUMNS.get(name)
    return _select_declared_columns(
        repartition_if_small(df, partition_key) if partition_key else df, name
    )


def open_source_warehouse(
    spark: SparkSession, source: Source, *tables: Table
) -> Warehouse | None:
    """Open the source as a warehouse, or return None if any table is missing or overridden."""
    inputs = Inputs.of(source)
    if inputs.folder is None or any(table.name in inputs.readers for table in tables):
        return None
    warehouse = Warehouse(spark, inputs.folder)
    return warehouse if all(map(warehouse.exists, tables)) else None


def stream_input(
    spark: SparkSession,
    source: Source,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    inputs = Inputs.of(source)
    if name in inputs.readers:
        return _select_declared_columns(inputs.readers[name](), name)
    path = inputs.path(name)
    if is_file(spark, path):
        # The file stream source needs a directory or glob, so convert the file path to a glob.
        path = re.sub(r"parquet$", "{parquet}", path)
    # By default Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(get_input_ddl(name)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _select_declared_columns(reader.parquet(path), name)


def get_input_ddl(name: str) -> str:
    """Return an input table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_SCHEMAS[name].items()
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has fewer partitions than the default parallelism.

    Spark sizes tasks by bytes, a poor proxy for the cost of parsing documents or smoothing bars.
    Large inputs already have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    # Spark sorts NaN above every number, so it would pass filters such as "price > 0".
    return df.selectExpr(
        *(
            f"nanvl({column}, NULL) AS {column}" if data_type == "DOUBLE" else column
            for column, data_type in INPUT_SCHEMAS[name].items()
        )
    )
