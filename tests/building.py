"""Builders for small test inputs. All names and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources.inputs import INPUT_SCHEMAS, Inputs
from tidegauge.sources.tables import SNAPSHOT_PATHS

# The sample tables were extracted on the morning of this date.
AS_OF = date(2025, 9, 17)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(text: str) -> int:
    return round(parse_utc(text).timestamp() * 1000)


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns are filled with null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in INPUT_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows))


def make_source(spark: SparkSession, **tables: Iterable[dict]) -> Inputs:
    """Build an in-memory job source from the given rows."""
    dfs = {name: make_input_df(spark, name, rows) for name, rows in tables.items()}
    return Inputs(readers={name: lambda name=name: dfs[name] for name in dfs})


def bars(
    series: str, prices: Sequence[float | None], last: date | None = None
) -> list[dict]:
    """Build daily bars from ``prices``, ending on ``last`` (default: the last closed day)."""
    start_date = (last or AS_OF - timedelta(1)) - timedelta(len(prices) - 1)
    return [
        {"series": series, "close_date": start_date + timedelta(offset), "price": price}
        for offset, price in enumerate(prices)
    ]


def make_response(
    payload_id: int, body: object, series: str = "aaa", **overrides: object
) -> dict:
    """Build a raw API response row. ``body`` is serialised as JSON unless it is a str or None."""
    return {
        "payload_id": payload_id,
        "series": series,
        "kind": "coin",
        "fetched_at": parse_utc("2025-09-16T23:30") + timedelta(minutes=payload_id),
        "http_status": 200,
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def chart(points: Sequence[tuple[str, float | None]]) -> dict:
    """Build a chart response body with market caps at 10x and volumes at 100x the price."""
    return {
        name: [[to_epoch_millis(ts), price and price * factor] for ts, price in points]
        for name, factor in (("prices", 1), ("market_caps", 10), ("total_volumes", 100))
    }


def snapshot(timestamp: str | None, **overrides: object) -> dict:
    """Build a snapshot body with a distinct value per measure; ``overrides`` update its data."""
    body: dict = {"status": {"timestamp": timestamp}}
    for i, path in enumerate(SNAPSHOT_PATHS, start=1):
        *parents, leaf = path.split(".")
        node = body
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = i * 1.25
    body["data"].update(overrides)
    return body


def column(df: DataFrame, name: str, order: str = "close_date") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
