"""Parse global market snapshot responses, each a single nested JSON object."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from tidegauge.feeds.responses import Feed
from tidegauge.functions.dates import parse_iso_date
from tidegauge.functions.documents import flat_name
from tidegauge.sources.tables import SNAPSHOT_PATHS


def _build_nested_ddl(paths: Iterable[str]) -> str:
    """Build a DDL schema from dotted paths. Leaves are VARIANT to distinguish null from missing."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).append(subpath)
    return ", ".join(
        (
            f"{name} STRUCT<{_build_nested_ddl(subpaths)}>"
            if any(subpaths)
            else f"{name} VARIANT"
        )
        for name, subpaths in children.items()
    )


def _with_status_date(body: Column) -> Column:
    return body.withField(
        "status_timestamp", parse_iso_date(body["status"]["timestamp"])
    )


_MEASURES_SQL = f"array({', '.join(f'body.{path}' for path in SNAPSHOT_PATHS)})"
_NUMERIC_OR_NULL_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE|VOID)"

GLOBAL_METRICS = Feed(
    fields=f"status STRUCT<timestamp: STRING>, {_build_nested_ddl(SNAPSHOT_PATHS)}",
    decode=_with_status_date,
    flaws={
        "bad timestamp": "body.status_timestamp IS NULL",
        "measure absent": f"exists({_MEASURES_SQL}, v -> v IS NULL)",
        "measure is not a number": (
            f"exists({_MEASURES_SQL}, v -> schema_of_variant(v) NOT RLIKE '{_NUMERIC_OR_NULL_TYPE_PATTERN}')"
        ),
    },
)


def flatten_snapshots(responses: DataFrame) -> DataFrame:
    """Flatten valid responses into snapshot log rows."""
    measure_exprs = (
        f"CAST(body.{path} AS DOUBLE) AS {flat_name(path)}" for path in SNAPSHOT_PATHS
    )
    return responses.selectExpr("payload_id", "body.status_timestamp", *measure_exprs)
