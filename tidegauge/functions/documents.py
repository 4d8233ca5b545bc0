"""Strict parsing and flattening of JSON documents."""

from __future__ import annotations

import json
import secrets

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
)

_SENTINEL = secrets.token_hex(16)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse ``text`` to a struct, or null unless it is one JSON object matching ``schema_ddl``.

    ``from_json`` alone is too permissive for ingestion: it returns partial results for malformed
    documents and ignores content after the first value. The text is therefore parsed as the middle
    element of a three-element array. The outer elements hold a random sentinel, so input that
    escapes the array cannot forge a valid envelope.
    """
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    envelope = from_json(
        concat(lit(f'{{"body":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")),
        f"body ARRAY<STRUCT<{schema_ddl}, _seal STRING>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        first, middle, last = (get(parsed["body"], index) for index in range(3))
        has_sentinels = (first["_seal"] == _SENTINEL) & (last["_seal"] == _SENTINEL)
        return when(
            has_sentinels & parsed["corrupt"].isNull(), middle.dropFields("_seal")
        )

    # Bind the envelope to a lambda variable so it is parsed once rather than on every reference.
    return transform(array(envelope), unwrap)[0]


def flat_name(path: str) -> str:
    """Convert a JSON path to a column name, e.g. ``data.quote.USD.x`` to ``data_quote_usd_x``."""
    return path.replace(".", "_").lower()


def leaf_fields(text: Column | str) -> Column:
    """Map each leaf path of an arbitrary JSON object to whether its value is non-null.

    Keys are joined with underscores, and arrays are treated as leaves. Input that is not a JSON
    object yields an empty map. Uses a UDF because no built-in recurses to arbitrary depth.
    """

    def extract_leaves(texts: pa.Array) -> pa.Array:
        leaves = [_extract_leaf_paths(item) for item in texts.to_pylist()]
        return pa.array(leaves, pa.map_(pa.string(), pa.bool_()))

    return arrow_udf(extract_leaves, "MAP<STRING, BOOLEAN>")(text)


def _reject_json_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


def _extract_leaf_paths(text: str | None) -> list[tuple[bytes, bool]]:
    try:
        document = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return []
    non_null_by_path: dict[str, bool] = {}
    stack = [("", document)] if isinstance(document, dict) else []
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            path = prefix + key
            if isinstance(value, dict):
                stack.append((path + "_", value))
            else:
                non_null_by_path[path] = value is not None or non_null_by_path.get(
                    path, False
                )
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    return [
        (path.encode(errors="replace"), has_value)
        for path, has_value in non_null_by_path.items()
    ]
