"""JSON Schema validation of VARIANT values using column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

# Regexes that match the canonical serialisation of each JSON type.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^-?[0-9]",
    "integer": r"^-?[0-9]+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}

# Maps each limit keyword to the type it applies to and the comparison a valid value must satisfy.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}

_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Return the schema violations of a VARIANT as an array of ``"<path>: <keyword>"`` strings.

    A missing value has no violations; the parent's ``required`` keyword covers that case.
    Unsupported keywords raise ``ValueError`` instead of being silently ignored.
    """
    unsupported = (
        schema.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
    )
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties")
    if unsupported:
        raise ValueError(f"Unsupported in the schema at {path}: {sorted(unsupported)}")
    canonical_json = to_json(value)
    members = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    text = value.try_cast("string")
    number = value.try_cast("double")
    operands = {"number": number, "string": length(text), "array": size(items)}

    def has_type(json_type: str) -> Column:
        return canonical_json.rlike(_TYPE_PATTERNS[json_type])

    failures: dict[str, Column] = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failures[f"{path}: type"] = ~reduce(operator.or_, map(has_type, allowed_types))
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        failures[f"{path}: enum"] = ~canonical_json.isin(choices)
    if "pattern" in schema:
        failures[f"{path}: pattern"] = has_type("string") & ~text.rlike(
            schema["pattern"]
        )
    for keyword, (json_type, compare) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            failures[f"{path}: {keyword}"] = has_type(json_type) & ~compare(
                operands[json_type], schema[keyword]
            )
    for name in schema.get("required", ()):
        failures[f"{path}.{name}: required"] = ~map_contains_key(members, name)
    properties = schema.get("properties", {})
    if not schema.get("additionalProperties", True):
        extra_keys = array_except(
            map_keys(members), lit(list(properties)).cast("array<string>")
        )
        failures[f"{path}: additionalProperties"] = size(extra_keys) > 0

    empty_array = array().cast("array<string>")
    violations = [
        empty_array,
        *(when(condition, lit([message])) for message, condition in failures.items()),
    ]
    for name, subschema in properties.items():
        member = try_variant_get(
            value, f"$[{json.dumps(name, ensure_ascii=False)}]", "variant"
        )
        violations.append(find_violations(member, subschema, f"{path}.{name}"))
    if "items" in schema:
        json_null = parse_json(lit("null"))
        item_violations = transform(
            items,
            lambda item: find_violations(
                coalesce(item, json_null), schema["items"], f"{path}[]"
            ),
        )
        violations.append(array_distinct(flatten(item_violations)))
    return concat(*(coalesce(messages, empty_array) for messages in violations))
