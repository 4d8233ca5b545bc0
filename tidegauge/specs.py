"""Reference implementations of each job's output in plain DuckDB SQL.

The statements are in the ``sql`` directory next to the jobs, one file per result, and reference
input tables by name. Tests compare job output against them. A file declares its dependencies in a
``-- uses:`` line, where ``a as b`` substitutes ``a`` for ``b`` in subsequent statements.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("tidegauge.plans", "tidegauge.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_spec_names() -> set[str]:
    """Return the names of the results that have a SQL spec."""
    return set(_load_sql_statements())


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for a spec, with its dependencies as CTEs."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        for line in _USES_PATTERN.findall(statements[spec_name]):
            for item in line.split(", "):
                dependency, _, alias = item.partition(" as ")
                add_cte(dependency)
                if alias:
                    ctes[alias] = f"{alias} AS (SELECT * FROM {dependency})"
        ctes.setdefault(
            spec_name, f"{spec_name} AS MATERIALIZED (\n{statements[spec_name]})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
