"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Jobs = dict[str, Callable[..., DataFrame]]

_MODULES = (
    "plans.daily",
    "plans.refresh",
    "plans.verdicts",
    "plans.ingest",
    "plans.indicators",
    "plans.signals",
    "plans.market",
    "plans.exports",
    "plans.upkeep",
    "plans.quality",
    "plans.quotes",
    "plans.studies",
    "plans.comovement",
    "plans.models",
    "streaming.quotes",
    "streaming.bars",
    "streaming.responses",
)


def get_all_jobs() -> Jobs:
    """Return all market data jobs, keyed by name."""
    return discover_jobs(*(import_module(f"tidegauge.{name}") for name in _MODULES))


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the public functions defined in ``modules`` with signature ``(spark, source, ...)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
