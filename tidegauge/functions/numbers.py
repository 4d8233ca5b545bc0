"""Numeric parsing and arithmetic helpers that return null for invalid feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent to a double, or null if invalid.

    Stricter than a cast, which also accepts padding, ``NaN``, ``Infinity`` and ``1d``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer string to a bigint, or null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def percent_change(new_col: str, old_col: str) -> Column:
    """Return the percent change from ``old_col`` to ``new_col``, or null if ``old_col`` is 0."""
    return expr(f"try_divide(100 * ({new_col} - {old_col}), {old_col})")
