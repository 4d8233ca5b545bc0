"""Date filters that compare a bare column with literals to allow Parquet predicate pushdown."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tidegauge.functions.dates import months_before

PANEL_DAYS = 180


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Keep rows dated from ``start`` through ``end``, inclusive."""
    return df.filter(f"{column} >= DATE '{start}' AND {column} <= DATE '{end}'")


def filter_trailing_years(
    df: DataFrame, column: str, as_of: date, years: int
) -> DataFrame:
    """Keep rows dated from ``years`` years before ``as_of`` through ``as_of``, inclusive."""
    return filter_date_range(df, column, months_before(as_of, 12 * years), as_of)


def filter_closed_days(
    df: DataFrame, as_of: date, column: str = "close_date"
) -> DataFrame:
    """Keep rows dated before ``as_of``. That day is still open, so it has no closing price yet."""
    return df.filter(f"{column} < DATE '{as_of}'")


def filter_open_days(
    df: DataFrame, as_of: date, column: str = "close_date"
) -> DataFrame:
    """Keep rows dated ``as_of`` or later, the complement of ``filter_closed_days``."""
    return df.filter(f"{column} >= DATE '{as_of}'")


def get_lookback_range(as_of: date, days: int = PANEL_DAYS) -> tuple[date, date]:
    """Return the first and last dates of the ``days`` closed days before ``as_of``."""
    return as_of - timedelta(days), as_of - timedelta(1)


def filter_lookback_window(
    df: DataFrame, as_of: date, days: int = PANEL_DAYS, column: str = "close_date"
) -> DataFrame:
    """Keep rows within the ``days`` closed days before ``as_of``."""
    return filter_date_range(df, column, *get_lookback_range(as_of, days))


def filter_recent_months(
    df: DataFrame, as_of: date, months: int = 3, column: str = "timestamp_month"
) -> DataFrame:
    """Keep rows starting ``months`` months before the month of ``as_of``, with no upper bound."""
    return df.filter(
        f"{column} >= DATE '{months_before(as_of.replace(day=1), months)}'"
    )
