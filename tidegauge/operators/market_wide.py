"""Join market-wide metrics onto the rows of any number of series.

These metrics have one row per day, so they are small enough to broadcast. A shuffle join on the
date would send all series' rows for a given day to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct, when


def with_market_caps(
    df: DataFrame, prices: DataFrame, series_by_column: Mapping[str, str], day: str
) -> DataFrame:
    """Add a market cap column for each entry of ``series_by_column``, joined on the exact date."""
    series_col = col("series")
    market_caps = (
        prices.filter(series_col.isin(*series_by_column.values()))
        .groupBy(col("close_date").alias(day))
        .agg(
            *(
                F.max(when(series_col == series_name, col("market_cap"))).alias(column)
                for column, series_name in series_by_column.items()
            )
        )
    )
    return df.join(broadcast(market_caps), day, "left").select(
        *df.columns, *series_by_column
    )


def with_latest_readings(
    df: DataFrame, readings: Mapping[str, DataFrame], start: date, end: date
) -> DataFrame:
    """As-of join the latest non-null value of each reading on or before each ``close_date``.

    ``readings`` maps output column names to DataFrames with a date, a value and optional
    tie-breaker columns, in that order. ``df`` must be dated from ``start`` through ``end``;
    readings may be older than ``start``.
    """
    all_readings = reduce(
        DataFrame.unionByName,
        (
            _get_daily_readings(name, reading_df, start, end)
            for name, reading_df in readings.items()
        ),
    )
    valid_to = f"lead(day - 1, 1, DATE '{end}') OVER (PARTITION BY name ORDER BY day)"
    forward_filled = (
        all_readings.selectExpr("*", f"datediff({valid_to}, day) AS days_held")
        .selectExpr("*", "explode(sequence(0, days_held)) AS age")
        .groupBy(expr("day + age AS close_date"))
        .agg(
            *(
                expr(f"max(IF(name = '{name}', value, NULL)) AS {name}")
                for name in readings
            )
        )
    )
    return df.join(broadcast(forward_filled), "close_date", "left").select(
        *df.columns, *readings
    )


def _get_daily_readings(
    name: str, reading_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the latest non-null value per day, clamping dates before ``start`` to ``start``."""
    date_col, value_col, *tie_breakers = reading_df.columns
    return (
        reading_df.filter(f"{value_col} IS NOT NULL AND {date_col} <= DATE '{end}'")
        .groupBy(expr(f"greatest({date_col}, DATE '{start}') AS day"))
        .agg(max_by(value_col, struct(date_col, *tie_breakers)).alias("value"))
        .withColumn("name", lit(name))
    )
