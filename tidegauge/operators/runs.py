"""Detect runs of equal values, price gaps and indicator crossovers within each series."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegauge.functions.windows import BY_DATE, CUMULATIVE_FRAME


def find_value_runs(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``value_col`` (null-safe).

    The output includes ``run_start``, ``run_end``, ``row_count``, ``previous_value`` and
    ``is_current``, which is true if the run contains the series' last row. Missing days do not end
    a run.
    """
    lagged = df.selectExpr(
        "series",
        "close_date",
        value_col,
        f"lag({value_col}) OVER ({BY_DATE}) AS previous_value",
        f"lead(close_date) OVER ({BY_DATE}) IS NULL AS is_last",
    )
    run_id = f"count_if(NOT {value_col} <=> previous_value) OVER ({BY_DATE} {CUMULATIVE_FRAME})"
    return (
        lagged.selectExpr("*", f"{run_id} AS run")
        .groupBy("series", "run", value_col)
        .agg(
            expr("min(close_date) AS run_start"),
            expr("max(close_date) AS run_end"),
            expr("count(*) AS row_count"),
            expr("min_by(previous_value, close_date) AS previous_value"),
            expr("bool_or(is_last) AS is_current"),
        )
        .drop("run")
    )


def find_price_gaps(bars: DataFrame, as_of: date) -> DataFrame:
    """Find each run of calendar days without a price, from a series' first price to ``as_of``."""
    # Differences in descending row numbers give the count of null prices between two priced rows.
    by_date_desc = f"{BY_DATE} DESC"
    priced = bars.selectExpr(
        "series", "close_date", "price", f"row_number() OVER ({by_date_desc}) AS place"
    ).filter("price IS NOT NULL")
    candidate_gaps = priced.selectExpr(
        "series",
        "close_date + 1 AS gap_start",
        f"lag(close_date, 1, DATE '{as_of}') OVER ({by_date_desc}) AS next_priced",
        f"place - lag(place, 1, 0) OVER ({by_date_desc}) - 1 AS unpriced_rows",
    )
    return candidate_gaps.filter("gap_start < next_priced").selectExpr(
        "series",
        "gap_start",
        "next_priced - 1 AS gap_end",
        "datediff(next_priced, gap_start) AS gap_days",
        "datediff(next_priced, gap_start) - unpriced_rows AS absent_days",
        f"next_priced = DATE '{as_of}' AS is_open",
    )


def find_crossovers(
    indicators: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Find the bars where the fast line of a named pair crosses above or below the slow line."""
    states = ", ".join(
        f"struct('{name}' AS pair_name, {fast} > {slow} AS is_above,"
        f" lag({fast} > {slow}) OVER ({BY_DATE}) AS was_above)"
        for name, (fast, slow) in pairs.items()
    )
    return (
        indicators.selectExpr(
            "series", "close_date", "price", f"array({states}) AS states"
        )
        .selectExpr("series", "close_date", "price", "inline(states)")
        .filter("is_above != was_above")
        .selectExpr(
            "series",
            "pair_name",
            "close_date",
            "IF(is_above, 'up', 'down') AS direction",
            "price",
        )
    )
