"""Build the indicator panel: recent bars eligible for scoring, with their indicator columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidegauge.operators.indicators import ALL_INDICATORS, IndicatorSet, with_indicators
from tidegauge.operators.periods import filter_lookback_window


def filter_recently_priced(df: DataFrame) -> DataFrame:
    """Keep bars with a price in their trailing ten-bar window. Other indicators may be null."""
    return df.filter("sma_10 IS NOT NULL")


def filter_panel_rows(indicators: DataFrame, as_of: date) -> DataFrame:
    """Filter an indicator table to the rows that belong in the panel for ``as_of``."""
    return filter_recently_priced(filter_lookback_window(indicators, as_of))


def compute_panel(
    bars: DataFrame, as_of: date, indicator_set: IndicatorSet = ALL_INDICATORS
) -> DataFrame:
    """Compute the panel directly from bars, without a join. Indicators use the full history."""
    return filter_panel_rows(
        with_indicators(bars, indicator_set | IndicatorSet(sma=(10,))), as_of
    )


def join_panel(
    prices: DataFrame, tables: Iterable[DataFrame], as_of: date
) -> DataFrame:
    """Build the panel from stored indicator tables, with nulls where a table is missing a bar.

    The tables are unioned and aggregated by bar key, so any number of tables needs one shuffle.
    """
    dfs = [
        prices.withColumn("is_bar", lit(True)),
        *(table.drop("price") for table in tables),
    ]
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    keys = ["series", "close_date"]
    aggs = (
        expr(f"max({name}) AS {name}") for name in unioned.columns if name not in keys
    )
    panel = (
        filter_lookback_window(unioned, as_of)
        .repartition("series")
        .groupBy(keys)
        .agg(*aggs)
    )
    return filter_recently_priced(panel.filter("is_bar").drop("is_bar"))
