"""Input readers shared by multiple jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegauge.feeds import observations
from tidegauge.feeds.bars import get_latest_closes, count_daily_transactions
from tidegauge.feeds.responses import decode_valid_responses
from tidegauge.operators.indicators import IndicatorSet, with_latest_indicators
from tidegauge.operators.panel import compute_panel, join_panel, filter_panel_rows
from tidegauge.operators.periods import (
    filter_closed_days,
    get_lookback_range,
    filter_recent_months,
    filter_trailing_years,
)
from tidegauge.operators.signals import (
    VOLUME_WINDOW_ROWS,
    VOTING_INDICATORS,
    score_latest,
)
from tidegauge.sources.inputs import Source, read_input, open_source_warehouse
from tidegauge.sources.store import Store
from tidegauge.sources.tables import DAILY_PRICES, INDICATOR_TABLES


def read_closed_bars(
    spark: SparkSession, source: Source, as_of: date, *measures: str
) -> DataFrame:
    """Read the daily bars before ``as_of``, with their price and any additional ``measures``."""
    prices = read_input(spark, source, "daily_prices", spread_by="series")
    return filter_closed_days(prices, as_of).select(
        "series", "close_date", "price", *measures
    )


def build_signal_panel(
    spark: SparkSession,
    source: Source,
    as_of: date,
    *measures: str,
    also: IndicatorSet = IndicatorSet(),
) -> DataFrame:
    """Build the panel of inputs to the six signals, plus any additional measures and indicators."""
    bars = read_closed_bars(spark, source, as_of, "total_volume", *measures)
    return compute_panel(bars, as_of, VOTING_INDICATORS | also)


def read_stored_panel(prices: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Build the panel by joining ``prices`` to the five stored indicator tables."""
    start_date, _ = get_lookback_range(as_of)
    return join_panel(
        prices, (store.read_since(t, start_date) for t in INDICATOR_TABLES), as_of
    )


def read_refreshed_panel(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame | None:
    """Return the panel from a refresh's six tables, or None if ``source`` is not its output."""
    warehouse = open_source_warehouse(spark, source, DAILY_PRICES, *INDICATOR_TABLES)
    return warehouse and read_stored_panel(
        warehouse.read(DAILY_PRICES), warehouse, as_of
    )


def get_latest_scores(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    """Return each series' latest panel row, with its six signals and overall sentiment.

    Uses the stored indicators if ``source`` is the output of a refresh; otherwise computes them.
    """
    if (panel := read_refreshed_panel(spark, source, as_of)) is not None:
        return score_latest(panel)
    bars = read_closed_bars(spark, source, as_of, "total_volume")
    recent_bars = with_latest_indicators(bars, VOTING_INDICATORS, VOLUME_WINDOW_ROWS)
    return score_latest(filter_panel_rows(recent_bars, as_of))


def read_bar_closes(
    spark: SparkSession, source: Source, kind: str, as_of: date, years: int
) -> DataFrame:
    """Read the last ``years`` years of downloaded closes for series of the given ``kind``."""
    bars = read_input(spark, source, "quote_bars").filter(col("kind") == kind)
    return get_latest_closes(filter_trailing_years(bars, "bar_date", as_of, years))


def read_recent_transactions(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    """Count transactions per chain and day for the month of ``as_of`` and the three before it."""
    return count_daily_transactions(
        filter_recent_months(read_input(spark, source, "chain_blocks"), as_of)
    )


def read_stablecoin_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Read the chart responses for stablecoins."""
    return read_input(spark, source, "chart_payloads").filter("kind = 'stablecoin'")


def mvrv(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    """Extract daily MVRV observations from the raw metric responses."""
    responses = decode_valid_responses(
        read_input(spark, source, "metric_payloads"), observations.ASSET_METRIC
    )
    return observations.mvrv_readings(responses, as_of)


def fear_greed(spark: SparkSession, source: Source) -> DataFrame:
    """Extract daily fear and greed observations from the raw sentiment responses."""
    responses = read_input(spark, source, "sentiment_payloads")
    return observations.sentiment_readings(
        decode_valid_responses(responses, observations.SENTIMENT_INDEX)
    )
