"""Jobs that label recent days using a single signal family.

They run on the panel: bars from the last 180 closed days with at least one price in their trailing
ten bars. All comparisons are strict, so ties and nulls are treated as bearish.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.defaults import resolve_run_date
from tidegauge.operators import signals
from tidegauge.operators.panel import compute_panel
from tidegauge.operators.signals import SignalFamily, with_signals, with_volume_mean
from tidegauge.plans.reading import read_closed_bars
from tidegauge.sources.inputs import Source


def signal_sma(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Label each recent day by comparing its price with the three simple moving averages."""
    as_of = resolve_run_date(as_of)
    return _compute_price_signal(spark, source, as_of, signals.SMA_FAMILY)


def signal_ema(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Label each recent day by comparing its price with EMA-20, and EMA-12 with EMA-26."""
    as_of = resolve_run_date(as_of)
    return _compute_price_signal(spark, source, as_of, signals.EMA_FAMILY)


def signal_rsi(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Label each recent day as overbought, oversold, or above or below the RSI midline."""
    as_of = resolve_run_date(as_of)
    return _compute_price_signal(spark, source, as_of, signals.RSI_FAMILY, "rsi_14")


def signal_macd(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Label each recent day by the MACD line relative to its signal line, and by the histogram."""
    as_of = resolve_run_date(as_of)
    return _compute_price_signal(spark, source, as_of, signals.MACD_FAMILY)


def signal_bollinger(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Label each recent day by the price's position within its Bollinger bands."""
    as_of = resolve_run_date(as_of)
    return _compute_price_signal(
        spark, source, as_of, signals.BOLLINGER_FAMILY, "percent_b"
    )


def signal_volume(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Label each recent day by comparing its volume with the mean of the last seven panel rows."""
    as_of = resolve_run_date(as_of)
    family = signals.VOLUME_FAMILY
    panel = compute_panel(
        read_closed_bars(spark, source, as_of, "total_volume"), as_of, family.needs
    )
    return _select_signal(
        with_volume_mean(panel), family, "total_volume", "volume_mean_7"
    )


def _compute_price_signal(
    spark: SparkSession,
    source: Source,
    as_of: date,
    family: SignalFamily,
    *extra_cols: str,
) -> DataFrame:
    panel = compute_panel(read_closed_bars(spark, source, as_of), as_of, family.needs)
    return _select_signal(panel, family, *extra_cols)


def _select_signal(
    panel: DataFrame, family: SignalFamily, *extra_cols: str
) -> DataFrame:
    labelled = with_signals(panel, [family])
    return labelled.selectExpr(
        "series", "close_date", *extra_cols, f"{family.column} AS signal"
    )
