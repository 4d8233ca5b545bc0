"""Text formatting for the technical analysis report. All transformations are row-wise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    inline,
    lit,
    struct,
)

from tidegauge.functions.formatting import (
    DOLLARS,
    ONE_DECIMAL,
    TWO_DECIMALS,
    WHOLE_NUMBER,
)
from tidegauge.operators.signals import FAMILIES, SignalFamily

# The fields shown with each signal, as (label, column, formatter).
_FAMILY_FIELDS = {
    "sma_signal": [
        ("SMA-10", "sma_10", DOLLARS),
        ("SMA-20", "sma_20", DOLLARS),
        ("SMA-50", "sma_50", DOLLARS),
    ],
    "ema_signal": [
        ("EMA-12", "ema_12", DOLLARS),
        ("EMA-26", "ema_26", DOLLARS),
        ("EMA-20", "ema_20", DOLLARS),
    ],
    "rsi_signal": [("RSI-14", "rsi_14", ONE_DECIMAL)],
    "macd_signal": [
        ("MACD", "macd_line", TWO_DECIMALS),
        ("Signal", "signal_line", TWO_DECIMALS),
        ("Histogram", "histogram", TWO_DECIMALS),
    ],
    "bollinger_signal": [
        ("Upper", "upper_band", DOLLARS),
        ("Lower", "lower_band", DOLLARS),
        ("Position", "percent_b", TWO_DECIMALS),
    ],
    "volume_signal": [
        ("Current", "total_volume", WHOLE_NUMBER),
        ("7-day avg", "volume_mean_7", WHOLE_NUMBER),
    ],
}

# Templates for the summary sentence and the full report.
_SUMMARY_TEMPLATE = (
    "Technical analysis shows %s bullish and %s bearish signals (%s%% bullish). "
    "Overall sentiment: %s"
)
_SEPARATOR_LINE = "=" * 80
_HEADER_TEMPLATE = f"""{_SEPARATOR_LINE}
{_SEPARATOR_LINE}
%s Technical Analysis Report
Analysis Date: %s
Latest Closing Date: %s
Last Closing Price: %s
{_SEPARATOR_LINE}
"""
_SECTION_TEMPLATE = """
%s:
  Values: %s
  Signal: %s
"""
_FOOTER_TEMPLATE = f"""
{_SEPARATOR_LINE}
SUMMARY: %s
{_SEPARATOR_LINE}
{_SEPARATOR_LINE}
"""


def interpretation(family: SignalFamily) -> Column:
    """Format the indicator values for a signal family."""
    fields = _FAMILY_FIELDS[family.column]
    template = ", ".join(f"{label}: %s" for label, _, _ in fields)
    return format_string(
        template, *(formatter(column) for _, column, formatter in fields)
    )


def summary() -> Column:
    """Format the summary sentence for a scored row."""
    return format_string(
        _SUMMARY_TEMPLATE,
        "bullish_count",
        "bearish_count",
        WHOLE_NUMBER("bullish_pct"),
        "overall_sentiment",
    )


def explode_families(scored: DataFrame) -> DataFrame:
    """Explode each scored row into six rows of family values and signals, in report order."""
    family_structs = (
        struct(
            lit(family_no).alias("family_no"),
            "close_date",
            lit(family.name).alias("family"),
            interpretation(family).alias("interpretation"),
            col(family.column).alias("signal"),
        )
        for family_no, family in enumerate(FAMILIES, start=1)
    )
    return scored.select("series", inline(array(*family_structs)))


def format_report(run_time: datetime) -> Column:
    """Format the full report for a scored row."""
    generated_at = lit(f"{run_time:%Y-%m-%d %H:%M:%S}")
    header = format_string(
        _HEADER_TEMPLATE,
        "series",
        generated_at,
        expr("string(close_date)"),
        DOLLARS("price"),
    )
    sections = (
        format_string(
            _SECTION_TEMPLATE,
            lit(family.name.upper()),
            interpretation(family),
            family.column,
        )
        for family in FAMILIES
    )
    return concat(header, *sections, format_string(_FOOTER_TEMPLATE, summary()))
