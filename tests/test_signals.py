"""Tests for signal rules, sentiment aggregation and the indicator report."""

import logging
from datetime import datetime, timedelta

import pytest

from tests.building import AS_OF, bars, column, make_source
from tidegauge.operators import signals
from tidegauge.operators.report import summary
from tidegauge.plans.signals import signal_volume
from tidegauge.plans.verdicts import indicator_report
from tidegauge.sources.tables import REPORT_HISTORY
from tidegauge.sources.warehouse import Warehouse

REPORT_SEPARATOR = "=" * 80


def labels(spark, family, column_name, values):
    df = spark.createDataFrame(
        list(enumerate(values)), f"place INT, {column_name} DOUBLE"
    )
    return column(signals.with_signals(df, [family]), family.column, order="place")


def test_rsi_thresholds_are_strict(spark):
    assert labels(
        spark, signals.RSI_FAMILY, "rsi_14", [70.1, 70.0, 29.9, 50.0, 30.0, None]
    ) == [
        "BEARISH (Overbought)",
        "BULLISH (Above midline)",
        "BULLISH (Oversold)",
        *["BEARISH (Below midline)"] * 3,
    ]


def test_bollinger_thresholds_are_strict(spark):
    percent_b_values = [0.81, 0.8, 0.19, 0.5, 0.2, None]
    assert labels(spark, signals.BOLLINGER_FAMILY, "percent_b", percent_b_values) == [
        "BEARISH (Near upper band - overbought)",
        "BULLISH (Above middle band)",
        "BULLISH (Near lower band - oversold)",
        *["BEARISH (Below middle band)"] * 3,
    ]


@pytest.mark.parametrize(
    ("bullish", "mixed", "expected"),
    [
        (
            3,
            2,
            "5 bullish and 3 bearish signals (62% bullish). Overall sentiment: BULLISH",
        ),
        (
            1,
            2,
            "3 bullish and 5 bearish signals (38% bullish). Overall sentiment: BEARISH",
        ),
        (
            4,
            1,
            "5 bullish and 2 bearish signals (71% bullish). Overall sentiment: STRONGLY BULLISH",
        ),
        (
            3,
            0,
            "3 bullish and 3 bearish signals (50% bullish). Overall sentiment: NEUTRAL",
        ),
        (
            0,
            0,
            "0 bullish and 6 bearish signals (0% bullish). Overall sentiment: STRONGLY BEARISH",
        ),
    ],
)
def test_mixed_signal_counts_as_both_bullish_and_bearish(
    spark, bullish, mixed, expected
):
    signal_labels = (
        ["BULLISH; BEARISH"] * mixed + ["BULLISH"] * bullish + ["BEARISH"] * 6
    )[:6]
    df = spark.createDataFrame(
        [signal_labels], [family.column for family in signals.FAMILIES]
    )
    summary_text = signals.with_verdict(df).select(summary()).first()[0]
    assert summary_text == f"Technical analysis shows {expected}"


def test_volume_mean_excludes_rows_outside_panel_window(spark):
    daily_bars = bars("aaa", [1.0] * 3, last=AS_OF - timedelta(179))
    rows = [
        bar | {"total_volume": volume} for bar, volume in zip(daily_bars, [1e9, 10, 30])
    ]
    signals_df = signal_volume(spark, make_source(spark, daily_prices=rows))
    assert column(signals_df, "volume_mean_7") == [10, 20]


def test_report_matches_expected_text(spark):
    prices = [
        bar | {"total_volume": bar["price"] * 3}
        for bar in bars("100% Ü", [1000, 1234.5])
    ]
    report = (
        indicator_report(spark, make_source(spark, daily_prices=prices)).first().report
    )
    assert report.split("\n") == [
        REPORT_SEPARATOR,
        REPORT_SEPARATOR,
        "100% Ü Technical Analysis Report",
        "Analysis Date: 2025-09-17 09:00:00",
        "Latest Closing Date: 2025-09-16",
        "Last Closing Price: $1,234.50",
        REPORT_SEPARATOR,
        "",
        "MOVING AVERAGES:",
        "  Values: SMA-10: $1,117.25, SMA-20: $1,117.25, SMA-50: $1,117.25",
        "  Signal: BULLISH (above SMA-10); BULLISH (above SMA-20); BULLISH (above SMA-50)",
        "",
        "EXPONENTIAL MOVING AVERAGES:",
        "  Values: EMA-12: $1,036.08, EMA-26: $1,017.37, EMA-20: $1,022.33",
        "  Signal: BULLISH (above EMA-20); BULLISH (EMA-12 > EMA-26)",
        "",
        "RSI:",
        "  Values: RSI-14: 100.0",
        "  Signal: BEARISH (Overbought)",
        "",
        "MACD:",
        "  Values: MACD: 18.71, Signal: 3.74, Histogram: 14.97",
        "  Signal: BULLISH (MACD above signal); BULLISH (Positive histogram)",
        "",
        "BOLLINGER BANDS:",
        "  Values: Upper: $nan, Lower: $nan, Position: nan",
        "  Signal: BEARISH (Below middle band)",
        "",
        "VOLUME:",
        "  Values: Current: 3,704, 7-day avg: 3,352",
        "  Signal: BULLISH (Above average volume)",
        "",
        REPORT_SEPARATOR,
        "SUMMARY: Technical analysis shows 4 bullish and 2 bearish signals (67% bullish)."
        " Overall sentiment: BULLISH",
        REPORT_SEPARATOR,
        REPORT_SEPARATOR,
        "",
    ]


def test_report_history_stores_each_run_without_duplicates(spark, output):
    source = make_source(spark, daily_prices=bars("aaa", [1, 2]) + bars("bbb", [3]))
    for hour in (9, 17, 17):
        reports_df = indicator_report(
            spark, source, output, run_time=datetime(2025, 9, 17, hour)
        )
        date_line = f"Analysis Date: 2025-09-17 {hour:02}:00:00"
        assert [date_line in row.report for row in reports_df.collect()] == [True, True]
    assert Warehouse(spark, output).read(REPORT_HISTORY).count() == 4


def test_empty_input_logs_error_and_appends_nothing(spark, empty, output, caplog):
    assert indicator_report(spark, empty, output).isEmpty()
    assert logging.ERROR in [record.levelno for record in caplog.records]
    assert not Warehouse(spark, output).exists(REPORT_HISTORY)
