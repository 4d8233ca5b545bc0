"""Rules that label panel rows as bullish or bearish and aggregate the signals into a verdict."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from tidegauge.functions.windows import window_clause
from tidegauge.operators.indicators import (
    BANDS,
    MACD,
    RSI,
    SMA,
    SMA_LENGTHS,
    IndicatorSet,
)
from tidegauge.operators.rolling import RollingMean, with_rolling

VOLUME_WINDOW_ROWS = 7
LABEL_SEPARATOR = "; "
VERDICT_COLUMNS = ("bullish_count", "bearish_count", "bullish_pct", "overall_sentiment")


@dataclass(frozen=True)
class LabelRule:
    """Assigns the label of the first matching SQL condition. Null conditions never match."""

    labels: Mapping[str, str]
    otherwise: str

    def column(self) -> Column:
        """Return the CASE expression that labels each row."""
        cases = " ".join(
            f"WHEN {cond} THEN '{label}'" for cond, label in self.labels.items()
        )
        return expr(f"CASE {cases} ELSE '{self.otherwise}' END")


@dataclass(frozen=True)
class SignalFamily:
    """A group of related rules sharing one vote. Its signal is their concatenated labels."""

    name: str
    column: str
    needs: IndicatorSet
    rules: Sequence[LabelRule]


# Thresholds and labels for the six signal families.
SMA_FAMILY = SignalFamily(
    "Moving Averages",
    "sma_signal",
    SMA,
    [
        LabelRule(
            {f"price > sma_{n}": f"BULLISH (above SMA-{n})"}, f"BEARISH (below SMA-{n})"
        )
        for n in SMA_LENGTHS
    ],
)
EMA_FAMILY = SignalFamily(
    "Exponential Moving Averages",
    "ema_signal",
    IndicatorSet(ema=(12, 26, 20)),
    [
        LabelRule(
            {"price > ema_20": "BULLISH (above EMA-20)"}, "BEARISH (below EMA-20)"
        ),
        LabelRule(
            {"ema_12 > ema_26": "BULLISH (EMA-12 > EMA-26)"},
            "BEARISH (EMA-12 < EMA-26)",
        ),
    ],
)
RSI_FAMILY = SignalFamily(
    "RSI",
    "rsi_signal",
    RSI,
    [
        LabelRule(
            {
                "rsi_14 > 70": "BEARISH (Overbought)",
                "rsi_14 < 30": "BULLISH (Oversold)",
                "rsi_14 > 50": "BULLISH (Above midline)",
            },
            "BEARISH (Below midline)",
        )
    ],
)
MACD_FAMILY = SignalFamily(
    "MACD",
    "macd_signal",
    MACD,
    [
        LabelRule(
            {"macd_line > signal_line": "BULLISH (MACD above signal)"},
            "BEARISH (MACD below signal)",
        ),
        LabelRule(
            {"histogram > 0": "BULLISH (Positive histogram)"},
            "BEARISH (Negative histogram)",
        ),
    ],
)
BOLLINGER_FAMILY = SignalFamily(
    "Bollinger Bands",
    "bollinger_signal",
    BANDS,
    [
        LabelRule(
            {
                "percent_b > 0.8": "BEARISH (Near upper band - overbought)",
                "percent_b < 0.2": "BULLISH (Near lower band - oversold)",
                "percent_b > 0.5": "BULLISH (Above middle band)",
            },
            "BEARISH (Below middle band)",
        )
    ],
)
VOLUME_FAMILY = SignalFamily(
    "Volume",
    "volume_signal",
    IndicatorSet(),
    [
        LabelRule(
            {"total_volume > volume_mean_7": "BULLISH (Above average volume)"},
            "BEARISH (Below average volume)",
        )
    ],
)
PRICE_FAMILIES = (SMA_FAMILY, EMA_FAMILY, RSI_FAMILY, MACD_FAMILY, BOLLINGER_FAMILY)
FAMILIES = (*PRICE_FAMILIES, VOLUME_FAMILY)

# Maps the percentage of bullish votes to a verdict.
VERDICT_RULE = LabelRule(
    {
        "bullish_pct >= 70": "STRONGLY BULLISH",
        "bullish_pct >= 60": "BULLISH",
        "bullish_pct >= 40": "NEUTRAL",
        "bullish_pct >= 30": "BEARISH",
    },
    "STRONGLY BEARISH",
)

VOTING_INDICATORS = reduce(operator.or_, (family.needs for family in FAMILIES))


def with_volume_mean(
    panel: DataFrame, partition_by: Sequence[str] = ("series",)
) -> DataFrame:
    """Add ``volume_mean_7``, the seven-row rolling mean volume for each series."""
    aggregations = {
        "volume_mean_7": RollingMean("total_volume", VOLUME_WINDOW_ROWS, min_periods=1)
    }
    return with_rolling(panel, aggregations, partition_by)


def with_signals(
    panel: DataFrame, families: Iterable[SignalFamily] = FAMILIES
) -> DataFrame:
    """Add one signal column per family."""
    return panel.withColumns(
        {
            family.column: concat_ws(
                LABEL_SEPARATOR, *(rule.column() for rule in family.rules)
            )
            for family in families
        }
    )


def with_verdict(signals: DataFrame) -> DataFrame:
    """Add vote counts and the verdict. A family with mixed labels counts towards both sides."""

    def count_sql(side: str) -> str:
        return " + ".join(
            f"int(contains({family.column}, '{side}'))" for family in FAMILIES
        )

    return (
        signals.selectExpr(
            "*",
            f"{count_sql('BULLISH')} AS bullish_count",
            f"{count_sql('BEARISH')} AS bearish_count",
        )
        .selectExpr(
            "*", "100 * bullish_count / (bullish_count + bearish_count) AS bullish_pct"
        )
        .withColumn("overall_sentiment", VERDICT_RULE.column())
    )


def score(panel: DataFrame, partition_by: Sequence[str] = ("series",)) -> DataFrame:
    """Add the six signals and the verdict to every panel row."""
    return with_verdict(with_signals(with_volume_mean(panel, partition_by)))


def score_latest(
    panel: DataFrame, partition_by: Sequence[str] = ("series",)
) -> DataFrame:
    """Return the latest panel row for each series, with its signals and verdict."""
    # Uses the same window ordering as the volume mean, so no extra sort is needed.
    next_date_sql = f"lead(close_date) OVER ({window_clause(partition_by)})"
    flagged = with_volume_mean(
        panel.selectExpr("*", f"{next_date_sql} IS NULL AS _is_latest"), partition_by
    )
    return with_verdict(with_signals(flagged.filter("_is_latest").drop("_is_latest")))
