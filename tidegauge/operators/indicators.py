"""Technical indicators of a ``price`` column: moving averages, Bollinger bands, MACD and RSI."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidegauge.functions.windows import CUMULATIVE_FRAME, UNBOUNDED_FRAME, window_clause
from tidegauge.operators.recurrences import (
    MACD_FAST,
    MACD_SIGNAL,
    MACD_SLOW,
    Recurrences,
    with_recurrences,
)
from tidegauge.operators.rolling import (
    RollingStatistic,
    RollingMean,
    RollingStd,
    with_rolling,
)

# Standard periods in bars, and the Bollinger band half-width in standard deviations.
SMA_LENGTHS = (10, 20, 50)
EMA_SPANS = (9, 12, 26, 20, 50, 200)
BAND_LENGTH = 20
BAND_DEVIATIONS = 2

_MACD_LINE_SQL = f"ema_{MACD_FAST} - ema_{MACD_SLOW}"


@dataclass(frozen=True)
class IndicatorSet:
    """A set of indicators to compute. ``a | b`` returns the union."""

    sma: tuple[int, ...] = ()
    ema: tuple[int, ...] = ()
    macd: bool = False
    rsi: bool = False
    bands: bool = False

    def __or__(self, other: IndicatorSet) -> IndicatorSet:
        return IndicatorSet(
            sma=tuple(dict.fromkeys(self.sma + other.sma)),
            ema=tuple(dict.fromkeys(self.ema + other.ema)),
            macd=self.macd or other.macd,
            rsi=self.rsi or other.rsi,
            bands=self.bands or other.bands,
        )

    @property
    def longest_frame(self) -> int:
        """The longest rolling window among these indicators, in bars."""
        return max((*self.sma, BAND_LENGTH if self.bands else 1))

    @property
    def recurrences(self) -> Recurrences:
        """The running averages required by these indicators."""
        spans = self.ema + ((MACD_FAST, MACD_SLOW) if self.macd else ())
        return Recurrences(
            tuple(dict.fromkeys(spans)), signal=self.macd, moves=self.rsi
        )


SMA = IndicatorSet(sma=SMA_LENGTHS)
EMA = IndicatorSet(ema=EMA_SPANS)
MACD = IndicatorSet(macd=True)
RSI = IndicatorSet(rsi=True)
BANDS = IndicatorSet(bands=True)
RECURSIVE_INDICATORS = EMA | MACD | RSI
ALL_INDICATORS = SMA | BANDS | RECURSIVE_INDICATORS


def with_indicators(
    bars: DataFrame,
    indicators: IndicatorSet = ALL_INDICATORS,
    by: Sequence[str] = ("series",),
    order: str = "close_date",
) -> DataFrame:
    """Add the requested indicators to every bar using a single shuffle and sort.

    There is no lookahead: values depend only on the current and earlier bars of the same series.
    """
    # Compute windows first, since Spark loses partitioning information after a Python stage.
    windowed = with_window_indicators(bars, indicators, by, order)
    return with_recursive_indicators(windowed, indicators, by, order)


def with_latest_indicators(
    bars: DataFrame,
    indicators: IndicatorSet = ALL_INDICATORS,
    prices: int = 1,
    by: Sequence[str] = ("series",),
) -> DataFrame:
    """Like ``with_indicators``, but return only the trailing bars of each series.

    Output starts at the earliest of the last ``prices`` non-null prices. Recurrences run over the
    full history, while rolling windows run only over the output bars and their lookback.
    """
    window = window_clause(by)
    counted = bars.selectExpr(
        "*",
        f"count(price) OVER ({window} {UNBOUNDED_FRAME}) AS _prices",
        f"count(price) OVER ({window} {CUMULATIVE_FRAME}) AS _prices_so_far",
    )
    remaining_prices = "_prices - _prices_so_far"
    averages = with_recurrences(counted, indicators.recurrences, by=by)
    recent_bars = averages.filter(
        f"{remaining_prices} < {prices + indicators.longest_frame - 1}"
    )
    latest = with_window_indicators(recent_bars, indicators, by).filter(
        f"{remaining_prices} < {prices}"
    )
    return with_oscillators(latest.drop("_prices", "_prices_so_far"), indicators)


def with_window_indicators(
    bars: DataFrame,
    indicators: IndicatorSet,
    by: Sequence[str] = ("series",),
    order: str = "close_date",
) -> DataFrame:
    """Add the requested rolling-window indicators: SMAs and Bollinger bands.

    SMAs allow partial windows, while the bands require a full one. If all prices in the window
    are equal, ``bb_width`` is 0 and ``percent_b`` is null.
    """
    statistics: dict[str, RollingStatistic] = {
        f"sma_{length}": RollingMean("price", length, min_periods=1)
        for length in indicators.sma
    }
    if indicators.bands:
        statistics["middle_band"] = RollingMean("price", BAND_LENGTH)
        statistics["_std"] = RollingStd("price", BAND_LENGTH)
    if statistics:
        bars = with_rolling(bars, statistics, by, order)
    if not indicators.bands:
        return bars
    return bars.selectExpr(
        "* EXCEPT (_std)",
        f"middle_band + {BAND_DEVIATIONS} * _std AS upper_band",
        f"middle_band - {BAND_DEVIATIONS} * _std AS lower_band",
    ).selectExpr(
        "*",
        "upper_band - lower_band AS bb_width",
        "try_divide(price - lower_band, upper_band - lower_band) AS percent_b",
    )


def with_recursive_indicators(
    bars: DataFrame,
    indicators: IndicatorSet,
    by: Sequence[str] = ("series",),
    order: str = "close_date",
) -> DataFrame:
    """Add the requested indicators that depend on a series' full history: EMAs, MACD and RSI."""
    if indicators.recurrences == Recurrences():
        return bars
    return with_oscillators(
        with_recurrences(bars, indicators.recurrences, "price", by, order), indicators
    )


def with_oscillators(averages: DataFrame, indicators: IndicatorSet) -> DataFrame:
    """Derive MACD and RSI from running averages. RSI is null until the first price change."""
    exprs = []
    if indicators.macd:
        exprs += [
            f"{_MACD_LINE_SQL} AS macd_line",
            f"{_MACD_LINE_SQL} - signal_line AS histogram",
        ]
    if indicators.rsi:
        exprs += ["100 * try_divide(avg_gain, avg_gain + avg_loss) AS rsi_14"]
    return averages.selectExpr("*", *exprs)


def compute_macd_from_emas(emas: DataFrame) -> DataFrame:
    """Compute the MACD line, signal line and histogram from a table of EMAs."""
    macd_df = emas.selectExpr("series", "close_date", f"{_MACD_LINE_SQL} AS macd_line")
    return with_recurrences(
        macd_df, Recurrences((MACD_SIGNAL,)), "macd_line"
    ).selectExpr(
        "series",
        "close_date",
        "macd_line",
        f"ema_{MACD_SIGNAL} AS signal_line",
        f"macd_line - ema_{MACD_SIGNAL} AS histogram",
    )
