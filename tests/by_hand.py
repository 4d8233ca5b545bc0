"""Pure-Python reference implementations of the indicators, following their definitions."""

from __future__ import annotations

from collections.abc import Sequence

Values = Sequence[float | None]


def ema(values: Values, span: int) -> list[float | None]:
    alpha = 2 / (span + 1)
    average = None
    gap = 0
    averages = []
    for value in values:
        if value is None:
            gap += 1
        else:
            decay = 0 if average is None else (1 - alpha) ** (gap + 1)
            average = (decay * (average or 0) + alpha * value) / (decay + alpha)
            gap = 0
        averages.append(average)
    return averages


def signal_line(prices: Values) -> list[float | None]:
    ema_pairs = zip(ema(prices, 12), ema(prices, 26))
    return ema([None if fast is None else fast - slow for fast, slow in ema_pairs], 9)


def rsi(prices: Values) -> list[float | None]:
    deltas = [
        0 if None in pair else pair[1] - pair[0]
        for pair in zip([None, *prices], prices)
    ]
    gains, losses = (
        ema([max(sign * delta, 0) for delta in deltas], 14) for sign in (1, -1)
    )
    return [
        100 * gain / (gain + loss) if gain + loss else None
        for gain, loss in zip(gains, losses)
    ]
