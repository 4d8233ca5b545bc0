"""Backtesting and walk-forward evaluation of trading rules.

A step is the interval between consecutive priced bars of a series. Its position depends only on
data available at its start. Growth is tracked as log returns, so windows and aggregates can
compound it by summing.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegauge.functions.windows import (
    BY_DATE,
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    window_clause,
)

# Tolerance for ties: relative to the price for moving averages, absolute for log returns.
_TIE_TOLERANCE = 1e-9

_LOG_GROWTH_SQL = f"ln(price / lag(price) OVER ({BY_DATE})) AS log_growth"


def backtest(bars: DataFrame) -> DataFrame:
    """Compute the step count, steps held, entries, final equity and maximum drawdown per series.

    ``bars`` must have a positive ``price`` and a ``stance``: true to hold, false to exit to cash,
    or null to keep the previous position. Each series starts in cash with an equity of 1. Fees are
    not modelled.
    """
    is_held_sql = f"coalesce(last(stance, TRUE) OVER ({BY_DATE} {PRECEDING_FRAME}), FALSE) AS is_held"
    steps = bars.selectExpr(
        "series", "close_date", _LOG_GROWTH_SQL, is_held_sql
    ).dropna()
    equity_curve = steps.selectExpr(
        "*",
        f"is_held AND NOT lag(is_held, 1, FALSE) OVER ({BY_DATE}) AS is_entry",
        f"sum(IF(is_held, log_growth, 0)) OVER ({BY_DATE} {CUMULATIVE_FRAME}) AS log_equity",
    ).selectExpr(
        "*",
        f"greatest(0, max(log_equity) OVER ({BY_DATE} {CUMULATIVE_FRAME})) AS log_peak",
    )
    return equity_curve.groupBy("series").agg(
        expr("count(*) AS step_count"),
        expr("count_if(is_held) AS held_steps"),
        expr("count_if(is_entry) AS entries"),
        expr("exp(max_by(log_equity, close_date)) AS final_equity"),
        expr("exp(sum(log_growth)) AS hold_equity"),
        expr("abs(expm1(min(log_equity - log_peak))) AS max_drawdown"),
    )


def walk_forward(emas: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For each series and month, evaluate the EMA crossover that did best over all prior months.

    ``emas`` must have a positive ``price`` and an ``ema_<span>`` column for each span. A crossover
    is long for steps that start with its fast EMA above its slow EMA. Ties go to the shorter spans.
    """
    span_pairs = list(itertools.combinations(sorted(set(spans)), 2))
    if not span_pairs:
        raise ValueError("A crossover needs two different spans.")
    pair_cols = [f"pair_{fast}_{slow}" for fast, slow in span_pairs]
    position_exprs = (
        f"lag(ema_{fast} - ema_{slow} > {_TIE_TOLERANCE}D * price) OVER ({BY_DATE}) AS {name}"
        for name, (fast, slow) in zip(pair_cols, span_pairs)
    )
    month_start_sql = "trunc(close_date, 'month') AS month_start"
    monthly_returns = (
        emas.selectExpr("series", month_start_sql, _LOG_GROWTH_SQL, *position_exprs)
        .filter("log_growth IS NOT NULL")
        .groupBy("series", "month_start")
        .agg(
            expr("exp(sum(log_growth)) AS hold_growth"),
            *(expr(f"sum(IF({name}, log_growth, 0)) AS {name}") for name in pair_cols),
        )
    )
    over_prior_months = f"OVER ({window_clause(order='month_start')} {PRECEDING_FRAME})"
    candidates_sql = ", ".join(
        f"struct({fast} AS fast, {slow} AS slow, sum({name}) {over_prior_months} AS past, {name} AS now)"
        for name, (fast, slow) in zip(pair_cols, span_pairs)
    )
    best_pairs_sql = (
        f"filter(pairs, pair -> pair.past >= array_max(pairs.past) - {_TIE_TOLERANCE}D)"
    )
    return (
        monthly_returns.selectExpr(
            "series", "month_start", "hold_growth", f"array({candidates_sql}) AS pairs"
        )
        .selectExpr("*", f"inline(slice({best_pairs_sql}, 1, 1))")
        .selectExpr(
            "series",
            "month_start",
            "fast AS fast_span",
            "slow AS slow_span",
            "exp(past) AS past_growth",
            "exp(now) AS month_growth",
            "hold_growth",
        )
    )
