"""Incremental indicator computation from saved state, without rereading the price history.

The state has one row per series: the running averages as of its latest bar (``carry``) and the 49
bars of lookback needed by a 50-bar window (``recent_bars``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegauge.functions.windows import BY_DATE, UNBOUNDED_FRAME
from tidegauge.operators.indicators import (
    ALL_INDICATORS,
    RECURSIVE_INDICATORS,
    with_indicators,
    with_latest_indicators,
    with_recursive_indicators,
    with_window_indicators,
)
from tidegauge.operators.ranking import get_last_n_rows

STATE_LOOKBACK_BARS = ALL_INDICATORS.longest_frame - 1

_IS_DUPLICATE_SQL = f"close_date <=> lag(close_date) OVER ({BY_DATE}) AS is_repeat"


def compute_incremental_recurrences(
    bars: DataFrame, state: DataFrame | None
) -> DataFrame:
    """Compute EMAs, MACD and RSI for bars newer than their series' row in ``state``.

    These need only the saved ``carry``, not earlier bars. Duplicate bars are dropped.
    """
    bars = bars.select("series", "close_date", "price")
    if state is not None:
        bars = bars.join(
            state.withColumnRenamed("close_date", "covered"), "series", "left"
        )
        bars = bars.filter("covered IS NULL OR close_date > covered").drop("covered")
    is_latest = f"lead(close_date) OVER ({BY_DATE}) IS NULL AS is_latest"
    deduped = bars.selectExpr("*", _IS_DUPLICATE_SQL).filter("NOT is_repeat")
    return with_indicators(
        deduped.selectExpr("* EXCEPT (is_repeat)", is_latest), RECURSIVE_INDICATORS
    )


def get_latest_carries(new_rows: DataFrame) -> DataFrame:
    """Return each series' latest ``carry`` from ``compute_incremental_recurrences`` output."""
    carry_expr = f"struct({', '.join(RECURSIVE_INDICATORS.recurrences.state)}) AS carry"
    return new_rows.filter("is_latest").selectExpr("series", "close_date", carry_expr)


def compute_incremental_indicators(
    bars: DataFrame, state: DataFrame | None, skip_backlog: bool = False
) -> DataFrame:
    """Compute all indicators for bars newer than their series' ``state``.

    Results match a full recomputation regardless of batch boundaries. Duplicate and already
    processed bars are dropped. With ``skip_backlog``, the initial run also omits bars that are
    too old to be stored in the state.
    """
    if state is None:
        deduped = (
            bars.selectExpr("*", _IS_DUPLICATE_SQL)
            .filter("NOT is_repeat")
            .drop("is_repeat")
        )
        if skip_backlog:
            return with_latest_indicators(deduped, prices=STATE_LOOKBACK_BARS)
        return with_indicators(deduped)
    # Lookback bars fill the windows and are then dropped. Recurrences resume from saved averages.
    lookback_bars = state.selectExpr(
        "series", "carry", "posexplode(recent_bars) AS (position, bar)"
    ).selectExpr(
        "series", "IF(position = 0, carry, NULL) AS saved", "bar.*", "TRUE AS is_old"
    )
    combined = bars.selectExpr("*", "FALSE AS is_old").unionByName(
        lookback_bars, allowMissingColumns=True
    )
    series_window = f"OVER ({BY_DATE} {UNBOUNDED_FRAME})"
    flagged = combined.selectExpr(
        "* EXCEPT (saved)",
        _IS_DUPLICATE_SQL,
        f"close_date <= max(IF(is_old, close_date, NULL)) {series_window} AS is_covered",
        f"first(saved, TRUE) {series_window} AS carry",
    )
    history = flagged.filter("is_old OR (is_covered IS NOT TRUE AND NOT is_repeat)")
    new_rows = with_window_indicators(
        history.drop("is_repeat", "is_covered"), ALL_INDICATORS
    ).filter("NOT is_old")
    return with_recursive_indicators(new_rows.drop("is_old"), ALL_INDICATORS)


def update_state(new_rows: DataFrame, state: DataFrame | None) -> DataFrame:
    """Merge ``compute_incremental_indicators`` output into the per-series state."""
    carry_fields = ", ".join(ALL_INDICATORS.recurrences.state)
    updates = (
        get_last_n_rows(new_rows, STATE_LOOKBACK_BARS)
        .groupBy("series")
        .agg(
            expr(f"max_by(struct({carry_fields}), close_date) AS carry"),
            expr("sort_array(collect_list(struct(close_date, price))) AS recent_bars"),
        )
    )
    if state is None:
        return updates
    joined = state.alias("old").join(updates.alias("new"), "series", "full")
    merged_bars = (
        "concat(coalesce(old.recent_bars, array()), coalesce(new.recent_bars, array()))"
    )
    return joined.selectExpr(
        "series",
        "coalesce(new.carry, old.carry) AS carry",
        f"reverse(slice(reverse({merged_bars}), 1, {STATE_LOOKBACK_BARS})) AS recent_bars",
    )
