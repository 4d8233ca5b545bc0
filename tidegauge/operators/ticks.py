"""Tick-level indicators for skewed feeds, where one series may hold a large share of the rows.

Long series are partitioned into time blocks. Each block needs little state from earlier blocks: the
last few prices for a window, or a few running averages for a recurrence. Given that state, blocks
run in parallel and produce the same result as a single pass over the whole series.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tidegauge.functions.windows import window_clause
from tidegauge.operators.blocks import Blocks
from tidegauge.operators.indicators import (
    BAND_LENGTH,
    BANDS,
    IndicatorSet,
    with_recursive_indicators,
    with_window_indicators,
)
from tidegauge.operators.ranking import get_latest_per_group
from tidegauge.operators.recurrences import (
    MIN_PRICE_MOVE,
    MACD_FAST,
    MACD_SIGNAL,
    MACD_SLOW,
    RSI_SPAN,
    Recurrences,
    with_recurrences,
)

_POINT_COLUMNS = ("series", "ts", "point_id", "price")
_BLOCK_KEY = ("series", "block")

State = Mapping[str, float]


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Return the points with a non-null timestamp and price."""
    return points.where("ts IS NOT NULL AND price IS NOT NULL")


def deduplicate_ticks(points: DataFrame) -> DataFrame:
    """Keep the last valid point received for each series and timestamp."""
    return get_latest_per_group(
        filter_valid_points(points).select(*_POINT_COLUMNS),
        ["series", "ts"],
        ["point_id"],
    )


def _pre_aggregate_duplicates(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Return the valid points, deduplicated up front if heavy duplication would skew a block."""
    return (
        deduplicate_ticks(points)
        if blocks.has_piles
        else filter_valid_points(points).select(*_POINT_COLUMNS)
    )


def _deduplicate_within_blocks(points: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_ticks``, but reuse the indicators' shuffle and sort."""
    is_last_sql = f"NOT ts <=> lead(ts) OVER ({window_clause(_BLOCK_KEY, 'ts, point_id')}) AS is_last"
    return points.selectExpr("*", is_last_sql).where("is_last").drop("is_last")


def with_tick_bands(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Deduplicate ticks and add Bollinger bands over each tick and the 19 preceding it."""
    ticks = _with_block_overlap(points, blocks, before=BAND_LENGTH - 1, after=0)
    ticks_with_bands = with_window_indicators(ticks, BANDS, _BLOCK_KEY, "ts")
    return ticks_with_bands.where("is_own").drop("is_own", "block", "point_id")


def with_frame_median(points: DataFrame, blocks: Blocks, radius: int) -> DataFrame:
    """Deduplicate ticks and add ``frame_size`` and ``frame_median`` over a centred window.

    The window frame covers the current tick and up to ``radius`` ticks on either side.
    """
    frame = f"{window_clause(_BLOCK_KEY, 'ts')} ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
    return (
        _with_block_overlap(points, blocks, before=radius, after=radius)
        .selectExpr("*", f"sort_array(collect_list(price) OVER ({frame})) AS prices")
        .where("is_own")
        .selectExpr(
            *_POINT_COLUMNS,
            "size(prices) AS frame_size",
            "(prices[(frame_size - 1) >> 1] + prices[frame_size >> 1]) / 2 AS frame_median",
        )
    )


def _with_block_overlap(
    points: DataFrame, blocks: Blocks, before: int, after: int
) -> DataFrame:
    """Return each block's deduplicated ticks, flagged ``is_own``, plus its overlap ticks."""
    valid_points = _pre_aggregate_duplicates(points, blocks)
    ticks = blocks.assign(valid_points).withColumn("is_own", lit(True))
    if blocks.cuts is not None:
        overlap = _get_overlap_ticks(
            _deduplicate_within_blocks(blocks.assign_long(valid_points)), before, after
        )
        ticks = ticks.unionByName(overlap, allowMissingColumns=True)
    return _deduplicate_within_blocks(ticks)


def _get_overlap_ticks(ticks: DataFrame, before: int, after: int) -> DataFrame:
    """Return the ticks just before and after each block. They may span several short blocks."""
    block_window = window_clause(_BLOCK_KEY, "ts")
    series_window = window_clause(order="block")
    near_boundary_sql = f"""lead(ts, {max(before, 1)}) OVER ({block_window}) IS NULL
                      OR row_number() OVER ({block_window}) <= {after} AS near_an_end"""
    boundary_ticks = (
        ticks.selectExpr("*", near_boundary_sql)
        .where("near_an_end")
        .groupBy(*_BLOCK_KEY)
        .agg(expr("collect_list(struct(ts, price)) AS ends"))
    )

    def build_overlap_exprs(count: int, frame: str, ascending: bool) -> list[str]:
        neighbours_sql = (
            f"flatten(collect_list(ends) OVER ({series_window} ROWS BETWEEN {frame}))"
        )
        return (
            [f"slice(sort_array({neighbours_sql}, {ascending}), 1, {count})"]
            if count
            else []
        )

    overlap_exprs = [
        *build_overlap_exprs(
            before, f"{before} PRECEDING AND 1 PRECEDING", ascending=False
        ),
        *build_overlap_exprs(
            after, f"1 FOLLOWING AND {after} FOLLOWING", ascending=True
        ),
    ]
    overlap = boundary_ticks.selectExpr(
        *_BLOCK_KEY, f"concat({', '.join(overlap_exprs)}) AS margin"
    )
    return overlap.selectExpr(*_BLOCK_KEY, "inline(margin)")


def with_tick_recurrences(
    points: DataFrame, indicators: IndicatorSet, blocks: Blocks
) -> DataFrame:
    """Deduplicate ticks and add the requested EMAs, MACD and RSI over each series' full history.

    This is a parallel prefix scan (Blelloch, "Prefix Sums and Their Applications", 1990): each
    block of a long series is first summarised as if the series began there, the one-row summaries
    are scanned to find the state at each boundary, and all blocks then run from that initial state.
    """
    valid_points = _pre_aggregate_duplicates(points, blocks)
    ticks = _deduplicate_within_blocks(blocks.assign(valid_points))
    if blocks.cuts is not None:
        carries = _compute_block_carries(
            _deduplicate_within_blocks(blocks.assign_long(valid_points)),
            indicators.recurrences,
        )
        # Safe to broadcast: one row per block boundary, and the number of boundaries is capped.
        ticks = ticks.join(broadcast(carries), ["series", "ts"], "left")
    return with_recursive_indicators(ticks, indicators, _BLOCK_KEY, "ts").drop(
        "block", "point_id"
    )


def _compute_block_carries(ticks: DataFrame, recurrences: Recurrences) -> DataFrame:
    """Compute the initial state of each block after a series' first, keyed by its first tick."""
    state_cols = recurrences.state
    summaries = (
        with_recurrences(ticks, recurrences, "price", _BLOCK_KEY, "ts")
        .groupBy(*_BLOCK_KEY)
        .agg(
            expr("min(ts) AS first_ts"),
            expr("count(*) AS ticks"),
            expr("min_by(price, ts) AS first_price"),
            *(expr(f"max_by({name}, ts) AS {name}") for name in state_cols),
        )
        .selectExpr("* EXCEPT (first_ts)", "unix_micros(first_ts) AS first_micros")
    )

    def propagate_state(blocks: pd.DataFrame) -> pd.DataFrame:
        first_block, *remaining_blocks = blocks.sort_values("block").to_dict("records")
        state, carries = first_block, []
        for block in remaining_blocks:
            carries.append(
                [block["series"], block["first_micros"], *map(state.get, state_cols)]
            )
            state = _compute_block_end_state(block, state, recurrences)
        return pd.DataFrame(carries, columns=["series", "first_micros", *state_cols])

    schema = ", ".join(
        ["series STRING", "first_micros BIGINT", *(f"{n} DOUBLE" for n in state_cols)]
    )
    initial_states = summaries.groupBy("series").applyInPandas(propagate_state, schema)
    return initial_states.selectExpr(
        "series",
        "timestamp_micros(first_micros) AS ts",
        f"struct({', '.join(state_cols)}) AS carry",
    )


def _compute_block_end_state(
    block: State, before: State, recurrences: Recurrences
) -> State:
    """Compute a block's end state from its summary and its initial state, ``before``.

    A block computed in isolation assumes all earlier prices equal its first price. The averages are
    linear, so the resulting error decays geometrically and can be corrected in closed form.
    """
    num_ticks, end_state = block["ticks"], dict(block)
    errors = {
        span: before[f"ema_{span}"] - block["first_price"] for span in recurrences.spans
    }
    for span, error in errors.items():
        end_state[f"ema_{span}"] += error * _decay_factor(span) ** num_ticks
    if recurrences.signal:
        signal_decay = _decay_factor(MACD_SIGNAL)
        end_state["signal_line"] += before["signal_line"] * signal_decay**num_ticks
        for span, sign in ((MACD_FAST, 1), (MACD_SLOW, -1)):
            decay = _decay_factor(span)
            error_weight = (
                (1 - signal_decay)
                * decay
                * (decay**num_ticks - signal_decay**num_ticks)
                / (decay - signal_decay)
            )
            end_state["signal_line"] += sign * errors[span] * error_weight
    if recurrences.moves:
        decay = _decay_factor(RSI_SPAN)
        price_change = block["first_price"] - before["price"]
        gain = decay * before["avg_gain"] + (1 - decay) * max(price_change, 0)
        loss = decay * before["avg_loss"] + (1 - decay) * max(-price_change, 0)
        if gain + loss > 0:
            total_decay = max(decay ** (num_ticks - 1), MIN_PRICE_MOVE / (gain + loss))
            end_state["avg_gain"] += gain * total_decay
            end_state["avg_loss"] += loss * total_decay
    return end_state


def _decay_factor(span: int) -> float:
    return 1 - 2 / (span + 1)
