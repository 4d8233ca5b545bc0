"""Exponential moving averages (EMAs), the only indicators that Spark windows cannot express.

With ``a = 2 / (span + 1)``, an EMA starts at the first price and is forward-filled over missing
prices. For a price ``x`` after ``g`` missing ones it becomes ``(k * previous + a * x) / (k + a)``,
where ``k = (1 - a) ** (g + 1)``.

Spark partitions and sorts the rows. Each task then iterates over its Arrow batches, many series at
a time, and keeps about a dozen state values between batches, so no series has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tidegauge.functions.windows import window_clause

# EMA spans for MACD and RSI.
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_SPAN = 14

# While a price is flat, its average gain and loss decay at the same rate and the RSI is constant.
# Decay stops at this threshold, since underflow would lose their ratio. The residual is negligible
# compared with any later price move.
MIN_PRICE_MOVE = 1e-250

ColumnArrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Recurrences:
    """Specifies which EMAs to compute: of the price, its MACD line, and its gains and losses."""

    spans: tuple[int, ...] = ()
    signal: bool = False
    moves: bool = False

    @property
    def columns(self) -> list[str]:
        """The output columns of a scan. ``unpriced_bars`` counts the rows since the last price."""
        return [
            *(f"ema_{span}" for span in self.spans),
            *(["signal_line"] if self.signal else []),
            "unpriced_bars",
            *(["avg_gain", "avg_loss"] if self.moves else []),
        ]

    @property
    def state(self) -> list[str]:
        """The columns needed to resume a scan from a series' last row."""
        return ["price", *self.columns]

    def advance(
        self, prices: np.ndarray, starts: np.ndarray, initial_state: ColumnArrays
    ) -> ColumnArrays:
        """Compute the state after each price in an array of concatenated series.

        Series ``i`` begins at ``starts[i]`` and resumes from ``initial_state[name][i]``, which is
        NaN in every column for a series without history.
        """
        packed = _PackedSeries(starts, len(prices), initial_state["unpriced_bars"])
        state = {"price": prices, "unpriced_bars": packed.rows_since(~np.isnan(prices))}
        for span in self.spans:
            state[f"ema_{span}"] = packed.average(
                prices, initial_state[f"ema_{span}"], span, gaps_age=True
            )
        if self.signal:
            macd_line = state[f"ema_{MACD_FAST}"] - state[f"ema_{MACD_SLOW}"]
            state["signal_line"] = packed.average(
                macd_line, initial_state["signal_line"], MACD_SIGNAL
            )
        if self.moves:
            prev_prices = np.roll(prices, 1)
            prev_prices[starts] = initial_state["price"]
            gain = packed.average(
                np.fmax(prices - prev_prices, 0), initial_state["avg_gain"], RSI_SPAN
            )
            loss = packed.average(
                np.fmax(prev_prices - prices, 0), initial_state["avg_loss"], RSI_SPAN
            )
            meets_threshold = gain + loss >= MIN_PRICE_MOVE
            state["avg_gain"] = packed.hold(
                gain, np.nan_to_num(initial_state["avg_gain"]), meets_threshold
            )
            state["avg_loss"] = packed.hold(
                loss, np.nan_to_num(initial_state["avg_loss"]), meets_threshold
            )
        return state


class _PackedSeries:
    """Concatenated series, each prefixed by a seed slot and a slot per carried-over null price."""

    def __init__(
        self, starts: np.ndarray, size: int, unpriced_bars: np.ndarray
    ) -> None:
        lengths = np.diff(starts, append=size)
        prefix_lengths = 1 + np.nan_to_num(unpriced_bars).astype(np.int64)
        offsets = np.cumsum(prefix_lengths)
        self._seed_slots = starts + offsets - prefix_lengths
        self._row_slots = np.arange(size) + np.repeat(offsets, lengths)
        self._ends = self._seed_slots + prefix_lengths + lengths
        # Bucket series of similar length into one grid, a column each, to minimise padding.
        packed_lengths = self._ends - self._seed_slots
        buckets = np.log2(packed_lengths) // 2
        self._grids = []
        for in_bucket in (buckets == bucket for bucket in np.unique(buckets)):
            steps = np.arange(packed_lengths[in_bucket].max())[:, None]
            self._grids.append(
                (self._seed_slots[in_bucket] + steps, steps < packed_lengths[in_bucket])
            )

    def average(
        self, values: np.ndarray, seeds: np.ndarray, span: int, gaps_age: bool = False
    ) -> np.ndarray:
        """Compute the EMA of ``values`` for each series.

        Set ``gaps_age`` only for price EMAs, which hold their value over missing prices while its
        weight decays. The other EMAs have already been updated on those rows.
        """
        slots = self._lay_out(values, seeds)
        for indices, in_bounds in self._grids:
            grid = np.where(in_bounds, slots.take(indices, mode="clip"), np.nan)
            slots[indices[in_bounds]] = _compute_column_emas(grid, span, gaps_age)[
                in_bounds
            ]
        return slots[self._row_slots]

    def rows_since(self, mask: np.ndarray) -> np.ndarray:
        """Count the rows since ``mask`` was last true within each series."""
        return (self._row_slots - self._latest(mask)).astype(np.float64)

    def hold(
        self, values: np.ndarray, seeds: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Forward-fill each series from rows where ``mask`` is true, falling back to its seed."""
        return self._lay_out(values, seeds)[self._latest(mask)]

    def _lay_out(self, values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        slots = np.full(self._ends[-1], np.nan)
        slots[self._seed_slots] = seeds
        slots[self._row_slots] = values
        return slots

    def _latest(self, mask: np.ndarray) -> np.ndarray:
        valid_slots = np.concatenate([self._seed_slots, self._row_slots[mask]])
        latest = np.zeros(self._ends[-1], np.int64)
        latest[valid_slots] = valid_slots
        return np.maximum.accumulate(latest)[self._row_slots]


def _compute_column_emas(grid: np.ndarray, span: int, gaps_age: bool) -> np.ndarray:
    """Compute the EMA of each column of ``grid``.

    pandas processes one column at a time, which suits a few long series. Many short series use a
    vectorised row-by-row update instead. Tests check that both paths are bitwise identical.
    """
    if len(grid) > grid.shape[1]:
        averages = (
            pd.DataFrame(grid)
            .ewm(span=span, adjust=False, ignore_na=not gaps_age)
            .mean()
        )
        return averages.to_numpy()
    alpha = 1 / (1 + (span - 1) / 2)
    averages = grid.copy()
    prev_weight = np.ones(grid.shape[1])
    for prev_ema, row in zip(averages, averages[1:]):
        is_missing = np.isnan(row)
        has_history = ~np.isnan(prev_ema)
        prev_weight[has_history & (gaps_age | ~is_missing)] *= 1 - alpha
        new_ema = (prev_weight * prev_ema + alpha * row) / (prev_weight + alpha)
        np.copyto(
            row,
            np.where(is_missing | (row == prev_ema), prev_ema, new_ema),
            where=has_history,
        )
        prev_weight[~is_missing] = 1
    return averages


def with_recurrences(
    df: DataFrame,
    recurrences: Recurrences,
    value_col: str = "price",
    by: Sequence[str] = ("series",),
    order: str = "close_date",
) -> DataFrame:
    """Add the requested EMAs of ``value_col`` for each series.

    If there is a ``carry`` column (a struct of ``recurrences.state``), a series resumes from the
    value in its first row, unless that is null. Input from a window with the same partitioning and
    ordering needs no extra shuffle or sort.
    """

    def scan_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        state: ColumnArrays = {}
        for values, row_numbers, *carry in batches:
            is_first = row_numbers.to_numpy() == 1
            starts = np.union1d([0], np.flatnonzero(is_first))
            initial_state = _extract_initial_state(starts, recurrences.state, *carry)
            if not is_first[0]:
                for name, seeds in initial_state.items():
                    seeds[0] = state[name][-1]
            state = recurrences.advance(
                _to_float64_array(values), starts, initial_state
            )
            averages = [
                pa.array(state[name], from_pandas=True) for name in recurrences.columns
            ]
            yield pa.StructArray.from_arrays(averages, recurrences.columns)

    # The window marks the start of each series and keeps its rows contiguous and sorted.
    numbered = df.selectExpr(
        "*", f"row_number() OVER ({window_clause(by, order)}) AS _row"
    )
    helper_cols = ["_row", "carry"] if "carry" in df.columns else ["_row"]
    # Each result depends on earlier rows, so mark the UDF nondeterministic to stop Spark pushing
    # filters below it. mapInArrow would not need this, but would send every column through Python.
    schema = ", ".join(f"{name} DOUBLE" for name in recurrences.columns)
    scan_result = arrow_udf(scan_batches, schema).asNondeterministic()(
        value_col, *helper_cols
    )
    return numbered.withColumn("_scanned", scan_result).selectExpr(
        f"* EXCEPT (_scanned, {', '.join(helper_cols)})", "_scanned.*"
    )


def _extract_initial_state(
    starts: np.ndarray, state_cols: Sequence[str], carry: pa.Array | None = None
) -> ColumnArrays:
    if carry is None:
        return {name: np.full(len(starts), np.nan) for name in state_cols}
    first_rows = carry.take(starts)
    return {
        name: _to_float64_array(pc.struct_field(first_rows, name))
        for name in state_cols
    }


def _to_float64_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.float64)
