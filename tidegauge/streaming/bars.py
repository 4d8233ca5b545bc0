"""Streaming jobs for daily bars, which must arrive in date order per series across batches.

A bar whose day is still open is buffered in a staging table, where newer versions overwrite it, and
is processed by the first run after that day. A bar that is not newer than its series' last one is
ignored. Correcting a historical price changes every later value, so use
``rebuild_corrected_indicators`` for corrections.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegauge.defaults import resolve_run_date
from tidegauge.operators.incremental import (
    update_state,
    compute_incremental_indicators,
    compute_incremental_recurrences,
    get_latest_carries,
)
from tidegauge.operators.panel import filter_panel_rows
from tidegauge.operators.periods import (
    filter_closed_days,
    filter_lookback_window,
    filter_open_days,
)
from tidegauge.operators.ranking import get_last_n_rows
from tidegauge.operators.signals import VOLUME_WINDOW_ROWS, score_latest
from tidegauge.session import cached
from tidegauge.sources import tables
from tidegauge.sources.inputs import Source, repartition_if_small, stream_input
from tidegauge.sources.outputs import open_warehouse
from tidegauge.sources.schema import Table
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.runner import process_available_batches


def stream_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update EMA, MACD and RSI incrementally as daily bars arrive, without rereading history.

    The state for each series is one stored row with its last date and eleven numeric values. It is
    joined to the series' new bars, which then go through the same scan as in the daily jobs.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)

    def append_indicators(bars: DataFrame) -> None:
        state = _read_series_if_exists(warehouse, tables.STREAMED_INDICATOR_STATE, bars)
        with cached(compute_incremental_recurrences(bars, state)) as new_rows:
            # Write rows before state: after a crash in between, a retry skips them as duplicates.
            warehouse.append_new(tables.STREAMED_INDICATORS, new_rows)
            warehouse.merge(
                tables.STREAMED_INDICATOR_STATE, get_latest_carries(new_rows)
            )

    bars = stream_input(spark, source, "daily_prices", files_per_batch)
    _process_closed_bars(
        bars, warehouse, tables.STREAMED_INDICATORS, as_of, append_indicators
    )
    return filter_closed_days(warehouse.read(tables.STREAMED_INDICATORS), as_of)


def stream_latest_sentiment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a board of the latest sentiment for each series as daily bars arrive.

    The state is a table with one fixed-size row per series, so batches are scored with the same
    Spark windows and rules as the daily report. Each batch reads only the buckets for its series.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)

    def update_board(bars: DataFrame) -> None:
        state = _read_series_if_exists(warehouse, tables.SENTIMENT_BOARD_STATE, bars)
        board = _read_series_if_exists(warehouse, tables.SENTIMENT_BOARD, bars)
        with cached(
            compute_incremental_indicators(bars, state, skip_backlog=True)
        ) as new_rows:
            # Write the board first: after a crash in between, it already covers the replayed bars.
            updates = compute_board_updates(
                filter_panel_rows(new_rows, as_of), board, as_of
            )
            warehouse.merge(tables.SENTIMENT_BOARD, updates)
            warehouse.merge(tables.SENTIMENT_BOARD_STATE, update_state(new_rows, state))

    bars = stream_input(spark, source, "daily_prices", files_per_batch)
    _process_closed_bars(bars, warehouse, tables.SENTIMENT_BOARD, as_of, update_board)
    return filter_lookback_window(warehouse.read(tables.SENTIMENT_BOARD), as_of).drop(
        "recent_volumes"
    )


def compute_board_updates(
    panel: DataFrame, board: DataFrame | None, as_of: date
) -> DataFrame:
    """Return an updated board row for each series with panel rows newer than its current row."""
    df = panel
    if board is not None:
        board_dates = board.selectExpr("series", "close_date AS shown")
        new_rows = panel.join(board_dates, "series", "left").filter(
            "shown IS NULL OR close_date > shown"
        )
        volumes = filter_lookback_window(
            board.selectExpr("series", "inline(recent_volumes)"), as_of
        )
        df = new_rows.drop("shown").unionByName(volumes, allowMissingColumns=True)
    volumes_expr = (
        "collect_list(struct(close_date, total_volume)) OVER (PARTITION BY series)"
    )
    recent = get_last_n_rows(df, VOLUME_WINDOW_ROWS).withColumn(
        "recent_volumes", expr(volumes_expr)
    )
    # A series whose latest row comes from the stored volume history has no update.
    return filter_panel_rows(score_latest(recent), as_of)


def _process_closed_bars(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    as_of: date,
    process_bars: Callable[[DataFrame], None],
) -> None:
    """Pass bars before ``as_of`` to ``process_bars``, in order per series, and buffer the rest."""
    open_bars_table = tables.build_open_bars_table(table)

    def read_due_bars() -> DataFrame:
        return filter_closed_days(warehouse.read(open_bars_table), as_of)

    has_due_bars = warehouse.exists(open_bars_table) and not read_due_bars().isEmpty()

    def process_batch(batch: DataFrame, _: int) -> None:
        bars = filter_closed_days(batch, as_of)
        open_bars = filter_open_days(batch, as_of)
        if has_due_bars:
            # Process a buffered bar before later bars in its series, unless this batch replaces it.
            is_later = expr(
                "new.series = old.series AND new.close_date > old.close_date"
            )
            earlier_bars = (
                read_due_bars()
                .alias("old")
                .join(bars.alias("new"), is_later, "left_semi")
            )
            bars = bars.unionByName(
                earlier_bars.join(bars, list(open_bars_table.key), "left_anti")
            )
        else:
            bars = repartition_if_small(bars, "series")
        process_bars(bars)
        if not open_bars.isEmpty():
            warehouse.merge(
                open_bars_table, open_bars.dropDuplicates(open_bars_table.key)
            )

    process_available_batches(
        stream.select(*open_bars_table.columns), warehouse, table, process_batch
    )
    if has_due_bars:
        process_bars(read_due_bars())
        warehouse.replace(
            open_bars_table, filter_open_days(warehouse.read(open_bars_table), as_of)
        )


def _read_series_if_exists(
    warehouse: Warehouse, table: Table, bars: DataFrame
) -> DataFrame | None:
    return warehouse.read_series(table, bars) if warehouse.exists(table) else None
