"""Jobs that maintain stored tables incrementally."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from tidegauge.defaults import PRICE_MEASURES, resolve_run_date
from tidegauge.feeds.charts import MARKET_CHART, newest_chart_closes
from tidegauge.feeds.responses import loading
from tidegauge.operators.incremental import update_state, compute_incremental_indicators
from tidegauge.operators.indicators import (
    IndicatorSet,
    with_indicators,
    with_latest_indicators,
)
from tidegauge.operators.panel import filter_recently_priced
from tidegauge.operators.periods import (
    PANEL_DAYS,
    filter_closed_days,
    filter_date_range,
)
from tidegauge.operators.signals import (
    VOLUME_WINDOW_ROWS,
    VOTING_INDICATORS,
    score_latest,
)
from tidegauge.plans.exports import import_price_csv
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import broadcast_if_small, cached, checkpoint
from tidegauge.sources.inputs import Source, read_input
from tidegauge.sources.outputs import open_warehouse
from tidegauge.sources.tables import (
    INDICATOR_STATE,
    INDICATORS,
    MERGED_PRICES,
    VERDICT_HISTORY,
)
from tidegauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lookback window of the chart feed, which limits the history available to a daily run.
FEED_DAYS = 365

_RUNS_PER_COMMIT = 7
_BAR_KEY = ["series", "close_date"]


def upsert_daily_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each series' latest chart response into the price table, preserving older history.

    If the table does not exist, it is seeded from ``daily_prices``. A null from the feed never
    overwrites a stored value. The merge is atomic: an interruption leaves the old or the new table.
    """
    warehouse = open_warehouse(spark, output)
    if not warehouse.exists(MERGED_PRICES):
        prices = read_input(spark, source, "daily_prices")
        warehouse.replace(
            MERGED_PRICES, prices.selectExpr("*", "'kept' AS merge_action")
        )
    responses = read_input(spark, source, "chart_payloads")
    with loading(
        responses, MARKET_CHART, MERGED_PRICES, warehouse.replace
    ) as valid_responses:
        incoming = newest_chart_closes(valid_responses).selectExpr(
            "*", "'inserted' AS merge_action"
        )
        rewritten_months = warehouse.merge(
            MERGED_PRICES, incoming, _coalesce_with_stored
        )
    # Month partitions that were not rewritten still hold the merge_action of an earlier merge.
    was_rewritten = MERGED_PRICES.period().isin(*rewritten_months)
    action = when(was_rewritten, col("merge_action")).otherwise("kept")
    return warehouse.read(MERGED_PRICES).withColumn("merge_action", action)


def _coalesce_with_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    joined = stored.alias("old").join(incoming.alias("new"), _BAR_KEY, "full")
    return joined.selectExpr(
        *_BAR_KEY,
        *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in PRICE_MEASURES),
        """CASE WHEN new.merge_action IS NULL THEN 'kept'
                WHEN old.merge_action IS NULL THEN 'inserted'
                ELSE 'updated' END AS merge_action""",
    )


def rebuild_corrected_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Apply price corrections from CSV files, then rebuild and return the affected indicator rows.

    A series is affected from its earliest correction onward. The stored indicators are first
    extended to ``as_of``, so a new output is seeded from the uncorrected prices. Corrections are
    then applied to the stored prices, so they accumulate across runs.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    _load_incremental(warehouse, read_closed_bars(spark, source, as_of), as_of)
    imported = filter_closed_days(import_price_csv(spark, source, warehouse), as_of)
    corrections = imported.filter("price IS NOT NULL")
    earliest_corrections = corrections.groupBy("series").agg(
        expr("min(close_date) AS since")
    )
    start_dates = broadcast_if_small(earliest_corrections)

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.join(start_dates, "series").filter("close_date >= since").drop("since")
        )

    rebuilt = _recompute_with_overrides(
        warehouse.read_series(INDICATORS, start_dates), corrections
    )
    warehouse.merge(INDICATORS, filter_affected(rebuilt))
    # Update the state too, so later incremental runs continue from the corrected history.
    warehouse.merge(INDICATOR_STATE, update_state(rebuilt, None))
    return filter_affected(filter_closed_days(warehouse.read(INDICATORS), as_of))


def extend_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    since: date | None = None,
) -> DataFrame:
    """Append indicators for newly closed days and return the stored rows from ``since`` onward.

    ``since`` defaults to the start of the month containing the last closed day. Earlier prices are
    read only if no run has processed them, so a new output starts with a full initial load, and a
    newly listed series is backfilled from its available history.
    """
    as_of = resolve_run_date(as_of)
    since = min(since or (as_of - timedelta(1)).replace(day=1), as_of)
    warehouse = open_warehouse(spark, output)
    bars = read_closed_bars(spark, source, as_of)
    _load_incremental(warehouse, bars, since)
    _load_incremental(warehouse, bars, as_of, again_from=since)
    return filter_closed_days(warehouse.read_since(INDICATORS, since), as_of)


def _load_incremental(
    warehouse: Warehouse, bars: DataFrame, end: date, again_from: date = date.max
) -> None:
    """Load the days before ``end``, starting at the earlier of the watermark and ``again_from``."""
    watermark = warehouse.bookmark(INDICATOR_STATE, "covered")
    start = min(watermark.day, again_from)
    if start >= end:
        return
    batch = filter_date_range(bars, "close_date", start, end - timedelta(1))
    if warehouse.exists(INDICATOR_STATE):
        new_bars = batch.join(
            warehouse.read_since(INDICATORS, start), _BAR_KEY, "left_anti"
        )
        _rebuild_stale_series(warehouse, bars, new_bars)
    append_indicators(batch, warehouse)
    watermark.advance(end)


def _rebuild_stale_series(
    warehouse: Warehouse, bars: DataFrame, new_bars: DataFrame
) -> None:
    """Recompute the full history of each series whose new bars cannot be applied incrementally.

    This covers newly listed series and late-arriving bars that land after a later bar or correction.
    """
    last_bar_dates = warehouse.read(INDICATOR_STATE).selectExpr(
        "series", "array_max(recent_bars.close_date) AS last_bar"
    )
    needs_rebuild = new_bars.join(last_bar_dates, "series", "left").filter(
        "(close_date > last_bar) IS NOT TRUE"
    )
    stale_series = checkpoint(needs_rebuild.select("series").distinct())
    if not stale_series.isEmpty():
        history = bars.join(broadcast_if_small(stale_series), "series", "left_semi")
        rebuilt = _recompute_with_overrides(
            history, warehouse.read_series(INDICATORS, stale_series)
        )
        # Write the state first: if the job fails between writes, a retry still sees the bars as new.
        warehouse.merge(INDICATOR_STATE, update_state(rebuilt, None))
        warehouse.merge(INDICATORS, rebuilt)


def _recompute_with_overrides(bars: DataFrame, overrides: DataFrame) -> DataFrame:
    """Compute all indicators over both sets of bars, preferring non-null prices from ``overrides``."""
    joined = bars.join(
        overrides.selectExpr(*_BAR_KEY, "price AS override"), _BAR_KEY, "full"
    )
    return checkpoint(
        with_indicators(
            joined.selectExpr(*_BAR_KEY, "coalesce(override, price) AS price")
        )
    )


def append_indicators(bars: DataFrame, warehouse: Warehouse) -> None:
    """Append indicator rows for the ``bars`` not yet covered by the saved state."""
    has_state = warehouse.exists(INDICATOR_STATE)
    state = warehouse.read_series(INDICATOR_STATE, bars) if has_state else None
    new_rows = compute_incremental_indicators(bars, state)
    # On the initial load, the new rows are the entire table. The state needs none of their window
    # columns, so recomputing it is cheaper than caching them.
    with cached(new_rows) if has_state else nullcontext():
        # Write the rows first: if the job fails between writes, a retry recomputes and skips them.
        warehouse.append_new(INDICATORS, new_rows)
        warehouse.merge(INDICATOR_STATE, update_state(new_rows, state))


def backfill_report_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Backfill the run dates in the last ``days`` days that are missing from the verdict history.

    Each run uses only the 365 days of prices available on its run date. A run date is committed
    atomically, so an interrupted job resumes with the dates still missing.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    start_date = as_of - timedelta(days - 1)

    def read_history() -> DataFrame:
        return warehouse.read_since(VERDICT_HISTORY, start_date).filter(
            f"as_of <= DATE '{as_of}'"
        )

    missing_dates = [start_date + timedelta(offset) for offset in range(days)]
    if warehouse.exists(VERDICT_HISTORY):
        existing_dates = {
            row.as_of for row in read_history().select("as_of").distinct().collect()
        }
        missing_dates = [
            run_date for run_date in missing_dates if run_date not in existing_dates
        ]
    bars = read_closed_bars(spark, source, as_of, "total_volume")
    for batch_start in range(0, len(missing_dates), _RUNS_PER_COMMIT):
        run_dates = missing_dates[batch_start : batch_start + _RUNS_PER_COMMIT]
        log.info("Backfilling the runs of %s", ", ".join(map(str, run_dates)))
        warehouse.merge(VERDICT_HISTORY, compute_verdicts_as_of(bars, run_dates))
    return read_history()


def compute_verdicts_as_of(bars: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute each series' latest point-in-time verdict for each of ``run_dates`` in one pass."""
    bars_in_range = filter_date_range(
        bars, "close_date", min(run_dates) - timedelta(FEED_DAYS), max(run_dates)
    )
    # Drop series that ended too long ago to appear in any panel. The window also makes the shuffle
    # happen before the bars are exploded by run date, rather than after.
    with_last_bar = bars_in_range.selectExpr(
        "*", "max(close_date) OVER (PARTITION BY series) AS last_bar"
    )
    bars_by_run = (
        with_last_bar.withColumn("as_of", explode(lit(list(run_dates))))
        .filter(f"datediff(as_of, close_date) BETWEEN 1 AND {FEED_DAYS}")
        .filter(f"datediff(as_of, last_bar) <= {PANEL_DAYS}")
        .drop("last_bar")
    )
    partition_cols = ("series", "as_of")
    required_indicators = VOTING_INDICATORS | IndicatorSet(ema=(200,))
    indicators = with_latest_indicators(
        bars_by_run, required_indicators, VOLUME_WINDOW_ROWS, partition_cols
    )
    panel = filter_recently_priced(
        indicators.filter(f"datediff(as_of, close_date) <= {PANEL_DAYS}")
    )
    return score_latest(panel, partition_cols)
