"""Jobs that derive indicator tables from daily prices and downloaded bars."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.defaults import resolve_run_date
from tidegauge.operators import resample
from tidegauge.operators.changes import with_price_change
from tidegauge.operators.indicators import (
    BANDS,
    EMA_SPANS,
    RSI,
    SMA,
    IndicatorSet,
    compute_macd_from_emas,
    with_indicators,
    with_latest_indicators,
)
from tidegauge.operators.panel import filter_panel_rows
from tidegauge.operators.ranking import get_last_n_rows
from tidegauge.operators.rolling import RollingMean, RollingStd, with_rolling
from tidegauge.plans.reading import (
    read_bar_closes,
    read_closed_bars,
    read_refreshed_panel,
    read_stored_panel,
)
from tidegauge.session import cached, run_concurrently
from tidegauge.sources import tables
from tidegauge.sources.inputs import Source, read_input
from tidegauge.sources.outputs import Output, open_store
from tidegauge.sources.store import Store

SMA_WEEKS = 50


def sma(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the table of 10, 20 and 50-bar simple moving averages."""
    as_of = resolve_run_date(as_of)
    df = with_indicators(read_closed_bars(spark, source, as_of), SMA)
    return open_store(spark, output).rebuild(tables.SMA, df)


def ema(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
    spans: tuple[int, ...] = EMA_SPANS,
) -> DataFrame:
    """Rebuild the table of exponential moving averages, with a column for each of ``spans``.

    The MACD job and the report require the six standard spans and fail if the table lacks them.
    """
    as_of = resolve_run_date(as_of)
    if not spans or min(spans) < 1:
        raise ValueError("There must be a span, and each must be 1 or more.")
    df = with_indicators(
        read_closed_bars(spark, source, as_of), IndicatorSet(ema=tuple(spans))
    )
    return open_store(spark, output).rebuild(tables.build_ema_table(spans), df)


def macd(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the EMA table, then rebuild the MACD table from it."""
    as_of = resolve_run_date(as_of)
    store = open_store(spark, output)
    ema(spark, source, store, as_of)
    return macd_from_stored(store)


def macd_from_stored(store: Store) -> DataFrame:
    """Rebuild the MACD table from the existing EMA table."""
    return store.rebuild(tables.MACD, compute_macd_from_emas(store.read(tables.EMA)))


def rsi(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the relative strength index (RSI) table, using a smoothing span of 14."""
    as_of = resolve_run_date(as_of)
    df = with_indicators(read_closed_bars(spark, source, as_of), RSI)
    return open_store(spark, output).rebuild(tables.RSI, df)


def bollinger_bands(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the table of 20-bar Bollinger bands, including band width and %B."""
    as_of = resolve_run_date(as_of)
    df = with_indicators(read_closed_bars(spark, source, as_of), BANDS)
    return open_store(spark, output).rebuild(tables.BOLLINGER_BANDS, df)


def write_indicator_tables(bars: DataFrame, store: Store) -> None:
    """Rebuild all five indicator tables in a single pass over the bars."""
    # The result is already partitioned by series, but Spark loses that metadata after a Python UDF.
    first_table, *other_tables = (
        replace(table, pregrouped=True) for table in tables.INDICATOR_TABLES
    )
    with cached(with_indicators(bars)) as df:
        # Materialise the cache with one write first, or each write would run its own stage for it.
        store.replace(first_table, df)
        run_concurrently(
            store.spark, lambda table: store.replace(table, df), other_tables
        )


def indicator_panel(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the five indicator tables and join them to prices for the last 180 closed days.

    If ``source`` is the output of a refresh, its existing tables are joined and nothing is written.
    """
    as_of = resolve_run_date(as_of)
    if (panel := read_refreshed_panel(spark, source, as_of)) is not None:
        return panel
    store = open_store(spark, output)
    write_indicator_tables(read_closed_bars(spark, source, as_of), store)
    return read_stored_panel(read_input(spark, source, "daily_prices"), store, as_of)


def latest_indicators(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the latest panel row for each series, with the unrounded values used in its report."""
    as_of = resolve_run_date(as_of)
    panel = filter_panel_rows(
        with_latest_indicators(read_closed_bars(spark, source, as_of)), as_of
    )
    return get_last_n_rows(panel, 1).select(*tables.INDICATORS.columns)


def rolling_moments(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    window_size: int = 200,
) -> DataFrame:
    """Compute the rolling mean and sample standard deviation over windows with no null prices."""
    as_of = resolve_run_date(as_of)
    aggregations = {
        "rolling_mean": RollingMean("price", window_size),
        "rolling_std": RollingStd("price", window_size),
    }
    return with_rolling(read_closed_bars(spark, source, as_of), aggregations)


def price_change(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute each bar's price change from the previous bar, split into gain and loss."""
    as_of = resolve_run_date(as_of)
    return with_price_change(read_closed_bars(spark, source, as_of)).drop("price")


def weekly_close(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Resample daily prices to Monday-to-Sunday weeks, keeping empty weeks."""
    as_of = resolve_run_date(as_of)
    return resample.resample_weekly(read_closed_bars(spark, source, as_of))


def weekly_sma(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the 50-week SMA from five years of coin bars. An empty week causes 50 null values."""
    as_of = resolve_run_date(as_of)
    averages = _compute_weekly_sma(spark, source, as_of)
    return open_store(spark, output).rebuild(tables.WEEKLY_SMA, averages)


def price_vs_weekly_sma(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compare each daily close with the 50-week SMA as of the last completed week."""
    as_of = resolve_run_date(as_of)
    averages = _compute_weekly_sma(spark, source, as_of).filter(
        "sma50_close IS NOT NULL"
    )
    valid_bars = read_closed_bars(spark, source, as_of).filter("price IS NOT NULL")
    return (
        valid_bars.selectExpr("*", "next_day(close_date - 8, 'Sun') AS week_end")
        .join(averages, ["series", "week_end"])
        .selectExpr(
            "series",
            "close_date",
            "week_end",
            "price",
            "sma50_close",
            "try_divide(price, sma50_close) AS price_ratio",
            "price > sma50_close AS is_above",
        )
    )


def _compute_weekly_sma(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    daily_closes = read_bar_closes(spark, source, "coin", as_of, years=5)
    weekly_closes = resample.resample_weekly(daily_closes, "close_price", "bar_date")
    return with_rolling(
        weekly_closes,
        {"sma50_close": RollingMean("close_price", SMA_WEEKS)},
        order="week_end",
    )
