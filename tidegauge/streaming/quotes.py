"""Streaming jobs for live quotes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, unix_seconds

from tidegauge.defaults import resolve_run_date, resolve_utc_run_time
from tidegauge.functions.dates import HOUR_SECONDS, close_date, epoch_date, utc_date
from tidegauge.operators.indicators import (
    BAND_LENGTH,
    BANDS,
    RECURSIVE_INDICATORS,
    with_indicators,
)
from tidegauge.operators.periods import filter_closed_days, filter_open_days
from tidegauge.operators.ranking import get_last_n_rows
from tidegauge.operators.resample import combine_closes, aggregate_daily_closes
from tidegauge.operators.ticks import filter_valid_points
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import cached
from tidegauge.sources import tables
from tidegauge.sources.inputs import Source, read_input, stream_input
from tidegauge.sources.outputs import open_warehouse
from tidegauge.sources.schema import Table
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.runner import process_available_batches

_BAR_KEY = ["series", "close_date"]


def stream_daily_close(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a daily price table from live quotes, merging late points and corrections."""
    warehouse = open_warehouse(spark, output)

    def process_batch(batch: DataFrame, _: int) -> None:
        warehouse.merge_changes(
            tables.LIVE_CLOSES, aggregate_daily_closes(batch), combine_closes
        )

    points = stream_input(spark, source, "price_points", files_per_batch)
    process_available_batches(points, warehouse, tables.LIVE_CLOSES, process_batch)
    return warehouse.read(tables.LIVE_CLOSES).select(*tables.DAILY_PRICES.columns)


def stream_closed_days(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
    grace_seconds: int = HOUR_SECONDS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish each daily close once, after a grace period, and store late points separately.

    A run ingests all available quotes, then publishes the closes before ``as_of`` whose grace
    period (by default, an hour after the day ends) has expired at ``run_time``; the rest stay
    pending. Lateness is based on each point's ``received_at`` rather than a watermark, so batch
    boundaries cannot change a close. Late points, and any that arrive after the close for their
    series and date has been published, are written to the ``late_points`` table.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    unpublished_dates = warehouse.day_set(tables.PENDING_CLOSES, "unpublished")
    is_late = epoch_date(unix_seconds("received_at") - grace_seconds) > utc_date("ts")

    def process_batch(batch: DataFrame, _: int) -> None:
        points = batch.withColumns({"close_date": close_date("ts"), "missed": is_late})
        if warehouse.exists(tables.PUBLISHED_CLOSES):
            published = warehouse.read_around(tables.PUBLISHED_CLOSES, points)
            points = points.join(
                published.selectExpr(*_BAR_KEY, "TRUE AS is_out"), _BAR_KEY, "left"
            )
            points = points.withColumn("missed", expr("missed OR is_out IS NOT NULL"))
        warehouse.append_new(tables.LATE_POINTS, points.filter("missed").distinct())
        with cached(aggregate_daily_closes(points.filter("NOT missed"))) as closes:
            unpublished_dates.add(_collect_distinct_dates(closes, "close_date"))
            warehouse.merge(tables.PENDING_CLOSES, closes, combine_closes)

    timestamped_points = stream_input(
        spark, source, "price_points", files_per_batch
    ).filter("ts IS NOT NULL")
    process_available_batches(
        timestamped_points, warehouse, tables.PENDING_CLOSES, process_batch
    )
    open_date = min(
        as_of,
        (
            resolve_utc_run_time(as_of, run_time) - timedelta(seconds=grace_seconds)
        ).date(),
    )
    # Quotes from the open date determine the previous day's close, so that close is not due yet.
    due_dates = {
        day for day in unpublished_dates.days if day < open_date - timedelta(1)
    }
    pending = warehouse.read_periods(tables.PENDING_CLOSES, due_dates)
    warehouse.append_new(tables.PUBLISHED_CLOSES, pending)
    unpublished_dates.discard(due_dates)
    return warehouse.read(tables.PUBLISHED_CLOSES)


def repair_closed_days(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish any due closes, then return the closes added or changed by late points.

    Corrections are not written to the published table. Upserting them into it would give the closes
    computed from all quotes.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    published = stream_closed_days(spark, source, warehouse.root, as_of)
    if not warehouse.exists(tables.LATE_POINTS):
        return published.limit(0)
    late_closes = aggregate_daily_closes(
        filter_closed_days(warehouse.read(tables.LATE_POINTS), as_of - timedelta(1))
    )
    on_time_closes = warehouse.read(tables.PENDING_CLOSES).join(
        late_closes, _BAR_KEY, "semi"
    )
    return (
        combine_closes(on_time_closes, late_closes)
        .select(*published.columns)
        .subtract(published)
    )


def stream_quotes_to_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily EMA, MACD and RSI directly from live quotes and return rows for closed days.

    A point that changes a close also changes every later value in its series, so each batch
    recomputes the affected series from their earliest affected date onward.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(aggregate_daily_closes(batch)) as closes:
            warehouse.merge_changes(tables.QUOTE_CLOSES, closes, combine_closes)
            affected_dates = closes.groupBy("series").agg(
                expr("sort_array(collect_list(close_date)) AS days")
            )
            warehouse.merge_changes(
                tables.QUOTED_DAYS, affected_dates, _merge_quoted_days
            )
            with cached(_find_recompute_ranges(warehouse, affected_dates)) as ranges:
                recomputed = with_indicators(
                    _read_closes_to_recompute(warehouse, ranges), RECURSIVE_INDICATORS
                )
                warehouse.merge(tables.QUOTE_INDICATORS, recomputed)

    points = stream_input(spark, source, "price_points", files_per_batch)
    process_available_batches(points, warehouse, tables.QUOTE_INDICATORS, process_batch)
    indicators = filter_closed_days(warehouse.read(tables.QUOTE_INDICATORS), as_of)
    return indicators.select(*tables.STREAMED_INDICATORS.columns)


def _merge_quoted_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    days = expr("sort_array(array_distinct(flatten(collect_list(days)))) AS days")
    return stored.unionByName(incoming).groupBy("series").agg(days)


def _find_recompute_ranges(
    warehouse: Warehouse, affected_dates: DataFrame
) -> DataFrame:
    """Return each series' quoted ``days`` from its earliest affected date onward.

    ``seed_day`` is the last quoted date before that range.
    """
    start_dates = affected_dates.selectExpr("series", "days[0] AS since")
    return (
        warehouse.read_series(tables.QUOTED_DAYS, start_dates)
        .join(start_dates, "series")
        .selectExpr(
            "series",
            "array_max(filter(days, day -> day < since)) AS seed_day",
            "filter(days, day -> day >= since) AS days",
        )
    )


def _read_closes_to_recompute(warehouse: Warehouse, ranges: DataFrame) -> DataFrame:
    """Read the closes in each range, with the indicator state from its seed day as ``carry``."""

    def read_by_keys(table: Table, keys: DataFrame) -> DataFrame:
        return warehouse.read_around(table, keys).join(keys, _BAR_KEY, "left_semi")

    close_keys = ranges.selectExpr("series", "explode(days) AS close_date")
    closes = read_by_keys(tables.QUOTE_CLOSES, close_keys).select(*_BAR_KEY, "price")
    if not warehouse.exists(tables.QUOTE_INDICATORS):
        return closes
    seed_keys = ranges.selectExpr("series", "seed_day AS close_date").dropna()
    carry_expr = f"struct({', '.join(RECURSIVE_INDICATORS.recurrences.state)}) AS carry"
    seeds = read_by_keys(tables.QUOTE_INDICATORS, seed_keys).selectExpr(
        "series", carry_expr
    )
    return closes.join(seeds, "series", "left")


def stream_band_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per series, day and side when quotes breach the previous day's bands.

    Each day's bands are computed once, when the price table has reached the previous day. Quotes
    that arrive before their series' bar are buffered in ``waiting_quotes`` and retried on each run
    until the price table has advanced past that bar's date. Breaching quotes are logged by ID, and
    the alerts affected by a batch are recomputed from that log, so a duplicate quote is counted
    once no matter how late it is redelivered.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    prices = filter_closed_days(read_input(spark, source, "daily_prices"), as_of)
    latest_band_date = (
        prices.agg(F.max("close_date")).first()[0] or date.min
    ) + timedelta(1)
    band_dates = warehouse.day_set(tables.DAILY_BANDS, "banded")

    def update_alerts(quotes: DataFrame) -> None:
        if not (alert_dates := _collect_distinct_dates(quotes, "alert_date")):
            return
        if new_dates := alert_dates - band_dates.days:
            bands = compute_daily_bands(
                read_closed_bars(spark, source, as_of), new_dates
            )
            warehouse.append_new(tables.DAILY_BANDS, bands)
            band_dates.add(new_dates)
        bands = warehouse.read_periods(tables.DAILY_BANDS, alert_dates)
        with cached(band_breaches(quotes, bands)) as breaches:
            warehouse.append_new(tables.BAND_BREACHES, breaches)
            affected_keys = breaches.select("series", "alert_date").distinct()
            stored_breaches = warehouse.read_around(tables.BAND_BREACHES, affected_keys)
            alerts = band_alerts(
                stored_breaches.join(affected_keys, affected_keys.columns, "left_semi")
            )
            warehouse.merge(tables.BAND_ALERTS, alerts)

    def filter_awaiting_bands(quotes: DataFrame) -> DataFrame:
        recent = filter_open_days(quotes, latest_band_date, "alert_date")
        if not band_dates.days:
            return recent
        bands = warehouse.read_periods(tables.DAILY_BANDS, [latest_band_date])
        return recent.join(bands, list(tables.DAILY_BANDS.key), "left_anti")

    def process_batch(batch: DataFrame, _: int) -> None:
        update_alerts(
            filter_closed_days(batch, latest_band_date + timedelta(1), "alert_date")
        )
        if not (early_quotes := filter_awaiting_bands(batch)).isEmpty():
            warehouse.append_new(tables.WAITING_QUOTES, early_quotes.distinct())

    if (buffered_quotes := warehouse.find(tables.WAITING_QUOTES)) is not None:
        due_quotes = filter_closed_days(
            buffered_quotes, latest_band_date + timedelta(1), "alert_date"
        )
        if due_dates := _collect_distinct_dates(due_quotes, "alert_date"):
            delayed_series_bars = read_closed_bars(spark, source, as_of).join(
                due_quotes, "series", "left_semi"
            )
            warehouse.append_new(
                tables.DAILY_BANDS, compute_daily_bands(delayed_series_bars, due_dates)
            )
            update_alerts(due_quotes)
            warehouse.replace(
                tables.WAITING_QUOTES, filter_awaiting_bands(buffered_quotes)
            )
    points = filter_valid_points(
        stream_input(spark, source, "price_points", files_per_batch)
    )
    quotes = points.select(
        "point_id", "series", "ts", "price", utc_date("ts").alias("alert_date")
    )
    process_available_batches(quotes, warehouse, tables.BAND_ALERTS, process_batch)
    return warehouse.read(tables.BAND_ALERTS)


def compute_daily_bands(bars: DataFrame, alert_dates: Collection[date]) -> DataFrame:
    """Compute the previous day's bands for each of ``alert_dates``, keyed by ``alert_date``."""
    date_filter = date_add("close_date", 1).isin(*alert_dates)
    start_date = (
        bars.filter(date_filter).agg(F.min("close_date")).first()[0] or date.max
    )
    warmup_bars = get_last_n_rows(filter_closed_days(bars, start_date), BAND_LENGTH - 1)
    bands = with_indicators(
        filter_open_days(bars, start_date).unionByName(warmup_bars), BANDS
    ).filter(date_filter)
    return bands.selectExpr(
        "series", "close_date + 1 AS alert_date", "upper_band", "lower_band"
    )


def band_breaches(points: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the deduplicated points outside the bands for their series and ``alert_date``."""
    # Nothing downstream depends on the join's partitioning, so Spark can split skewed partitions.
    return (
        points.join(bands, ["series", "alert_date"])
        .filter("price > upper_band OR price < lower_band")
        .dropDuplicates(["point_id"])
        .selectExpr(
            "* EXCEPT (upper_band, lower_band)",
            "IF(price > upper_band, 'upper', 'lower') AS band_side",
            "IF(price > upper_band, upper_band, lower_band) AS band_value",
        )
    )


def band_alerts(breaches: DataFrame) -> DataFrame:
    """Return the breach count and first breach for each series, day and side."""
    alerts = breaches.groupBy("series", "alert_date", "band_side").agg(
        expr("count(*) AS breach_count"),
        expr("min(struct(ts, point_id, price, band_value)) AS first"),
    )
    return alerts.selectExpr(
        "* EXCEPT (first)",
        "first.band_value",
        "first.ts AS first_ts",
        "first.price AS first_price",
    )


def _collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct dates in a column. Low cardinality makes this safe for the driver."""
    return {row[0] for row in df.select(column).distinct().collect()}
