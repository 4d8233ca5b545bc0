"""Jobs that load raw feed responses into daily tables.

Each response is accepted or rejected as a whole. Rejected responses are written, with the reason,
to the ``rejects/<table>`` table alongside the target table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidegauge.defaults import resolve_run_date
from tidegauge.feeds import charts, observations, snapshots
from tidegauge.feeds.responses import (
    Feed,
    filter_accepted,
    loading,
    filter_rejected,
    validate_responses,
)
from tidegauge.plans.reading import (
    read_bar_closes,
    read_recent_transactions,
    read_stablecoin_responses,
)
from tidegauge.session import cached
from tidegauge.sources import tables
from tidegauge.sources.inputs import Source, read_input
from tidegauge.sources.outputs import Output, open_store
from tidegauge.sources.schema import Table
from tidegauge.sources.store import Store


def ingest_market_chart(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load all chart responses into the daily table of closing price, market cap and volume.

    Each measure takes the day's latest non-null value, so an intraday point overrides the midnight
    close, and a later response overrides an earlier one with the same millisecond timestamp.
    """
    responses = read_input(spark, source, "chart_payloads")
    return _reload_table(
        responses, charts.MARKET_CHART, charts.chart_closes, tables.DAILY_PRICES, output
    )


def reload_market_chart_partitioned(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Truncate the partitioned price table and reload it from each series' latest valid response.

    The table then reflects the current feed; days that appear only in older responses are dropped.
    """
    responses = read_input(spark, source, "chart_payloads")
    transform = charts.newest_chart_closes
    return _reload_table(
        responses, charts.MARKET_CHART, transform, tables.LATEST_CHART, output
    )


def ingest_stablecoin_chart(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the daily market cap and volume of stablecoins. Prices are ignored."""
    responses = read_stablecoin_responses(spark, source)
    return _reload_table(
        responses, charts.SUPPLY_CHART, charts.supply_closes, tables.STABLECOINS, output
    )


def ingest_asset_metric(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load daily MVRV from 2020 onward. A response with any invalid number is rejected."""
    as_of = resolve_run_date(as_of)
    responses = read_input(spark, source, "metric_payloads")
    transform = partial(observations.mvrv_readings, as_of=as_of)
    return _reload_table(
        responses, observations.ASSET_METRIC, transform, tables.MVRV, output
    )


def ingest_sentiment_index(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    limit: int = observations.SENTIMENT_READINGS,
) -> DataFrame:
    """Load each series' latest ``limit`` daily fear and greed labels, with ordinals from 1 to 5."""
    responses = read_input(spark, source, "sentiment_payloads")
    transform = partial(observations.sentiment_readings, limit=limit)
    return _reload_table(
        responses, observations.SENTIMENT_INDEX, transform, tables.FEAR_GREED, output
    )


def ingest_macro_series(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    series: str | None = None,
) -> DataFrame:
    """Load the latest revision of monthly price index levels, optionally filtered by ``series``.

    Invalid numbers are loaded as null.
    """
    responses = _filter_series(read_input(spark, source, "macro_payloads"), series)
    transform = observations.macro_readings
    return _reload_table(
        responses, observations.MACRO_SERIES, transform, tables.MACRO_SERIES, output
    )


def ingest_global_metrics(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append new global market snapshots to the snapshot table and return the full table.

    If the table does not exist, it is seeded from the ``market_snapshots`` input. Snapshots are
    keyed by ``payload_id``, not by date or content, so reruns are idempotent.
    """
    store = open_store(spark, output)
    table = tables.MARKET_SNAPSHOTS
    if not store.exists(table):
        store.replace(table, read_input(spark, source, "market_snapshots"))
    responses = read_input(spark, source, "snapshot_payloads")
    with loading(responses, snapshots.GLOBAL_METRICS, table, store.replace) as accepted:
        new_snapshots = snapshots.flatten_snapshots(accepted).join(
            store.read(table), "payload_id", "left_anti"
        )
        store.append(table, new_snapshots)
    return store.read(table)


def ingest_close_history(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
    years: int = 1,
    series: str | None = None,
) -> DataFrame:
    """Reload the daily close table from equity index bars, optionally filtered by ``series``."""
    as_of = resolve_run_date(as_of)
    closes = _filter_series(
        read_bar_closes(spark, source, "index", as_of, years), series
    )
    return open_store(spark, output).rebuild(tables.INDEX_CLOSES, closes)


def daily_transactions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Sum each chain's transactions per day, for the current month and the three before it."""
    as_of = resolve_run_date(as_of)
    totals = read_recent_transactions(spark, source, as_of)
    return open_store(spark, output).rebuild(tables.DAILY_TRANSACTIONS, totals)


def load_validated_responses(
    validated: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    store: Store,
) -> DataFrame:
    """Reload a table from the accepted responses and write the rest to its rejects table."""
    store.replace(tables.build_rejects_table(table), filter_rejected(validated))
    return store.rebuild(table, transform(filter_accepted(validated)))


def _filter_series(df: DataFrame, series: str | None) -> DataFrame:
    return df if series is None else df.filter(df["series"] == series)


def _reload_table(
    responses: DataFrame,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    output: Output,
) -> DataFrame:
    with cached(validate_responses(responses, feed)) as validated:
        return load_validated_responses(
            validated, transform, table, open_store(responses.sparkSession, output)
        )
