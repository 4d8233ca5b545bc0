"""Data quality jobs that check the feeds and price table for issues that distort indicators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from tidegauge.defaults import resolve_run_date
from tidegauge.feeds import charts, observations, snapshots
from tidegauge.feeds.bars import get_latest_closes
from tidegauge.feeds.responses import (
    filter_rejected,
    validate_responses,
    decode_valid_responses,
)
from tidegauge.functions.dates import utc_date
from tidegauge.functions.documents import leaf_fields, parse_object
from tidegauge.functions.numbers import percent_change
from tidegauge.operators.blocks import Blocks, with_lag_columns
from tidegauge.operators.runs import find_price_gaps, find_value_runs
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import broadcast_if_small, checkpoint
from tidegauge.sources.inputs import Source, read_input

FEEDS = {
    "chart": charts.MARKET_CHART,
    "metric": observations.ASSET_METRIC,
    "sentiment": observations.SENTIMENT_INDEX,
    "macro": observations.MACRO_SERIES,
    "snapshot": snapshots.GLOBAL_METRICS,
}

# Required top-level response fields for each feed.
REQUIRED_FIELDS = {
    "chart": list(charts.MEASURE_ARRAY_FIELDS.values()),
    "metric": ["data"],
    "sentiment": ["data"],
    "macro": ["observations"],
    "snapshot": ["data"],
}
RESPONSE_CLASSES = ("http_failed", "malformed", "incomplete", "well_formed")


def feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count each feed's failed, malformed, incomplete and redelivered responses per day."""
    feed_dfs = (
        _classify_responses(read_input(spark, source, f"{feed}_payloads"), feed, fields)
        for feed, fields in REQUIRED_FIELDS.items()
    )
    # Responses are classified before the shuffle, so their IDs are shuffled but not their bodies.
    classified = reduce(DataFrame.unionByName, feed_dfs)
    delivery_counts = classified.groupBy(
        "feed", "fetch_date", "class", "payload_id"
    ).count()
    return delivery_counts.groupBy("feed", "fetch_date").agg(
        expr("count(*) AS responses"),
        expr("sum(count - 1) AS redelivered"),
        *(expr(f"count_if(class = '{name}') AS {name}") for name in RESPONSE_CLASSES),
    )


def _classify_responses(
    responses: DataFrame, feed: str, fields: Sequence[str]
) -> DataFrame:
    # A STRING field accepts any JSON value, so nested type mismatches cannot fail the parse.
    body = parse_object("payload", ", ".join(f"{name} STRING" for name in fields))
    has_missing_field = " OR ".join(f"body.{name} IS NULL" for name in fields)
    return responses.withColumns(
        {"body": body, "fetch_date": utc_date("fetched_at")}
    ).selectExpr(
        f"'{feed}' AS feed",
        "fetch_date",
        "payload_id",
        f"""CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_failed'
                 WHEN body IS NULL THEN 'malformed'
                 WHEN {has_missing_field} THEN 'incomplete'
                 ELSE 'well_formed' END AS class""",
    )


def rejected_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all five feeds without loading them and return rejected responses with reasons."""
    rejects = (
        filter_rejected(
            validate_responses(read_input(spark, source, f"{name}_payloads"), feed)
        ).selectExpr(f"'{name}' AS feed", "*")
        for name, feed in FEEDS.items()
    )
    return reduce(DataFrame.unionByName, rejects)


def flatten_snapshot_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every leaf field seen in snapshot responses to detect schema drift."""
    ok_responses = read_input(spark, source, "snapshot_payloads").filter(
        "http_status = 200"
    )
    fields = ok_responses.select(
        utc_date("fetched_at").alias("fetch_date"),
        explode(leaf_fields("payload")).alias("field_path", "is_filled"),
    )
    return fields.groupBy("field_path").agg(
        expr("count(*) AS responses"),
        expr("count_if(is_filled) AS non_null"),
        expr("min(fetch_date) AS first_seen"),
        expr("max(fetch_date) AS last_seen"),
    )


def align_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Explode chart responses and align price, market cap and volume by millisecond timestamp."""
    responses = read_input(spark, source, "chart_payloads")
    # Find duplicates by ID first, so only the few redelivered payloads need to be shuffled.
    delivery_counts = responses.groupBy("payload_id").count()
    duplicate_ids = broadcast_if_small(
        checkpoint(delivery_counts.filter("count > 1").select("payload_id"))
    )
    unique_responses, duplicate_responses = (
        decode_valid_responses(
            responses.join(duplicate_ids, "payload_id", how), charts.MARKET_CHART
        )
        for how in ("left_anti", "left_semi")
    )
    deduplicated = unique_responses.union(
        duplicate_responses.dropDuplicates(["payload_id"])
    )
    return charts.align_metrics(deduplicated).select(
        "payload_id", "ts_ms", "series", *charts.MEASURE_ARRAY_FIELDS
    )


def price_revisions(
    spark: SparkSession, source: Source, block_rows: int | None = None
) -> DataFrame:
    """List prices revised by a later response, which a reload would otherwise apply silently.

    Responses for a series repeat the same timestamps, so a series with many responses is processed
    in blocks of about ``block_rows`` responses.
    """
    blocks = Blocks.measure(
        read_input(spark, source, "chart_payloads"), "payload_id", block_rows
    )
    priced_points = align_metrics(spark, source).filter("price IS NOT NULL")
    price_versions = priced_points.select("series", "ts_ms", "payload_id", "price")
    lag_cols = {"previous_payload_id": "payload_id", "old_price": "price"}
    return (
        with_lag_columns(price_versions, ["series", "ts_ms"], lag_cols, blocks)
        .filter("price != old_price")
        .selectExpr("* EXCEPT (price)", "price AS new_price")
        .withColumn("change_pct", percent_change("new_price", "old_price"))
    )


def price_gaps(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Find date ranges with missing prices, which distort indicators that use row-based windows."""
    as_of = resolve_run_date(as_of)
    return find_price_gaps(read_closed_bars(spark, source, as_of), as_of)


def stale_prices(
    spark: SparkSession, source: Source, as_of: date | None = None, min_bars: int = 5
) -> DataFrame:
    """Find runs of unchanged prices, which collapse Bollinger bands and trigger bearish signals."""
    as_of = resolve_run_date(as_of)
    runs = find_value_runs(read_closed_bars(spark, source, as_of), "price")
    return runs.filter(f"price IS NOT NULL AND row_count >= {min_bars}").selectExpr(
        "series",
        "run_start",
        "run_end",
        "row_count AS bar_count",
        "price",
        "is_current",
    )


def reconcile_closes(
    spark: SparkSession, source: Source, tolerance_pct: float = 1.0
) -> DataFrame:
    """List days where the price table and downloaded coin bars differ by over ``tolerance_pct``."""
    closes = get_latest_closes(
        read_input(spark, source, "quote_bars").filter("kind = 'coin'")
    )
    prices = read_input(spark, source, "daily_prices").select(
        "series", "close_date", "price"
    )
    return (
        prices.join(
            closes.withColumnRenamed("bar_date", "close_date"), ["series", "close_date"]
        )
        .filter("price > 0 AND close_price > 0")
        .withColumn("diff_pct", percent_change("close_price", "price"))
        .filter(F.abs("diff_pct") > tolerance_pct)
    )
