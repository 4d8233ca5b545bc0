"""Batch jobs over the live quote feed, the largest and most skewed input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegauge.defaults import PRICE_MEASURES
from tidegauge.functions.dates import HOUR_SECONDS, close_date, utc_date, utc_hour
from tidegauge.operators import resample
from tidegauge.operators.blocks import Blocks
from tidegauge.operators.indicators import MACD, RSI, IndicatorSet
from tidegauge.operators.ranking import get_latest_per_group
from tidegauge.operators.ticks import (
    deduplicate_ticks,
    filter_valid_points,
    with_frame_median,
    with_tick_bands,
    with_tick_recurrences,
)
from tidegauge.session import cached
from tidegauge.sources.inputs import Source, read_input
from tidegauge.sources.outputs import Output, open_store
from tidegauge.sources.tables import CLEAN_TICKS, QUOTE_SPIKES

# 2^14 HyperLogLog registers estimate the distinct series count with a standard error below 1%.
_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most the daily row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def daily_close(spark: SparkSession, source: Source) -> DataFrame:
    """Resample quotes to one row per series and day, with each measure's last non-null value."""
    return resample.daily_close(read_input(spark, source, "price_points"))


def latest_quote(spark: SparkSession, source: Source) -> DataFrame:
    """Return each series' latest priced quote by event time, regardless of arrival order."""
    points = filter_valid_points(read_input(spark, source, "price_points")).drop(
        "received_at"
    )
    latest = get_latest_per_group(points, order=["ts", "point_id"])
    return latest.select("series", "point_id", "ts", *PRICE_MEASURES)


def hourly_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate quotes, applying corrections, and resample them to hourly OHLC bars."""
    return resample.hourly_bars(
        deduplicate_ticks(read_input(spark, source, "price_points"))
    )


def tick_macd(
    spark: SparkSession, source: Source, block_rows: int | None = None
) -> DataFrame:
    """Compute exponential moving averages and MACD for each tick."""
    points, blocks = _read_points_and_blocks(spark, source, block_rows)
    indicator_cols = (
        "ema_12",
        "ema_26",
        "ema_200",
        "macd_line",
        "signal_line",
        "histogram",
    )
    indicators = MACD | IndicatorSet(ema=(200,))
    return with_tick_recurrences(points, indicators, blocks).select(
        "series", "ts", "price", *indicator_cols
    )


def tick_rsi(
    spark: SparkSession, source: Source, block_rows: int | None = None
) -> DataFrame:
    """Compute the relative strength index for each tick."""
    points, blocks = _read_points_and_blocks(spark, source, block_rows)
    return with_tick_recurrences(points, RSI, blocks).select("series", "ts", "rsi_14")


def tick_band_breakouts(
    spark: SparkSession, source: Source, block_rows: int | None = None
) -> DataFrame:
    """Find ticks priced outside their 20-tick Bollinger bands."""
    bands = with_tick_bands(*_read_points_and_blocks(spark, source, block_rows))
    return bands.filter("price > upper_band OR price < lower_band").selectExpr(
        "series",
        "ts",
        "IF(price > upper_band, 'upper', 'lower') AS band_side",
        "price",
        "middle_band",
        "upper_band",
        "lower_band",
    )


def screen_quote_spikes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    reach: int = 5,
    factor: float = 4.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Quarantine price spikes in the live feed and return the daily range and close without them.

    A tick is a spike if its price is more than ``factor`` times above or below the median of a
    centered window with ``reach`` ticks on each side. The window must have at least three ticks and
    a positive median. Spikes are written to ``quote_spikes`` and other ticks to ``clean_ticks``.
    """
    store = open_store(spark, output)
    is_outlier = f"price > frame_median * {factor}D OR price < frame_median / {factor}D"
    flagged = with_frame_median(
        *_read_points_and_blocks(spark, source, block_rows), reach
    ).withColumns(
        {
            "close_date": close_date("ts"),
            "is_spike": expr(
                f"frame_size >= 3 AND frame_median > 0 AND ({is_outlier})"
            ),
        }
    )
    with cached(flagged):
        spikes = store.rebuild(QUOTE_SPIKES, flagged.filter("is_spike"))
        clean = store.rebuild(CLEAN_TICKS, flagged.filter("NOT is_spike"))
    ticks = clean.unionByName(
        spikes.select("series", "close_date"), allowMissingColumns=True
    )
    return ticks.groupBy("series", "close_date").agg(
        expr("count(*) AS tick_count"),
        expr("count_if(price IS NULL) AS spike_count"),
        expr("min(price) AS low_price"),
        expr("max(price) AS high_price"),
        expr("max_by(price, ts) AS price"),
    )


def _read_points_and_blocks(
    spark: SparkSession, source: Source, block_rows: int | None
) -> tuple[DataFrame, Blocks]:
    points = read_input(spark, source, "price_points")
    return points, Blocks.measure(points, "ts", block_rows)


def approx_active_series(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct assets quoted per hour and over the trailing 24 hours.

    Builds one HyperLogLog sketch per hour and merges the sketches in each 24-hour window.
    """
    points = read_input(spark, source, "price_points").filter("ts IS NOT NULL")
    # Hash the series names first, because the sketch ignores empty strings.
    hourly_sketches = points.groupBy(utc_hour("ts").alias("hour")).agg(
        expr(f"hll_sketch_agg(xxhash64(series), {_SKETCH_BITS}) AS sketch")
    )
    return (
        hourly_sketches.selectExpr("*", "explode(sequence(0, 23)) AS age")
        .groupBy(
            expr(
                f"timestamp_seconds(unix_seconds(hour) + age * {HOUR_SECONDS}) hour_start"
            )
        )
        .agg(
            expr(
                "max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS active_series"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_series_24h"),
        )
        .filter("active_series IS NOT NULL")
    )


def approx_feed_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily percentiles of quote latency in seconds, for choosing a late-data cutoff."""
    points = read_input(spark, source, "price_points").filter("ts IS NOT NULL")
    delays = points.select(
        "point_id",
        utc_date("received_at").alias("received_date"),
        expr("(unix_micros(received_at) - unix_micros(ts)) / 1e6 AS delay"),
    ).distinct()
    quantiles = delays.groupBy("received_date").agg(
        expr("count(*) AS point_count"),
        expr(f"count_if(delay > {HOUR_SECONDS}) AS over_one_hour"),
        expr(
            f"percentile_approx(delay, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS q"
        ),
    )
    return quantiles.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
    )
