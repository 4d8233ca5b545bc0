"""Resample timestamped points to hourly and daily bars, and daily bars to weekly closes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegauge.defaults import PRICE_MEASURES
from tidegauge.functions.dates import close_date, utc_hour, week_end


def aggregate_daily_closes(
    points: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    """Return each measure's last non-null value and its source point, per series and close date.

    ``<measure>_stamp`` is a struct of that point's timestamp, ID and value. Taking the maximum
    stamp is order-independent and idempotent, so partial results can be merged within a task,
    across tasks, and across streaming micro-batches.
    """
    stamp_aggs = (
        expr(
            f"max(IF({name} IS NULL, NULL, struct(ts, point_id AS id, {name} AS value)))"
            f" AS {name}_stamp"
        )
        for name in measures
    )
    dated = points.filter("ts IS NOT NULL").withColumn("close_date", close_date("ts"))
    return _with_measure_values(
        dated.groupBy("series", "close_date").agg(*stamp_aggs), measures
    )


def combine_closes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming daily closes, keeping the latest stamp for each measure."""
    stamp_aggs = (expr(f"max({name}_stamp) AS {name}_stamp") for name in PRICE_MEASURES)
    grouped = stored.unionByName(incoming).groupBy("series", "close_date")
    return _with_measure_values(grouped.agg(*stamp_aggs), PRICE_MEASURES)


def _with_measure_values(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", *(f"{name}_stamp.value AS {name}" for name in measures))


def daily_close(
    points: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    """Return one row per series and close date, with the last non-null value of each measure.

    Measures are aggregated independently. Ties on ``ts`` are broken by the highest ``point_id``.
    """
    return aggregate_daily_closes(points, measures).select(
        "series", "close_date", *measures
    )


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into OHLC bars per series and UTC hour, omitting hours without ticks."""
    return ticks.groupBy("series", utc_hour("ts").alias("hour_start")).agg(
        expr("min_by(price, ts) AS open_price"),
        expr("max(price) AS high_price"),
        expr("min(price) AS low_price"),
        expr("max_by(price, ts) AS close_price"),
        expr("count(*) AS tick_count"),
    )


def resample_weekly(
    daily: DataFrame, value_col: str = "price", date_col: str = "close_date"
) -> DataFrame:
    """Return the last non-null value of each Monday-to-Sunday week as ``close_price``.

    Every week from a series' first to its last gets a row. Missing weeks are filled with null, so
    that a 50-row window spans 50 weeks.
    """
    weekly = (
        daily.select("series", date_col, value_col)
        .repartition("series")
        .groupBy("series", week_end(date_col).alias("sunday"))
        .agg(
            expr(
                f"max_by({value_col}, IF({value_col} IS NULL, NULL, {date_col})) AS close"
            )
        )
    )
    week_ranges = weekly.selectExpr(
        "*",
        "lead(sunday - 7, 1, sunday) OVER (PARTITION BY series ORDER BY sunday) AS last_sunday",
    )
    filled = week_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(last_sunday, sunday), 7)) AS days_on"
    )
    return filled.selectExpr(
        "series",
        "sunday + days_on AS week_end",
        "IF(days_on = 0, close, NULL) AS close_price",
    )
