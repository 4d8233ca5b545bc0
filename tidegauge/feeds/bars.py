"""Transformations for daily bars and blockchain blocks, which are already typed at ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegauge.functions.dates import utc_date
from tidegauge.operators.ranking import get_latest_per_group


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the unadjusted close per series and day from the latest download, even if null."""
    closes = bars.select("series", "bar_date", "download_id", "close_price")
    return get_latest_per_group(closes, ["series", "bar_date"], ["download_id"]).drop(
        "download_id"
    )


def count_daily_transactions(blocks: DataFrame) -> DataFrame:
    """Count blocks and transactions per chain and UTC day, including forks (batch or streaming)."""
    block_date = utc_date("block_time").alias("block_date")
    totals = blocks.groupBy("series", block_date).agg(
        expr("count(*) AS block_count"),
        expr("sum(transaction_count) AS total_transactions"),
    )
    return totals.withColumn("block_date", expr("string(block_date)"))
