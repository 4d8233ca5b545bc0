"""Streaming jobs for raw feed responses and blocks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tidegauge.defaults import resolve_run_date
from tidegauge.feeds.bars import count_daily_transactions
from tidegauge.feeds.charts import MARKET_CHART, extract_chart_points
from tidegauge.feeds.responses import loading
from tidegauge.feeds.snapshots import GLOBAL_METRICS, flatten_snapshots
from tidegauge.operators.periods import filter_recent_months
from tidegauge.operators.resample import combine_closes, aggregate_daily_closes
from tidegauge.sources.inputs import Source, repartition_if_small, stream_input
from tidegauge.sources.outputs import open_warehouse
from tidegauge.sources.tables import (
    CHART_CLOSES,
    DAILY_PRICES,
    LIVE_SNAPSHOTS,
    LIVE_TRANSACTIONS,
)
from tidegauge.streaming.runner import process_available_batches


def stream_chart_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert chart responses into a daily price table as they arrive, avoiding a full reload.

    Each stored value tracks its source point, so the result is independent of arrival order.
    Only the month and bucket partitions that a response changes are rewritten.
    """
    warehouse = open_warehouse(spark, output)

    def process_batch(batch: DataFrame, _: int) -> None:
        batch = repartition_if_small(batch, "payload_id")
        with loading(
            batch, MARKET_CHART, CHART_CLOSES, warehouse.append_new
        ) as valid_responses:
            closes = aggregate_daily_closes(extract_chart_points(valid_responses))
            warehouse.merge_changes(CHART_CLOSES, closes, combine_closes)

    responses = stream_input(spark, source, "chart_payloads", files_per_batch)
    process_available_batches(responses, warehouse, CHART_CLOSES, process_batch)
    return warehouse.read(CHART_CLOSES).select(*DAILY_PRICES.columns)


def stream_snapshot_append(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming global market snapshot to a partitioned log, exactly once."""
    warehouse = open_warehouse(spark, output)

    def process_batch(batch: DataFrame, _: int) -> None:
        with loading(
            batch, GLOBAL_METRICS, LIVE_SNAPSHOTS, warehouse.append_new
        ) as valid_responses:
            warehouse.append_new(
                LIVE_SNAPSHOTS, flatten_snapshots(valid_responses).distinct()
            )

    responses = stream_input(spark, source, "snapshot_payloads", files_per_batch)
    process_available_batches(responses, warehouse, LIVE_SNAPSHOTS, process_batch)
    return warehouse.read(LIVE_SNAPSHOTS)


def stream_daily_transactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily transaction totals for each chain, including late-arriving blocks.

    Adding to a sum is not idempotent, so each stored total records the last batch ID it includes.
    The table is the only state.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals = count_daily_transactions(batch).withColumn("last_batch", lit(batch_id))
        warehouse.merge(LIVE_TRANSACTIONS, totals, _merge_transaction_counts)

    blocks = filter_recent_months(
        stream_input(spark, source, "chain_blocks", files_per_batch), as_of
    )
    process_available_batches(blocks, warehouse, LIVE_TRANSACTIONS, process_batch)
    return warehouse.read(LIVE_TRANSACTIONS).drop("last_batch")


def _merge_transaction_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    new_totals = incoming.join(
        stored, [*LIVE_TRANSACTIONS.key, "last_batch"], "left_anti"
    )
    return (
        stored.unionByName(new_totals)
        .groupBy(*LIVE_TRANSACTIONS.key)
        .agg(
            expr("sum(block_count) AS block_count"),
            expr("sum(total_transactions) AS total_transactions"),
            expr("max(last_batch) AS last_batch"),
        )
    )
