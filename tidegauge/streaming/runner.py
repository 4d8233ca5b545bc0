"""Run a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidegauge.sources.schema import Table
from tidegauge.sources.warehouse import Warehouse


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass each available micro-batch and its ID to ``process_batch``, which updates ``table``.

    The checkpoint is stored in the same warehouse as the table, so offsets and data stay together.
    The table always exists afterwards, even if no data has arrived yet.
    """
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table.name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.exists(table):
        warehouse.replace(table, warehouse.spark.createDataFrame([], table.schema))
