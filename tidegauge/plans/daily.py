"""The daily pipeline: refresh the tables, register them in the catalog and generate reports."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidegauge.defaults import (
    BROAD_INDEX,
    CORE_CPI,
    resolve_run_date,
    resolve_utc_run_time,
)
from tidegauge.functions.dates import utc_date
from tidegauge.operators.indicators import EMA_SPANS
from tidegauge.plans import indicators, ingest, refresh, verdicts
from tidegauge.session import checkpoint
from tidegauge.sources import tables
from tidegauge.sources.catalog import build_data_dictionary
from tidegauge.sources.inputs import RESPONSE_TABLES, Inputs, Source, read_input
from tidegauge.sources.outputs import open_warehouse
from tidegauge.sources.schema import Table


def refresh_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    run_time: datetime | None = None,
    backfill_days: int = 1,
) -> DataFrame:
    """Refresh all tables from the landed feeds, then generate the report from those tables.

    Dates in the ``backfill_days`` days before ``as_of`` that have no report are backfilled first,
    in order. Each run reads only the responses fetched by the end of its run date.
    Returns the report history for the whole backfill window and ``as_of``.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    history_table = tables.REPORT_HISTORY
    if not warehouse.exists(history_table):
        warehouse.replace(
            history_table, spark.createDataFrame([], history_table.schema)
        )
    prior_dates = [as_of - timedelta(days) for days in range(backfill_days, 0, -1)]
    missing_dates = [
        day
        for day in prior_dates
        if warehouse.read_periods(history_table, [day]).isEmpty()
    ]
    for run_date in [*missing_dates, as_of]:
        refresh.daily_refresh(
            spark, _get_inputs_as_of(spark, source, run_date), warehouse.root, run_date
        )
        report_time = resolve_utc_run_time(
            run_date, run_time if run_date == as_of else None
        )
        verdicts.indicator_report(
            spark, warehouse.root, warehouse.root, run_date, report_time
        )
    reports = warehouse.read_periods(history_table, [*prior_dates, as_of])
    return reports.drop("run_time", "bullish_pct")


def table_catalog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    database: str | None = None,
    spans: tuple[int, ...] = (*EMA_SPANS, 100),
    index_series: str = BROAD_INDEX,
    macro_series: str = CORE_CPI,
) -> DataFrame:
    """Register all seventeen tables in the catalog and show how parameter changes affect them.

    Stage 1 is the data dictionary after a standard refresh. Stage 2 is the data dictionary after
    reloading the EMAs, index closes and macro series with the given parameters. The default
    ``database`` name is derived from ``output`` to avoid name collisions between outputs.
    """
    as_of = resolve_run_date(as_of)
    warehouse = open_warehouse(spark, output)
    database = database or f"tidegauge_{zlib.crc32(warehouse.root.encode()):08x}"
    tables_by_job = {
        job.name: job.table
        for job in refresh.build_daily_jobs(source, warehouse, as_of)
    }
    tables_by_job["ingest_macro_series"] = tables.MACRO_SERIES
    warehouse.publish(database, tables_by_job.values())

    refresh.daily_refresh(spark, source, warehouse.root, as_of)
    ingest.ingest_macro_series(spark, source, warehouse)
    baseline = _snapshot_data_dictionary(spark, database, tables_by_job, stage=1)

    indicators.ema(spark, warehouse.root, warehouse, as_of, spans)
    ingest.ingest_close_history(spark, source, warehouse, as_of, series=index_series)
    ingest.ingest_macro_series(spark, source, warehouse, series=macro_series)
    return baseline.union(
        _snapshot_data_dictionary(spark, database, tables_by_job, stage=2)
    )


def _get_inputs_as_of(spark: SparkSession, source: Source, run_date: date) -> Inputs:
    """Return the inputs, excluding responses fetched after ``run_date``."""

    def read_as_of(name: str) -> DataFrame:
        return read_input(spark, source, name).filter(
            utc_date("fetched_at") <= lit(run_date)
        )

    return Inputs.of(source).with_readers(
        **{name: partial(read_as_of, name) for name in RESPONSE_TABLES}
    )


def _snapshot_data_dictionary(
    spark: SparkSession, database: str, tables_by_job: Mapping[str, Table], stage: int
) -> DataFrame:
    """Build the tables' data dictionary, checkpointed so that later writes do not affect it."""
    entries = (
        build_data_dictionary(spark, database, table.name).selectExpr(
            f"'{job}' AS job", "*"
        )
        for job, table in tables_by_job.items()
    )
    return checkpoint(
        reduce(DataFrame.union, entries).selectExpr(f"{stage} AS stage", "*")
    )
