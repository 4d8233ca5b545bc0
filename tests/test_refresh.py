"""Tests for the daily refresh: prod and local modes, failure handling and resuming."""

import logging
from datetime import timedelta
from pathlib import Path

import pytest

from tests.building import AS_OF, bars, make_input_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_named_sql
from tidegauge.plans import refresh
from tidegauge.plans.refresh import (
    Job,
    RefreshError,
    build_daily_jobs,
    daily_refresh,
    run_jobs,
)
from tidegauge.sources import tables
from tidegauge.sources.inputs import Inputs, read_input
from tidegauge.sources.warehouse import Warehouse


def unreachable():
    raise OSError("the feed is down")


@pytest.fixture
def read_back(monkeypatch):
    """Record the names of tables that are re-read only to compute their statistics."""
    table_names = []
    original_measure = refresh._measure

    def measure_spy(table, store):
        table_names.append(table.name)
        return original_measure(table, store)

    monkeypatch.setattr(refresh, "_measure", measure_spy)
    return table_names


@pytest.mark.parametrize(("mode", "suffix"), [("prod", "parquet"), ("local", "csv")])
def test_both_modes_write_sixteen_tables_and_are_idempotent(
    spark, awkward, output, mode, suffix
):
    expected = run_named_sql("daily_refresh", awkward)
    for _ in range(2):
        assert_same_rows(daily_refresh(spark, awkward, output, mode=mode), expected)
    table_dirs = {
        path.relative_to(output).parts[0] for path in Path(output).rglob(f"*.{suffix}")
    }
    assert len(table_dirs - {"rejects"}) == 16


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_tables_are_registered_in_catalog(spark, request, output, folder):
    source = request.getfixturevalue(folder)
    spark.sql(f"CREATE DATABASE {folder} LOCATION '{output}/database'")
    daily_refresh(spark, source, output, database=folder)
    assert len(spark.catalog.listTables(folder)) == 16
    view = f"{folder}.latest_chart"
    assert_same_rows(
        spark.table(view), run_named_sql("reload_market_chart_partitioned", source)
    )
    assert spark.catalog.getTable(view).description == tables.LATEST_CHART.description
    assert all(column.description for column in spark.catalog.listColumns(view))


def test_only_append_only_table_is_read_back(spark, awkward, read_back):
    assert_same_rows(
        daily_refresh(spark, awkward), run_named_sql("daily_refresh", awkward)
    )
    assert read_back == ["market_snapshots"]


def test_empty_tables_are_counted_without_reading_them_back(spark, empty, read_back):
    assert (
        collect_sorted_tuples(daily_refresh(spark, empty).drop("job"))
        == [(0, 0, None, None)] * 16
    )
    assert read_back == ["market_snapshots"]


@pytest.mark.parametrize(
    "table", [tables.DAILY_PRICES, tables.LATEST_CHART], ids=lambda t: t.name
)
def test_table_stats_include_null_keys_and_duplicates(spark, output, read_back, table):
    complete_row = {
        **bars("aaa", [1.0])[0],
        "market_cap": 2.0,
        "total_volume": float("nan"),
    }
    null_key_rows = [
        complete_row | {"series": None, "close_date": AS_OF},
        complete_row | {"close_date": None},
        {},
    ]
    warehouse = Warehouse(spark, output)
    df = make_input_df(
        spark, "daily_prices", [complete_row, complete_row, *null_key_rows]
    )
    job = Job(table.name, table, lambda: warehouse.replace(table, df))
    (outcome,) = run_jobs([job], warehouse, AS_OF)
    assert not read_back
    assert (outcome.row_count, outcome.complete_rows) == (5, 2)
    assert (outcome.first_date, outcome.last_date) == ("2025-09-16", "2025-09-17")
    assert refresh._measure(table, warehouse).items() <= vars(outcome).items()


def test_unknown_mode_raises(spark, empty):
    with pytest.raises(ValueError, match="prod, local"):
        daily_refresh(spark, empty, mode="test")


def test_resume_after_outage_rebuilds_only_missing_or_stale_tables(
    spark, awkward, output, caplog
):
    warehouse = Warehouse(spark, output)
    warehouse.replace(tables.DAILY_PRICES, read_input(spark, awkward, "daily_prices"))
    with pytest.raises(
        RefreshError, match="ingest_stablecoin_chart .OSError: the feed is down"
    ):
        daily_refresh(
            spark, Inputs(awkward).with_readers(chart_payloads=unreachable), output
        )
    assert [record.levelno for record in caplog.records].count(logging.ERROR) == 3
    assert_same_rows(warehouse.read(tables.MACD), run_named_sql("macd", awkward))

    outcomes = run_jobs(
        build_daily_jobs(awkward, warehouse, AS_OF), warehouse, AS_OF, resume=True
    )
    assert {outcome.job for outcome in outcomes if outcome.status == "skipped"} == {
        "daily_transactions",
        "ingest_global_metrics",
        "ingest_asset_metric",
        "ingest_sentiment_index",
        "ingest_close_history",
        "residual_dominance",
        "weekly_sma",
    }
    resumed_df = daily_refresh(spark, Inputs(), output, resume=True)
    assert_same_rows(resumed_df, run_named_sql("daily_refresh", awkward))


def test_outage_and_resume_do_not_read_back_overwritten_tables(
    spark, awkward, output, read_back
):
    warehouse = Warehouse(spark, output)
    stale_rows = [*bars("aaa", [1.0, None]) * 2, *bars(None, [3.0]), {}]
    warehouse.replace(
        tables.DAILY_PRICES, make_input_df(spark, "daily_prices", stale_rows)
    )

    def run_and_get_row_counts(source):
        outcomes = run_jobs(
            build_daily_jobs(source, warehouse, AS_OF), warehouse, AS_OF, resume=True
        )
        return {outcome.job: outcome.row_count for outcome in outcomes}

    outage_counts = run_and_get_row_counts(
        Inputs(awkward).with_readers(chart_payloads=unreachable)
    )
    assert outage_counts["ingest_market_chart"] == 6
    assert {outage_counts[table.name] for table in tables.INDICATOR_TABLES} == {5}
    expected = run_named_sql("daily_refresh", awkward).to_pylist()
    assert run_and_get_row_counts(awkward) == {
        row["job"]: row["row_count"] for row in expected
    }
    assert sorted(read_back) == ["daily_prices", "market_snapshots"]


def test_resume_detects_stale_downstream_job_after_interrupted_run(spark, output):
    warehouse = Warehouse(spark, output)
    df = make_input_df(spark, "daily_prices", bars("aaa", [1.0]))

    def make_job(table, *dependencies):
        return Job(
            table.name, table, lambda: warehouse.replace(table, df), dependencies
        )

    def run_and_get_statuses(jobs, resume, as_of=AS_OF):
        return [outcome.status for outcome in run_jobs(jobs, warehouse, as_of, resume)]

    upstream = make_job(tables.DAILY_PRICES)
    downstream = make_job(tables.IMPORTED_PRICES, "daily_prices")
    assert run_and_get_statuses([upstream, downstream], resume=True) == ["done", "done"]
    assert run_and_get_statuses([upstream], resume=False) == ["done"]
    assert run_and_get_statuses([upstream, downstream], resume=True) == [
        "skipped",
        "done",
    ]
    for run_date in (AS_OF + timedelta(1), AS_OF):
        assert run_and_get_statuses(
            [upstream, downstream], resume=True, as_of=run_date
        ) == ["done", "done"]
