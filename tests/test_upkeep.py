"""Tests for table maintenance jobs: which rows they modify and whether reruns are idempotent."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.building import (
    AS_OF,
    bars,
    chart,
    make_input_df,
    make_response,
    make_source,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_named_sql
from tidegauge.operators.indicators import ALL_INDICATORS, with_indicators
from tidegauge.plans import upkeep
from tidegauge.plans.exports import build_chart_rows, dashboard_chart_rows
from tidegauge.plans.reading import read_closed_bars
from tidegauge.sources.csv_store import CsvStore
from tidegauge.sources.inputs import Inputs, read_input
from tidegauge.sources.tables import INDICATOR_STATE, INDICATORS
from tidegauge.sources.warehouse import Warehouse


def test_upsert_preserves_history_and_does_not_overwrite_with_nulls(spark, output):
    existing_bars = bars("aaa", [1.0, 2.0], last=date(2024, 2, 1))

    def upsert(*points):
        source = make_source(
            spark,
            daily_prices=existing_bars,
            chart_payloads=[make_response(1, chart(points))],
        )
        merged_df = upkeep.upsert_daily_prices(spark, source, output).orderBy(
            "close_date"
        )
        return [(row.price, row.merge_action) for row in merged_df.collect()]

    points = [("2024-02-01", 1.5), ("2024-02-02", None), ("2024-02-03", 3.0)]
    assert upsert(*points) == [(1.5, "updated"), (2.0, "updated"), (3.0, "inserted")]
    assert upsert(*points) == [(1.5, "updated"), (2.0, "updated"), (3.0, "updated")]
    assert upsert(points[2]) == [(1.5, "kept"), (2.0, "kept"), (3.0, "updated")]


def test_corrections_leave_unaffected_rows_unchanged(spark, awkward, output):
    rebuilt_df = upkeep.rebuild_corrected_indicators(spark, awkward, output)
    uncorrected_df = with_indicators(read_closed_bars(spark, awkward, AS_OF)).select(
        INDICATORS.columns
    )
    stored_df = Warehouse(spark, output).read(INDICATORS)
    join_keys = list(INDICATORS.key)
    assert_same_rows(
        stored_df.join(rebuilt_df, join_keys, "anti"),
        uncorrected_df.join(rebuilt_df, join_keys, "anti"),
    )


def test_state_schema_matches_recurrence_field_names_and_order():
    assert (
        INDICATOR_STATE.schema["carry"].dataType.names
        == ALL_INDICATORS.recurrences.state
    )


def test_incremental_update_needs_only_new_prices_and_is_idempotent(
    spark, awkward, output
):
    cutoff_date = date(2025, 9, 1)
    upkeep.extend_indicators(spark, awkward, output, as_of=cutoff_date)
    new_prices_df = read_input(spark, awkward, "daily_prices").filter(
        f"close_date >= '{cutoff_date}'"
    )
    for _ in range(2):
        upkeep.extend_indicators(
            spark, Inputs(readers={"daily_prices": lambda: new_prices_df}), output
        )
        stored_df = Warehouse(spark, output).read(INDICATORS)
        assert_same_rows(stored_df, run_named_sql("all_indicators", awkward))


def test_incremental_update_catches_up_after_missed_runs(spark, awkward, output):
    upkeep.extend_indicators(spark, awkward, output, as_of=date(2025, 5, 1))
    extended_df = upkeep.extend_indicators(spark, awkward, output)
    assert_same_rows(extended_df, run_named_sql("extend_indicators", awkward))


def test_incremental_update_resumes_from_corrected_prices(spark, output):
    yesterday = AS_OF - timedelta(1)
    csv_text = "timestamp,price,market_cap,total_volume\n2025-09-14,7,,\n"
    correction_files = [{"file_id": 1, "series": "aaa", "csv_text": csv_text}]
    source = make_source(
        spark, daily_prices=bars("aaa", [1.0, 2.0, 3.0]), price_exports=correction_files
    )
    upkeep.extend_indicators(spark, source, output, yesterday)
    upkeep.rebuild_corrected_indicators(spark, source, output, yesterday)
    extended_df = upkeep.extend_indicators(spark, source, output, since=yesterday)
    assert collect_sorted_tuples(extended_df.select("sma_10")) == [(4.0,)]


@pytest.mark.parametrize(
    "middle", ["correct list", "list correct", "correct extend list"]
)
def test_maintenance_steps_in_any_order_match_full_rebuild(spark, output, middle):
    old_series_bars, new_series_bars = (
        bars(name, [float(n) for n in range(1, 101)]) for name in ("old", "new")
    )
    csv_text = "timestamp,price,market_cap,total_volume\n2025-09-15,7,,\n"
    correction_files = [
        {"file_id": n, "series": s, "csv_text": csv_text}
        for n, s in enumerate(["old", "new"])
    ]
    source_bars = old_series_bars

    def make_current_source():
        return make_source(
            spark, daily_prices=source_bars, price_exports=correction_files
        )

    upkeep.extend_indicators(spark, make_current_source(), output, date(2025, 9, 10))
    for step in middle.split():
        if step == "list":
            source_bars = old_series_bars + new_series_bars
        elif step == "correct":
            upkeep.rebuild_corrected_indicators(
                spark, make_current_source(), output, date(2025, 9, 16)
            )
        else:
            upkeep.extend_indicators(spark, make_current_source(), output)
    upkeep.extend_indicators(spark, make_current_source(), output)

    old_series_bars[-2]["price"] = new_series_bars[-2]["price"] = 7.0
    rebuilt_df = with_indicators(
        make_input_df(spark, "daily_prices", old_series_bars + new_series_bars)
    ).select(INDICATORS.columns)
    assert_same_rows(Warehouse(spark, output).read(INDICATORS), rebuilt_df)


def test_backfill_processes_only_missing_run_dates(spark, awkward, output):
    upkeep.backfill_report_history(spark, awkward, output, AS_OF - timedelta(3), days=2)
    initial_files = set(Path(output).rglob("*.parquet"))
    for _ in range(2):
        history_df = upkeep.backfill_report_history(spark, awkward, output)
        assert_same_rows(history_df, run_named_sql("backfill_report_history", awkward))
    final_files = set(Path(output).rglob("*.parquet"))
    assert initial_files < final_files
    assert len(final_files) == 7


def test_chart_period_is_configurable(spark, output):
    source = make_source(spark, daily_prices=bars("aaa", [1.0, 2.0, 3.0, 4.0, 5.0]))
    price_filter = "page = 'sma' AND line_name = 'price'"
    exported_df = dashboard_chart_rows(spark, source, output, period=2)
    assert collect_sorted_tuples(
        exported_df.filter(price_filter).select("line_value")
    ) == [(4.0,), (5.0,)]
    assert (
        build_chart_rows(CsvStore(spark, output), period=9).filter(price_filter).count()
        == 5
    )
