"""Tests that restarting a completed stream loses no data and rewrites few files."""

import inspect
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.building import (
    AS_OF,
    bars,
    chart,
    make_response,
    collect_sorted_tuples,
    parse_utc,
)
from tests.comparing import assert_same_rows, run_named_sql
from tests.landing import LandingZone, list_data_files
from tidegauge.jobs import get_all_jobs

JOBS = get_all_jobs()
EARLIER_RUN_DATE = date(2025, 9, 15)

# Each stream's input table and the column that defines its arrival order.
INCREMENTAL_INPUTS = {
    "stream_daily_close": ("price_points", "point_id"),
    "stream_closed_days": ("price_points", "point_id"),
    "stream_quotes_to_indicators": ("price_points", "point_id"),
    "stream_band_alerts": ("price_points", "point_id"),
    "stream_indicators": ("daily_prices", "close_date"),
    "stream_latest_sentiment": ("daily_prices", "close_date"),
    "stream_chart_upsert": ("chart_payloads", "payload_id"),
    "stream_snapshot_append": ("snapshot_payloads", "payload_id"),
    "stream_daily_transactions": ("chain_blocks", "block_hash"),
}
SERIES_NAMES = [f"coin-{index}" for index in range(40)]


def read_sample_rows(sample_dir, table, order):
    return pq.read_table(f"{sample_dir}/{table}.parquet").sort_by(order).to_pylist()


def run(spark, job_name, source_dir, output, as_of):
    kwargs = (
        {"as_of": as_of}
        if "as_of" in inspect.signature(JOBS[job_name]).parameters
        else {}
    )
    return JOBS[job_name](spark, str(source_dir), output, **kwargs).toArrow()


@pytest.mark.parametrize(
    "punctual", [[], bars("punctual", [1.0])], ids=["all late", "some late"]
)
def test_band_alerts_are_deferred_until_late_bars_arrive(
    spark, sample, tmp_path, output, punctual
):
    prices = read_sample_rows(sample, "daily_prices", "close_date")
    LandingZone(tmp_path, "price_points").land(
        read_sample_rows(sample, "price_points", "point_id")
    )
    landing = LandingZone(tmp_path, "daily_prices")
    landing.land(bar for bar in prices if bar["close_date"] <= EARLIER_RUN_DATE)
    landing.land(punctual)
    initial_alerts = run(spark, "stream_band_alerts", tmp_path, output, AS_OF)
    landing.land(bar for bar in prices if bar["close_date"] > EARLIER_RUN_DATE)
    alerts = run(spark, "stream_band_alerts", tmp_path, output, AS_OF)
    assert AS_OF in set(alerts["alert_date"].to_pylist()) - set(
        initial_alerts["alert_date"].to_pylist()
    )
    assert_same_rows(alerts, run_named_sql("stream_band_alerts", sample))


def test_latest_version_of_open_bar_is_used_after_day_closes(spark, tmp_path, output):
    landing = LandingZone(tmp_path, "daily_prices")
    landing.land(
        [
            *bars("final", [1.0, 2.0], EARLIER_RUN_DATE),
            *bars("quiet", [3.0], EARLIER_RUN_DATE),
        ]
    )
    assert run(spark, "stream_indicators", tmp_path, output, EARLIER_RUN_DATE)[
        "price"
    ].to_pylist() == [1.0]
    landing.land(bars("quiet", [4.0], EARLIER_RUN_DATE))
    run(spark, "stream_indicators", tmp_path, output, EARLIER_RUN_DATE)
    landing.land(bars("final", [6.0], EARLIER_RUN_DATE))
    indicators_df = JOBS["stream_indicators"](spark, landing.source, output, AS_OF)
    assert collect_sorted_tuples(indicators_df.select("series", "price", "ema_9")) == [
        ("final", 1.0, 1.0),
        ("final", 6.0, 2.0),
        ("quiet", 4.0, 4.0),
    ]


def make_row(table, series, day, row_id):
    ts = parse_utc(f"{day}T12:00")
    return {
        "chart_payloads": make_response(
            row_id, chart([(str(day), 1.0 + row_id)]), series
        ),
        "daily_prices": bars(series, [1.0 + row_id], day)[0],
        "price_points": {
            "point_id": row_id,
            "series": series,
            "ts": ts,
            "price": 1.0 + row_id,
        },
        "chain_blocks": {
            "series": series,
            "block_time": ts,
            "timestamp_month": day.replace(day=1),
        },
    }[table]


@pytest.mark.parametrize(
    "name",
    [
        "stream_chart_upsert",
        "stream_latest_sentiment",
        "stream_quotes_to_indicators",
        "stream_daily_transactions",
    ],
)
def test_updating_one_series_rewrites_only_its_bucket(spark, tmp_path, output, name):
    table = INCREMENTAL_INPUTS[name][0]
    landing = LandingZone(tmp_path / "source", table)
    landing.land(
        make_row(table, series, EARLIER_RUN_DATE - timedelta(5), n)
        for n, series in enumerate(SERIES_NAMES)
    )
    run(spark, name, landing.source, output, AS_OF)
    files_before = list_data_files(output)
    landing.land([make_row(table, SERIES_NAMES[0], EARLIER_RUN_DATE, 99)])
    run(spark, name, landing.source, output, AS_OF)
    assert len({path.parent.name for path in files_before}) > 1
    assert (
        len({path.parent.name for path in list_data_files(output) - files_before}) == 1
    )


def test_redelivered_response_rewrites_no_files(spark, tmp_path, output):
    landing = LandingZone(tmp_path / "source", "chart_payloads")
    files_per_run = []
    for _ in range(2):
        landing.land([make_row("chart_payloads", "aaa", EARLIER_RUN_DATE, 1)])
        assert (
            len(run(spark, "stream_chart_upsert", landing.source, output, AS_OF)) == 1
        )
        files_per_run.append(list_data_files(output))
    assert files_per_run[0] == files_per_run[1]
