"""Tests that streams match batch results across micro-batches, redelivery, crashes and restarts."""

import os
import random
from datetime import date, timedelta
from functools import partial
from itertools import count, groupby

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import build_edge_case_tables
from tests.building import AS_OF, collect_sorted_tuples, parse_utc
from tests.comparing import assert_same_rows, run_named_sql
from tests.landing import LandingZone
from tidegauge.sources import tables
from tidegauge.sources.schema import Table
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming import bars, quotes, responses

STREAMS = [
    (quotes.stream_daily_close, "price_points"),
    (quotes.stream_closed_days, "price_points"),
    (quotes.stream_quotes_to_indicators, "price_points"),
    (quotes.stream_band_alerts, "price_points"),
    (bars.stream_indicators, "daily_prices"),
    (bars.stream_latest_sentiment, "daily_prices"),
    (responses.stream_chart_upsert, "chart_payloads"),
    (responses.stream_snapshot_append, "snapshot_payloads"),
    (responses.stream_daily_transactions, "chain_blocks"),
]


def make_input_batches(table_name):
    """Split a table's edge-case rows into three batches.

    Daily bars are split by date, with some rows redelivered. Other tables are split round-robin.
    """
    rows = build_edge_case_tables()[table_name]
    if table_name != "daily_prices":
        return [rows[offset::3] for offset in range(3)]
    boundaries = [date.min, date(2025, 7, 20), date(2025, 9, 12), date.max]
    batches = [
        [row for row in rows if start <= row["close_date"] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]
    duplicates = random.Random(1).sample(batches[0] + batches[1], 200)
    return [batches[0], batches[1] + duplicates, batches[2] + duplicates]


def crash_in_second_batch(monkeypatch, mid_batch):
    """Fail the second micro-batch just before Spark commits it.

    If ``mid_batch`` is set, fail after the batch writes its first table instead.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_conform = Table.conform
    written_tables = set()

    def conform_first_table_only(table, df):
        written_tables.add(table.name)
        if len(written_tables) > 1:
            raise RuntimeError("crash")
        return original_conform(table, df)

    def process_with_crash(process_batch, batch_df, batch_id):
        if batch_id == 1 and mid_batch:
            monkeypatch.setattr(Table, "conform", conform_first_table_only)
        process_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash")

    def patched_foreach_batch(writer, process_batch):
        return original_foreach_batch(
            writer, partial(process_with_crash, process_batch)
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def test_indicators_match_batch_when_quotes_stream_in_arrival_order(
    spark, awkward, tmp_path, output
):
    landing = LandingZone(tmp_path, "price_points")
    points = sorted(
        build_edge_case_tables()["price_points"], key=lambda point: point["point_id"]
    )
    for _, daily_points in groupby(
        points, key=lambda point: point["received_at"].date()
    ):
        landing.land(daily_points)
    indicators_df = quotes.stream_quotes_to_indicators(
        spark, landing.source, output, files_per_batch=1
    )
    assert_same_rows(
        indicators_df, run_named_sql("stream_quotes_to_indicators", awkward)
    )


def test_late_data_does_not_overwrite_published_close(spark, tmp_path, output):
    landing = LandingZone(tmp_path, "price_points")
    point_ids = count(1)

    def make_point(ts, received_at, price):
        timestamps = {
            "ts": parse_utc(f"2025-09-{ts}"),
            "received_at": parse_utc(f"2025-09-{received_at}"),
        }
        return {
            "point_id": next(point_ids),
            "series": "aaa",
            "price": price,
            **timestamps,
        }

    def publish_closes(as_of, run_time=None):
        closes_df = quotes.stream_closed_days(
            spark, landing.source, output, as_of, run_time=run_time
        )
        return collect_sorted_tuples(closes_df.select("close_date", "price"))

    on_time_point = make_point("16T23:00", "17T00:59:59.999", 1.0)
    late_point = make_point("16T23:30", "17T01:00", 2.0)
    open_day_point = make_point("17T08:00", "17T08:00", 3.0)
    landing.land([on_time_point, late_point, open_day_point])
    assert publish_closes(AS_OF, parse_utc("2025-09-17T00:59")) == []
    assert publish_closes(AS_OF) == [(date(2025, 9, 15), 1.0)]

    delayed_file_point = make_point("16T23:45", "16T23:45", 4.0)
    landing.land([delayed_file_point, late_point])
    tomorrow = AS_OF + timedelta(1)
    assert publish_closes(tomorrow) == [
        (date(2025, 9, 15), 1.0),
        (date(2025, 9, 16), 3.0),
    ]
    late_df = Warehouse(spark, output).read(tables.LATE_POINTS)
    assert collect_sorted_tuples(late_df.select("price")) == [(2.0,), (4.0,)]
    repairs_df = quotes.repair_closed_days(spark, landing.source, output, tomorrow)
    assert collect_sorted_tuples(repairs_df.select("close_date", "price")) == [
        (date(2025, 9, 15), 4.0)
    ]


def test_files_are_processed_regardless_of_modification_time(
    spark, awkward, tmp_path, output
):
    landing = LandingZone(tmp_path, "price_points")
    for days_old, points in zip((0, 30, 400), make_input_batches("price_points")):
        landing.land(points, days_old)
        closes_df = quotes.stream_daily_close(spark, landing.source, output)
    assert_same_rows(closes_df, run_named_sql("daily_close", awkward))


def test_stream_can_start_with_empty_landing_zone(spark, awkward, tmp_path, output):
    landing = LandingZone(tmp_path, "chart_payloads")
    assert responses.stream_chart_upsert(spark, landing.source, output).isEmpty()
    for _ in range(2):
        landing.land(build_edge_case_tables()["chart_payloads"])
        closes_df = responses.stream_chart_upsert(spark, landing.source, output)
    assert_same_rows(closes_df, run_named_sql("ingest_market_chart", awkward))
    rejects_df = Warehouse(spark, output).read(
        tables.build_rejects_table(tables.CHART_CLOSES)
    )
    assert (
        rejects_df.count() == rejects_df.select("payload_id").distinct().count() == 21
    )
