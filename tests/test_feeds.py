"""Tests for ingesting landed responses and files. The malformed payloads are synthetic."""

import random
from datetime import date

import pytest

from tests.building import (
    chart,
    to_epoch_millis,
    make_response,
    snapshot,
    make_source,
    collect_sorted_tuples,
)
from tidegauge.plans import exports, ingest, quality
from tidegauge.sources import tables
from tidegauge.sources.warehouse import Warehouse


def read_rejection_reasons(spark, output, table):
    rejects_df = Warehouse(spark, output).read(tables.build_rejects_table(table))
    return collect_sorted_tuples(rejects_df.select("payload_id", "reason"))


def test_intraday_point_overrides_close_per_metric(spark):
    body = chart([("2024-01-02T00:00", 10.0), ("2024-01-02T09:00", 11.0)])
    body["market_caps"][1][1] = None
    loaded_df = ingest.ingest_market_chart(
        spark, make_source(spark, chart_payloads=[make_response(1, body)])
    )
    assert collect_sorted_tuples(loaded_df) == [
        ("aaa", date(2024, 1, 1), 11.0, 100.0, 1100.0)
    ]


def test_arrays_align_by_timestamp_not_position(spark):
    body = {
        "prices": [[3, 0.3], [1, 0.1], [2, 0.2], [1, 0.15], [1, None]],
        "market_caps": [[1, None], [3, 3.0]],
        "total_volumes": [[1, 10.0], [2, 20.0], [3, 30.0], [4, 40.0]],
    }
    aligned_df = quality.align_metrics(
        spark, make_source(spark, chart_payloads=[make_response(7, body)] * 2)
    )
    assert collect_sorted_tuples(aligned_df) == [
        (7, 1, "aaa", 0.15, None, 10.0),
        (7, 3, "aaa", 0.3, 3.0, 30.0),
    ]


def test_alignment_matches_dict_lookup_for_short_and_long_arrays(spark):
    rng = random.Random(1)
    metrics = ("prices", "market_caps", "total_volumes")

    def make_body(length, is_aligned):
        timestamps = range(-length // 2, length // 2)
        shared_ts = rng.choice([rng.sample, rng.choices])(timestamps, k=length)
        ts_lists = (
            shared_ts if is_aligned else rng.choices(timestamps, k=length)
            for _ in metrics
        )
        arrays = (
            [[ms, rng.choice([None, rng.random()])] for ms in ts_list]
            for ts_list in ts_lists
        )
        return dict(zip(metrics, arrays))

    def get_last_non_null_values(pairs):
        return dict(pairs) | {ms: value for ms, value in pairs if value is not None}

    lengths = [*range(8)] * 5 + [30_000]
    bodies = [
        make_body(length, is_aligned)
        for length in lengths
        for is_aligned in (True, False)
    ]
    expected = []
    for payload_id, arrays in enumerate(bodies):
        lookups = [get_last_non_null_values(arrays[metric]) for metric in metrics]
        matched_ts = sorted(set.intersection(*map(set, lookups)))
        expected += [
            (payload_id, ms, "aaa", *(lookup[ms] for lookup in lookups))
            for ms in matched_ts
        ]
    source = make_source(
        spark, chart_payloads=[make_response(*args) for args in enumerate(bodies)]
    )
    assert (
        sorted(map(tuple, quality.align_metrics(spark, source).collect())) == expected
    )


def test_each_rejected_chart_is_recorded_once_with_its_reason(spark, output):
    valid_body = chart([("2024-01-02", 1.0)])
    responses = [
        make_response(0, valid_body),
        make_response(1, valid_body, http_status=None),
        *[make_response(2, valid_body, http_status=429)] * 2,
        make_response(3, ""),
        make_response(4, '{"prices":[[1,'),
        make_response(5, valid_body | {"prices": [[1, "1.5"]]}),
        make_response(6, {"prices": [], "market_caps": []}),
        make_response(7, valid_body | {"market_caps": [[None, 1]]}),
        make_response(
            8, valid_body | {"prices": [[to_epoch_millis("2024-01-02") * 10**6, 1]]}
        ),
    ]
    loaded_df = ingest.ingest_market_chart(
        spark, make_source(spark, chart_payloads=responses), output
    )
    assert loaded_df.count() == 1
    assert read_rejection_reasons(spark, output, tables.DAILY_PRICES) == [
        (1, "no answer"),
        (2, "error status"),
        (3, "empty body"),
        (4, "not a JSON object"),
        (5, "does not fit the declared schema"),
        (6, "no total_volumes array"),
        (7, "bad pair in market_caps"),
        (8, "bad pair in prices"),
    ]


def test_reload_drops_stale_partitions(spark, output):
    responses = [make_response(1, chart([("2024-01-15", 1.0), ("2024-02-15", 2.0)]))]
    ingest.reload_market_chart_partitioned(
        spark, make_source(spark, chart_payloads=responses), output
    )
    responses += [
        make_response(2, chart([("2024-02-15", 3.0)])),
        make_response(3, "cut off"),
    ]
    source = make_source(spark, chart_payloads=responses)
    reloaded_df = ingest.reload_market_chart_partitioned(spark, source, output)
    assert collect_sorted_tuples(reloaded_df) == [
        ("aaa", date(2024, 2, 14), 3.0, 30.0, 300.0)
    ]


def test_invalid_number_rejects_mvrv_response_but_only_nulls_index_level(spark, output):
    mvrv_records = [
        {"time": "2024-01-01", "CapMVRVCur": "2"},
        {"time": "2010-01-01", "CapMVRVCur": "."},
    ]
    macro_responses = [
        make_response(n, {"observations": [{"date": "2024-01-01", "value": v}]})
        for n, v in enumerate("5.")
    ]
    source = make_source(
        spark,
        metric_payloads=[make_response(1, {"data": mvrv_records})],
        macro_payloads=macro_responses,
    )
    assert (
        collect_sorted_tuples(ingest.ingest_asset_metric(spark, source, output)) == []
    )
    assert read_rejection_reasons(spark, output, tables.MVRV) == [(1, "bad number")]
    assert collect_sorted_tuples(ingest.ingest_macro_series(spark, source)) == [
        ("aaa", date(2024, 1, 1), None)
    ]


def test_snapshot_ingest_appends_one_row_per_response_idempotently(spark, output):
    body = snapshot("2025-09-01T01:00:00+02:00")
    existing_rows = [
        {
            "payload_id": 1,
            "status_timestamp": date(2025, 1, 1),
            "data_eth_dominance": 9.0,
        }
    ]
    responses = [
        *(make_response(n, body) for n in (1, 2, 3)),
        make_response(4, snapshot(None)),
    ]
    source = make_source(
        spark, market_snapshots=existing_rows, snapshot_payloads=responses
    )
    for _ in range(2):
        snapshots_df = ingest.ingest_global_metrics(spark, source, output)
        assert collect_sorted_tuples(snapshots_df.select(snapshots_df.columns[:3])) == [
            (1, date(2025, 1, 1), 9.0),
            (2, date(2025, 8, 31), 1.25),
            (3, date(2025, 8, 31), 1.25),
        ]
    assert read_rejection_reasons(spark, output, tables.MARKET_SNAPSHOTS) == [
        (4, "bad timestamp")
    ]


@pytest.mark.parametrize(
    ("feed", "job", "table"),
    [
        ("chart", ingest.ingest_market_chart, tables.DAILY_PRICES),
        ("metric", ingest.ingest_asset_metric, tables.MVRV),
        ("sentiment", ingest.ingest_sentiment_index, tables.FEAR_GREED),
        ("macro", ingest.ingest_macro_series, tables.MACRO_SERIES),
        ("snapshot", ingest.ingest_global_metrics, tables.MARKET_SNAPSHOTS),
    ],
)
def test_audit_matches_ingest_rejections(spark, awkward, output, feed, job, table):
    job(spark, awkward, output)
    audit_df = quality.rejected_responses(spark, awkward).filter(f"feed = '{feed}'")
    assert (
        collect_sorted_tuples(audit_df.select("payload_id", "reason"))
        == read_rejection_reasons(spark, output, table)
        != []
    )


def test_invalid_files_and_lines_are_quarantined(spark, output):
    csv_texts = [
        "price,timestamp,market_cap,total_volume\r\n1,2024-01-01,,3\n\n"
        "1,2024-02-30,2,3\n1k,2024-01-02,2,3\n1,2",
        "timestamp,price\n2024-01-01,1\n",
    ]
    files = [
        {"file_id": n, "series": "aaa", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    imported_df = exports.import_price_csv(
        spark, make_source(spark, price_exports=files), output
    )
    assert collect_sorted_tuples(imported_df) == [
        ("aaa", date(2024, 1, 1), 1.0, None, 3.0)
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, output).read(tables.QUARANTINED_LINES).drop("series")
    ) == [
        (0, 2, "1,2024-02-30,2,3", "bad timestamp"),
        (0, 3, "1k,2024-01-02,2,3", "bad price"),
        (0, 4, "1,2", "wrong number of fields"),
        (1, 0, "timestamp,price", "missing columns: market_cap,total_volume"),
    ]
