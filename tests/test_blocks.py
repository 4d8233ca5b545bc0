"""Test that results do not depend on how long series are partitioned into blocks."""

import random
import statistics
from datetime import timedelta

import pytest

from tests import by_hand
from tests.awkward import generate_random_walk
from tests.building import column, make_input_df, make_source, parse_utc
from tests.comparing import assert_same_rows, run_named_sql
from tidegauge.operators.blocks import Blocks
from tidegauge.operators.ticks import with_frame_median
from tidegauge.plans.quality import price_revisions
from tidegauge.plans.quotes import (
    screen_quote_spikes,
    tick_band_breakouts,
    tick_macd,
    tick_rsi,
)


def quotes(series, prices, start="2025-09-01", step=timedelta(seconds=1)):
    return [
        {
            "point_id": i,
            "series": series,
            "ts": parse_utc(start) + i * step,
            "price": price,
        }
        for i, price in enumerate(prices)
    ]


@pytest.mark.parametrize(
    "job", [tick_macd, tick_rsi, tick_band_breakouts, screen_quote_spikes]
)
@pytest.mark.parametrize(
    ("folder", "block_rows"), [("awkward", 1), ("awkward", 7), ("sample", 200)]
)
def test_partitioned_series_match_reference_sql(
    spark, request, job, folder, block_rows
):
    source = request.getfixturevalue(folder)
    assert_same_rows(
        job(spark, source, block_rows=block_rows), run_named_sql(job.__name__, source)
    )


@pytest.mark.parametrize("block_rows", [1, 2])
def test_detects_revisions_across_response_blocks(spark, sample, block_rows):
    revisions_df = price_revisions(spark, sample, block_rows)
    assert_same_rows(revisions_df, run_named_sql("price_revisions", sample))


@pytest.mark.parametrize("block_rows", [1, 3, 40])
def test_window_frame_spans_preceding_and_following_blocks(spark, block_rows):
    prices = generate_random_walk(random.Random(6), 200, 10.0)
    points_df = make_input_df(spark, "price_points", quotes("aaa", prices))
    medians_df = with_frame_median(
        points_df, Blocks.measure(points_df, "ts", block_rows), 5
    )
    assert column(medians_df, "frame_median", "ts") == [
        statistics.median(prices[max(0, i - 5) : i + 6]) for i in range(200)
    ]


def test_skewed_series_is_partitioned_evenly(spark):
    dense_quotes = quotes("btc", [1.0] * 20_000, step=timedelta(microseconds=1))
    sparse_quotes = quotes("btc", [1.0] * 200, "1970-01-01", timedelta(days=100))
    points_df = make_input_df(
        spark, "price_points", dense_quotes + sparse_quotes + quotes("eth", [1.0] * 20)
    )
    block_sizes_df = (
        Blocks.measure(points_df, "ts", 1_000)
        .assign(points_df)
        .groupBy("series", "block")
        .count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) < 2_000
    assert block_sizes_df.filter("series = 'eth'").count() == 1


def test_pre_aggregates_only_heavily_duplicated_input(spark, sample, awkward, capsys):
    for source, has_many_duplicates in ((sample, False), (awkward, True)):
        tick_rsi(spark, source, block_rows=64).explain()
        assert (
            "partial_max_by(price" in capsys.readouterr().out.split("FileScan")[0]
        ) == has_many_duplicates


def test_ema_propagates_spike_across_many_blocks(spark):
    prices = generate_random_walk(random.Random(5), 3_000, 1e-6)
    prices[10] = 1e9
    macd_df = tick_macd(
        spark, make_source(spark, price_points=quotes("aaa", prices)), block_rows=100
    )
    assert column(macd_df, "ema_200", "ts") == pytest.approx(
        by_hand.ema(prices, 200), rel=1e-10, abs=0
    )


@pytest.mark.parametrize("block_rows", [None, 1_500])
def test_rsi_is_stable_over_long_run_of_constant_prices(spark, block_rows):
    source = make_source(
        spark, price_points=quotes("aaa", [1.0, 4.0] + [3.0] * 9_000 + [2.0])
    )
    first, second, *flat_period, last = column(
        tick_rsi(spark, source, block_rows), "rsi_14", "ts"
    )
    assert (first, second, last) == pytest.approx((None, 100, 0))
    assert flat_period == pytest.approx([by_hand.rsi([1, 4, 3])[-1]] * 9_000)
