"""Tests for daily indicators against hand-computed values and reference implementations."""

import random
import statistics
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.awkward import generate_random_walk
from tests.building import AS_OF, bars, column, make_input_df, collect_sorted_tuples
from tests.comparing import assert_same_rows
from tidegauge.operators.incremental import (
    STATE_LOOKBACK_BARS,
    update_state,
    compute_incremental_indicators,
)
from tidegauge.operators.indicators import (
    EMA_SPANS,
    RECURSIVE_INDICATORS,
    with_indicators,
    with_latest_indicators,
)
from tidegauge.operators.panel import compute_panel
from tidegauge.operators.periods import filter_closed_days
from tidegauge.operators.recurrences import _compute_column_emas
from tidegauge.operators.resample import resample_weekly
from tidegauge.operators.rolling import RollingMean, RollingStd, with_rolling
from tidegauge.plans.indicators import indicator_panel
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import checkpoint


def compute_indicators(spark, prices):
    indicators_df = with_indicators(
        make_input_df(spark, "daily_prices", bars("aaa", prices))
    )
    return indicators_df.orderBy("close_date").toArrow().to_pydict()


def approx_six_places(values):
    return pytest.approx(values, abs=1e-6)


def test_indicators_match_hand_computed_values(spark):
    actual = compute_indicators(spark, [10, 12, 11, 11, 15])
    assert actual["sma_10"] == approx_six_places([10, 11, 11, 11, 11.8])
    assert actual["middle_band"] == [None] * 5
    assert actual["ema_9"] == approx_six_places([10, 10.4, 10.52, 10.616, 11.4928])
    assert actual["macd_line"] == approx_six_places(
        [0, 0.159544, 0.202953, 0.234650, 0.575898]
    )
    assert actual["signal_line"] == approx_six_places(
        [0, 0.031909, 0.066118, 0.099824, 0.195039]
    )
    assert actual["rsi_14"] == approx_six_places(
        [None, 100, 63.414634, 63.414634, 87.591169]
    )


def test_ema_carries_forward_and_decays_weight_over_null_prices(spark):
    assert compute_indicators(spark, [None, 10, None, 20])[
        "ema_9"
    ] == approx_six_places([None, 10, 10, 12.380952])


def test_bollinger_bands_require_twenty_prices(spark):
    actual = compute_indicators(spark, [*range(1, 21), None])
    band_columns = ("middle_band", "upper_band", "lower_band", "bb_width", "percent_b")
    assert [actual[name][19] for name in band_columns] == approx_six_places(
        [10.5, 22.33216, -1.33216, 23.664319, 0.901448]
    )
    assert {actual[name][index] for name in band_columns for index in (18, 20)} == {
        None
    }


@pytest.mark.parametrize("price", [0.1, 1 / 3, 0.9998, 7.7e-10, 51509.3821627])
def test_constant_price_equals_its_moving_averages_exactly(spark, price):
    actual = compute_indicators(spark, [price] * 60 + [None, price])
    for name in ("sma_10", "sma_20", "sma_50", "ema_9", "ema_26", "ema_200"):
        assert set(actual[name]) == {price}
    assert set(actual["histogram"]) == set(actual["bb_width"][19:60]) == {0}
    assert set(actual["rsi_14"]) == set(actual["percent_b"]) == {None}


def test_rsi_reaches_its_bounds_exactly(spark):
    rising_prices = [1.1**n for n in range(30)]
    assert compute_indicators(spark, rising_prices)["rsi_14"] == [None] + [100] * 29
    assert compute_indicators(spark, rising_prices[::-1])["rsi_14"] == [None] + [0] * 29


@pytest.mark.parametrize("lengths", [(1,), (2, 3), (13,), (12, 18), (20, 50)], ids=str)
def test_rolling_statistics_match_reference_for_any_window_size(spark, lengths):
    prices = generate_random_walk(random.Random(3), 170)
    prices[40], prices[100] = 1e15, None
    aggregations = {
        f"mean_{n}": RollingMean("price", n, min_periods=1) for n in lengths
    }
    aggregations |= {f"std_{n}": RollingStd("price", n) for n in lengths}
    rolling_df = with_rolling(
        make_input_df(spark, "daily_prices", bars("aaa", prices)), aggregations
    )
    for n in lengths:
        windows = [
            list(filter(None, prices[max(0, end - n) : end])) for end in range(1, 171)
        ]
        means = [statistics.fmean(values) if values else None for values in windows]
        stddevs = [
            statistics.stdev(values) if len(values) == n > 1 else None
            for values in windows
        ]
        for name, expected, rtol in (
            (f"mean_{n}", means, 1e-12),
            (f"std_{n}", stddevs, 1e-10),
        ):
            actual = np.array(column(rolling_df, name), float)
            np.testing.assert_allclose(actual, np.array(expected, float), rtol=rtol)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.floats(0.01, 1e5), min_size=2, max_size=40), st.data())
def test_recurrences_resume_from_state_at_any_split(prices, data):
    recurrences = RECURSIVE_INDICATORS.recurrences
    split = data.draw(st.integers(1, len(prices) - 1))
    values = np.array(prices, float)
    series_starts = np.array([0])
    head = recurrences.advance(
        values[:split],
        series_starts,
        dict.fromkeys(recurrences.state, np.array([np.nan])),
    )
    tail = recurrences.advance(
        values[split:],
        series_starts,
        {name: history[-1:] for name, history in head.items()},
    )
    for name, expected in (
        ("ema_50", by_hand.ema(prices, 50)),
        ("signal_line", by_hand.signal_line(prices)),
    ):
        np.testing.assert_allclose(
            tail[name], np.array(expected[split:], float), atol=1e-8
        )
    with np.errstate(invalid="ignore"):
        rsi = 100 * tail["avg_gain"] / (tail["avg_gain"] + tail["avg_loss"])
    np.testing.assert_allclose(
        rsi, np.array(by_hand.rsi(prices)[split:], float), atol=1e-8
    )


def test_emas_match_pandas_exactly(spark, awkward):
    df = with_indicators(read_closed_bars(spark, awkward, AS_OF)).orderBy(
        "series", "close_date"
    )
    pdf = df.toArrow().to_pandas()
    for span in EMA_SPANS:
        expected = (
            pdf.groupby("series", sort=False).price.ewm(span=span, adjust=False).mean()
        )
        np.testing.assert_array_equal(pdf[f"ema_{span}"], expected)


@pytest.mark.parametrize("gaps_age", [True, False])
@pytest.mark.parametrize("span", [1, 3, 14, 200])
def test_batched_emas_match_per_series_emas_exactly(span, gaps_age):
    rng = np.random.default_rng(span)
    matrix = rng.choice(
        [np.nan, np.nan, 0.1, 0.1, 97.3, 1e-10, 64_123.7], size=(30, 200)
    )
    per_series = [
        _compute_column_emas(series[:, None], span, gaps_age) for series in matrix.T
    ]
    np.testing.assert_array_equal(
        _compute_column_emas(matrix, span, gaps_age), np.hstack(per_series)
    )


def test_indicators_are_independent_of_partitioning_and_batch_size(
    spark, awkward, setting
):
    bars_df = read_closed_bars(spark, awkward, AS_OF)
    expected = with_indicators(bars_df).toArrow()
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_same_rows(with_indicators(bars_df.repartition(5)), expected)


def test_indicators_are_independent_of_later_bars_and_other_series(spark, awkward):
    bars_df = read_closed_bars(spark, awkward, AS_OF)
    predicate = "series = 'eth' AND close_date < '2025-05-01'"
    assert_same_rows(
        with_indicators(bars_df.where(predicate)),
        with_indicators(bars_df).where(predicate),
    )


def test_downstream_filters_and_joins_do_not_truncate_history(spark, awkward):
    lazy_df = with_indicators(read_closed_bars(spark, awkward, AS_OF))
    mondays_df = lazy_df.where("weekday(close_date) = 0").select("series", "close_date")
    for apply_filter in (
        lambda df: df.where("close_date > '2025-08-01' AND price > 90"),
        lambda df: df.join(mondays_df, ["series", "close_date"], "left_semi"),
        lambda df: df.join(mondays_df, ["series", "close_date"]),
    ):
        assert_same_rows(apply_filter(lazy_df), apply_filter(checkpoint(lazy_df)))


def test_latest_indicators_match_full_computation(spark, awkward):
    bars_df = read_closed_bars(spark, awkward, AS_OF)
    window_spec = "PARTITION BY series ORDER BY close_date ROWS BETWEEN 1 FOLLOWING AND 999 FOLLOWING"
    full_df = with_indicators(bars_df).selectExpr(
        "*", f"count(price) OVER ({window_spec}) AS later_prices"
    )
    latest_df = with_latest_indicators(bars_df, prices=7)
    assert_same_rows(
        latest_df, full_df.where("later_prices < 7").select(latest_df.columns)
    )


def test_joined_panel_matches_computed_panel(spark, awkward):
    joined_df = indicator_panel(spark, awkward)
    computed_df = compute_panel(
        read_closed_bars(spark, awkward, AS_OF, "market_cap", "total_volume"), AS_OF
    )
    assert_same_rows(joined_df, computed_df.select(joined_df.columns))


def test_incremental_indicators_match_full_computation_with_bounded_state(
    spark, awkward
):
    bars_df = read_closed_bars(spark, awkward, AS_OF)
    state_df = None
    batches = []
    # The cutoffs fall inside runs of missing prices, and each batch receives all earlier bars twice.
    for cutoff in (date(2025, 7, 20), date(2025, 8, 30), date(2025, 8, 31), AS_OF):
        input_df = filter_closed_days(bars_df.union(bars_df), cutoff)
        batches.append(checkpoint(compute_incremental_indicators(input_df, state_df)))
        state_df = checkpoint(update_state(batches[-1], state_df))
    assert_same_rows(
        batches[0].union(batches[1]).union(batches[2]).union(batches[3]),
        with_indicators(bars_df),
    )
    assert (
        state_df.selectExpr("max(size(recent_bars))").first()[0] == STATE_LOOKBACK_BARS
    )


def test_weekly_resample_keeps_empty_weeks(spark):
    daily_bars = [
        {"series": "a", "close_date": date(2024, 1, day), "price": day}
        for day in (1, 7, 15)
    ]
    weekly_df = resample_weekly(make_input_df(spark, "daily_prices", daily_bars)).drop(
        "series"
    )
    assert dict(collect_sorted_tuples(weekly_df)) == {
        date(2024, 1, 7): 7,
        date(2024, 1, 14): None,
        date(2024, 1, 21): 15,
    }
