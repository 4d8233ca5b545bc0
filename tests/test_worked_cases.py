"""Tests that run jobs on small synthetic inputs and compare against hand-calculated values."""

import math
from datetime import date, timedelta

import pytest

from tests.building import (
    AS_OF,
    bars,
    chart,
    column,
    to_epoch_millis,
    make_response,
    make_source,
    collect_sorted_tuples,
    parse_utc,
)
from tidegauge.operators.trading import backtest, walk_forward
from tidegauge.plans import (
    comovement,
    exports,
    indicators,
    ingest,
    market,
    models,
    quality,
    quotes,
    studies,
)
from tidegauge.sources import tables
from tidegauge.sources.schema import SchemaError
from tidegauge.sources.warehouse import Warehouse


def make_downloaded_bar(
    bar_date, close_price, series="aaa", kind="coin", download_id=1
):
    identifiers = {"series": series, "kind": kind, "download_id": download_id}
    return {
        "bar_date": bar_date,
        "close_price": close_price,
        "adj_close": -1.0,
        **identifiers,
    }


def test_missing_week_makes_fifty_weekly_averages_null(spark):
    sundays = [date(2023, 1, 1) + timedelta(weeks=week) for week in range(103)]
    closes = [
        make_downloaded_bar(day, float(week))
        for week, day in enumerate(sundays)
        if week != 51
    ]
    sma_df = indicators.weekly_sma(spark, make_source(spark, quote_bars=closes))
    expected = [*[None] * 49, 24.5, 25.5, *[None] * 50, 76.5, 77.5]
    assert column(sma_df, "sma50_close", "week_end") == expected


def test_yoy_change_is_null_when_prior_year_month_is_missing(spark):
    levels = {
        "2023-01": 100,
        "2023-03": 200,
        "2024-01": 125,
        "2024-02": 130,
        "2024-03": 150,
    }
    body = {
        "observations": [
            {"date": f"{m}-01", "value": str(v)} for m, v in levels.items()
        ]
    }
    changes_df = market.yoy_change(
        spark, make_source(spark, macro_payloads=[make_response(1, body)])
    )
    assert column(changes_df, "yoy_pct", "obs_date") == [None, None, 25.0, None, -25.0]


def test_sentiment_ordinal_requires_exact_label_match(spark):
    labels = ["Extreme Fear", "fear", "GREED", " Neutral", "Extreme Greed"]
    readings = [
        {
            "value": "1",
            "value_classification": label,
            "timestamp": str(1_738_281_600 + 86_400 * n),
        }
        for n, label in enumerate(labels)
    ]
    source = make_source(
        spark, sentiment_payloads=[make_response(1, {"data": readings})]
    )
    assert collect_sorted_tuples(
        ingest.ingest_sentiment_index(spark, source).drop("series")
    ) == [
        (date(2025, 1, 31), "Extreme Fear", 1),
        (date(2025, 2, 1), "fear", None),
        (date(2025, 2, 2), "GREED", None),
        (date(2025, 2, 3), " Neutral", None),
        (date(2025, 2, 4), "Extreme Greed", 5),
    ]


def test_null_price_change_has_zero_gain_and_loss(spark):
    source = make_source(spark, daily_prices=bars("aaa", [5.0, 8.0, 6.0, None, 9.0]))
    changes = indicators.price_change(spark, source).orderBy("close_date").collect()
    null_change = (None, 0, 0)
    assert [row[2:] for row in changes] == [
        null_change,
        (3, 3, 0),
        (-2, 0, 2),
        null_change,
        null_change,
    ]


def test_transactions_are_summed_by_utc_day_over_four_months(spark):
    counts = {"05-31T23:59": 1, "06-01T00:00": 2, "06-01T23:59": 4, "06-02T00:00": None}
    blocks = [
        {
            "series": "aaa",
            "block_time": parse_utc(f"2025-{block_time}"),
            "timestamp_month": date(2025, int(block_time[:2]), 1),
            "transaction_count": count,
        }
        for block_time, count in counts.items()
    ]
    totals_df = ingest.daily_transactions(
        spark, make_source(spark, chain_blocks=blocks)
    )
    assert collect_sorted_tuples(totals_df) == [
        ("aaa", "2025-06-01", 6),
        ("aaa", "2025-06-02", None),
    ]


def test_stablecoin_is_ingested_despite_invalid_prices(spark):
    body = chart([("2025-01-02", 1.0), ("2025-01-03", 2.0)])
    responses = [
        make_response(
            1,
            body | {"prices": [[to_epoch_millis("2025-01-02"), "none"]]},
            "usd",
            kind="stablecoin",
        ),
        make_response(2, body),
    ]
    ingested_df = ingest.ingest_stablecoin_chart(
        spark, make_source(spark, chart_payloads=responses)
    )
    assert collect_sorted_tuples(ingested_df) == [
        ("usd", date(2025, 1, 1), 10, 100),
        ("usd", date(2025, 1, 2), 20, 200),
    ]


def test_index_history_uses_latest_download_within_one_year_lookback(spark):
    start_date = date(2024, 9, 17)
    rows = [
        make_downloaded_bar(start_date - timedelta(1), 1.0, "idx", "index"),
        make_downloaded_bar(start_date, 2.0, "idx", "index"),
        make_downloaded_bar(AS_OF, 3.0, "idx", "index"),
        make_downloaded_bar(AS_OF, math.nan, "idx", "index", download_id=2),
        make_downloaded_bar(AS_OF, 4.0),
    ]
    source = make_source(spark, quote_bars=rows)
    closes_df = ingest.ingest_close_history(spark, source)
    assert collect_sorted_tuples(closes_df) == [
        ("idx", start_date, 2.0),
        ("idx", AS_OF, None),
    ]
    assert ingest.ingest_close_history(spark, source, series="IDX").isEmpty()


def test_ema_spans_are_configurable_and_macd_requires_12_and_26(spark, output):
    source = make_source(spark, daily_prices=bars("aaa", [8.0, 16.0, 2.0]))
    assert column(indicators.ema(spark, source, output, spans=(7,)), "ema_7") == [
        8,
        10,
        8,
    ]
    with pytest.raises(SchemaError, match="ema_12, ema_26"):
        indicators.macd_from_stored(Warehouse(spark, output))


def test_beta_is_two_when_returns_are_double_the_index(spark):
    index_returns = [0.01 * (-2) ** (day % 3) for day in range(30)]
    index_levels, prices = (
        [math.prod(1 + beta * r for r in index_returns[:n]) for n in range(31)]
        for beta in (1, 2)
    )
    coin_bars = bars("aaa", prices)
    index_bars = [
        make_downloaded_bar(bar["close_date"], level, "idx-broad", "index")
        for bar, level in zip(coin_bars, index_levels)
    ]
    source = make_source(spark, daily_prices=coin_bars, quote_bars=index_bars)
    (row,) = comovement.index_correlation(spark, source).collect()
    assert (row.correlation, row.beta) == pytest.approx((1, 2))


def test_csv_files_are_validated_against_price_schema(spark):
    header = "price,note,timestamp,market_cap,total_volume"
    csv_texts = [
        f"{header}\r\n1e3,x,2025-01-01,,-2.5\r\n\r\n",
        f"{header}\n1,x,2025-02-30,2,3\nabc,x,2025-01-01,2,3\n1,x,2025-01-01,2,3\n1,x",
        "timestamp,Price\n2025-01-01,1",
    ]
    files = [
        {"file_id": n, "series": "aaa", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    assert collect_sorted_tuples(
        exports.conform_schema(spark, make_source(spark, price_exports=files))
    ) == [
        (0, "", "note", 1, 0, True),
        (1, "", "note", 4, 3, False),
        (2, "price,market_cap,total_volume", "Price", 1, None, False),
    ]


def test_gaps_include_null_prices_and_missing_dates(spark):
    rows = bars("aaa", [None, 1.0, None, None, 0.0, None], last=date(2025, 9, 15))
    del rows[3]
    assert collect_sorted_tuples(
        quality.price_gaps(spark, make_source(spark, daily_prices=rows))
    ) == [
        ("aaa", date(2025, 9, 12), date(2025, 9, 13), 2, 1, False),
        ("aaa", date(2025, 9, 15), date(2025, 9, 16), 2, 1, True),
    ]


def test_hit_rate_counts_price_moves_in_signal_direction(spark):
    source = make_source(spark, daily_prices=bars("aaa", [1.0, 2.0, 3.0, 3.0, 1.5]))
    hit_rates_df = studies.signal_hit_rates(spark, source).filter(
        "signal_label LIKE '%SMA-10%'"
    )
    assert collect_sorted_tuples(hit_rates_df) == [
        ("BEARISH (below SMA-10)", 1, 1, 0, 0.0, 1.0),
        ("BULLISH (above SMA-10)", 1, 3, 1, 1 / 3, 0.0),
    ]


def test_autoregression_recovers_known_coefficients(spark):
    # Any three consecutive log returns sum to ln 2.
    prices = [
        math.prod([4, 0.5, 1][step % 3] for step in range(day)) * 1.0
        for day in range(64)
    ]
    source = make_source(spark, daily_prices=bars("aaa", prices))
    (fit,) = models.return_autoregression(spark, source).collect()
    assert fit[1:5] == pytest.approx((61, math.log(2), -1, -1))
    assert (fit.forecast_date, fit.forecast_price) == (AS_OF, pytest.approx(2**23))


def test_backtest_compounds_returns_while_in_position(spark):
    price_stance_pairs = zip(
        [10.0, 20.0, 40.0, 10.0, 80.0, 120.0], [None, True, None, False, True, False]
    )
    rows = [
        ("aaa", date(2025, 1, 1 + n), *pair)
        for n, pair in enumerate(price_stance_pairs)
    ]
    (result,) = backtest(
        spark.createDataFrame(
            rows, "series STRING, close_date DATE, price DOUBLE, stance BOOLEAN"
        )
    ).collect()
    assert result[1:] == pytest.approx((5, 3, 2, 2 * 0.25 * 1.5, 12, 0.75))


def test_walk_forward_trades_each_month_with_best_prior_ema_pair(spark):
    rows = [
        ("aaa", date(2025, 1, 30), 1.0, 1.0, 3.0, 2.0),
        ("aaa", date(2025, 1, 31), 2.0, 3.0, 1.0, 2.0),
        ("aaa", date(2025, 2, 1), 6.0, 3.0, 2.0, 1.0),
        ("aaa", date(2025, 4, 1), 3.0, 1.0, 1.0, 1.0),
    ]
    ema_df = spark.createDataFrame(
        rows, "series close_date price ema_1 ema_2 ema_3".split()
    )
    february, april = sorted(walk_forward(ema_df, (3, 1, 2)).collect())
    assert february[2:] == pytest.approx((2, 3, 2, 1, 3))
    assert april[2:] == pytest.approx((1, 2, 3, 0.5, 0.5))


def test_price_spike_is_quarantined_with_window_median(spark, output):
    points = [
        {
            "point_id": n,
            "series": "aaa",
            "ts": parse_utc(f"2025-09-10T0{n}:00"),
            "price": price,
        }
        for n, price in enumerate([10.0, 44.0, 10.0, 12.0, 10.0, 45.0])
    ]
    daily_df = quotes.screen_quote_spikes(
        spark, make_source(spark, price_points=points), output
    )
    assert collect_sorted_tuples(daily_df) == [
        ("aaa", date(2025, 9, 9), 6, 1, 10.0, 44.0, 10.0)
    ]
    spikes_df = Warehouse(spark, output).read(tables.QUOTE_SPIKES)
    assert collect_sorted_tuples(
        spikes_df.select("point_id", "price", "frame_median")
    ) == [(5, 45.0, 11.0)]
