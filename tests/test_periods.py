"""Tests for date filters and market-wide joins against hand-computed values."""

from datetime import date

import pytest

from tests.building import make_source, collect_sorted_tuples
from tidegauge.operators import periods
from tidegauge.operators.market_wide import with_latest_readings
from tidegauge.plans.market import ex_majors_ratio, residual_dominance


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.sql(
        "SELECT explode(sequence(DATE '2023-01-01', DATE '2024-12-31')) AS close_date"
    )


def span(df):
    return tuple(
        df.selectExpr("string(min(close_date))", "string(max(close_date))").first()
    )


def test_closed_days_exclude_run_date(calendar):
    assert span(periods.filter_closed_days(calendar, date(2023, 8, 2))) == (
        "2023-01-01",
        "2023-08-01",
    )


def test_lookback_window_spans_180_closed_days(calendar):
    assert span(periods.filter_lookback_window(calendar, date(2023, 8, 2))) == (
        "2023-02-03",
        "2023-08-01",
    )


def test_recent_months_have_no_upper_bound(calendar):
    recent_df = periods.filter_recent_months(
        calendar, date(2024, 5, 15), column="close_date"
    )
    assert span(recent_df) == ("2024-02-01", "2024-12-31")


def test_trailing_year_bounds_are_inclusive(calendar):
    year_df = periods.filter_trailing_years(
        calendar, "close_date", date(2024, 2, 29), years=1
    )
    assert span(year_df) == ("2023-02-28", "2024-02-29")


def test_latest_non_null_reading_is_forward_filled(spark, calendar):
    start, end = date(2024, 3, 1), date(2024, 3, 4)
    readings = [
        (date(2019, 1, 1), 1.0, 9),
        (date(2020, 1, 1), 2.0, 1),
        (date(2024, 3, 2), None, 2),
        (date(2024, 3, 3), 4.0, 4),
        (date(2024, 3, 3), 5.0, 3),
        (date(2024, 3, 5), 6.0, 5),
    ]
    readings_df = spark.createDataFrame(
        readings, "read_on DATE, level DOUBLE, arrival INT"
    )
    dates_df = periods.filter_date_range(calendar, "close_date", start, end)
    filled_df = with_latest_readings(dates_df, {"held": readings_df}, start, end)
    assert [row.held for row in filled_df.orderBy("close_date").collect()] == [
        2.0,
        2.0,
        4.0,
        4.0,
    ]


def test_residual_dominance_and_ex_majors_ratio(spark):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    metrics = {
        "data_eth_dominance": 12.5,
        "data_btc_dominance": 57.5,
        "data_quote_usd_total_market_cap": 1000.0,
    }
    caps = [
        ("btc", day1, 500),
        ("eth", day1, 200),
        ("btc", day3, 0),
        ("eth", day3, 200),
    ]
    source = make_source(
        spark,
        market_snapshots=[
            {"payload_id": day.day, "status_timestamp": day, **metrics}
            for day in (day1, day2, day3)
        ],
        daily_prices=[
            {"series": s, "close_date": day, "market_cap": cap} for s, day, cap in caps
        ],
    )
    assert {
        row.others_dominance for row in residual_dominance(spark, source).collect()
    } == {30}
    ratios_df = ex_majors_ratio(spark, source).drop("status_timestamp")
    assert collect_sorted_tuples(ratios_df) == [(1, 0.6), (2, None), (3, None)]
