"""Test that estimates stay within their error bounds and the distributed median is exact."""

import random
import statistics

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.building import collect_sorted_tuples
from tests.comparing import run_named_sql
from tidegauge.operators.median import compute_exact_median, count_values_by_range
from tidegauge.plans.market import approx_return_quantiles
from tidegauge.plans.quotes import approx_active_series, approx_feed_delay


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write synthetic market data with enough series per day to make the sketches approximate."""
    folder = tmp_path_factory.mktemp("crowded")
    prices_df = spark.range(120_000).selectExpr(
        "id AS point_id",
        "string(id % 40000) AS series",
        "timestamp_seconds(1756684800 + id) AS ts",
        "timestamp_seconds(1756684800 + id + exp(4 * randn(1))) AS received_at",
        "DATE '2025-09-01' + int(id / 40000) AS close_date",
        "exp(randn(2)) AS price",
        "1D AS market_cap",
        "1D AS total_volume",
    )
    for name in ("price_points", "daily_prices"):
        pq.write_table(prices_df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, relative_error):
    assert list(estimates.values()) == sorted(estimates.values())
    rank_tolerance = relative_error * len(values) + 1
    for quantile, estimate in estimates.items():
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_approx_return_quantiles(spark, source):
    bars = (
        run_named_sql("bars", source).to_pandas(date_as_object=False).query("price > 0")
    )
    prices = bars.pivot(index="close_date", columns="series", values="price").asfreq(
        "D"
    )
    returns = (prices / prices.shift() - 1).dropna(how="all")
    rows = approx_return_quantiles(spark, source).orderBy("close_date").collect()
    assert [row.close_date for row in rows] == list(returns.index.date)
    for row, (_, values) in zip(rows, returns.iterrows()):
        assert row.return_count == values.count()
        assert_quantiles(
            {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, values.dropna(), 0.005
        )


def test_approx_feed_delay(spark, source):
    points = (
        run_named_sql("timed_points", source).to_pandas().drop_duplicates("point_id")
    )
    delays = (points.received_at - points.ts).astype("int64") / 1e6
    delays_by_day = delays.groupby(points.received_at.dt.tz_convert("UTC").dt.date)
    rows = approx_feed_delay(spark, source).orderBy("received_date").collect()
    for row, (day, values) in zip(rows, delays_by_day, strict=True):
        assert row[:3] == (day, len(values), (values > 3_600).sum())
        assert_quantiles({0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, values, 0.002)


def test_approx_active_series(spark, source):
    points = run_named_sql("timed_points", source).to_pandas()
    hours = points.ts.dt.tz_convert("UTC").dt.floor("h")
    hourly_counts = approx_active_series(spark, source).toArrow().to_pandas()
    assert sorted(hourly_counts.hour_start) == sorted(hours.unique())
    for hour, *estimates in hourly_counts.itertuples(index=False):
        for estimate, lookback_hours in zip(estimates, (0, 23)):
            exact_count = points.series[
                hours.between(hour - pd.Timedelta(hours=lookback_hours), hour)
            ].nunique()
            assert estimate >= 1
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_median_is_exact_across_many_range_partitions(spark, setting):
    rng = random.Random(9)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "tied": [0.0] * 400 + [rng.gauss(0, 1) for _ in range(300)],
        "halves": [1.0] * 50 + [3.0] * 50,
        **{
            f"size {n}": [rng.gauss(0, 1) for _ in range(n)]
            for n in (99, 100, 1_001, 2_000)
        },
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    with (
        setting("spark.sql.adaptive.coalescePartitions.enabled", False),
        setting("spark.sql.shuffle.partitions", 40),
    ):
        counts_df = count_values_by_range(
            spark.createDataFrame(rows, "name STRING, x DOUBLE"), ["name"], "x"
        )
    assert counts_df.select("slice").distinct().count() > 30
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert (
        dict(collect_sorted_tuples(compute_exact_median(counts_df, ["name"], "x")))
        == expected
    )
