"""Tests that physical plans scale to large inputs."""

import inspect
import re

import pytest

from tests.building import AS_OF
from tidegauge.feeds.charts import MARKET_CHART, chart_closes
from tidegauge.feeds.responses import decode_valid_responses
from tidegauge.jobs import get_all_jobs
from tidegauge.operators.indicators import with_indicators
from tidegauge.plans import reading, refresh
from tidegauge.session import checkpoint
from tidegauge.sources.schema import Table
from tidegauge.streaming.quotes import band_breaches

JOBS = get_all_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]
UNSCALABLE_PLAN_PATTERN = (
    "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython|WithState"
)

# These only call other jobs, whose writes are checked.
COMPOSITE_JOBS = {
    "refresh_and_report",
    "table_catalog",
    "repair_closed_days",
    "feed_to_sentiment",
}


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that gets a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        with (
            setting("spark.sql.autoBroadcastJoinThreshold", -1),
            setting("spark.sql.maxMetadataStringLength", 1_000),
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, setting):
    """Capture the plan of every DataFrame written to a table or checkpointed during a refresh."""
    plans, original_conform = [], Table.conform

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        Table, "conform", lambda table, df: record_plan(original_conform(table, df))
    )
    monkeypatch.setattr(refresh, "checkpoint", lambda df: checkpoint(record_plan(df)))
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        yield plans


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_read_only_job_plans_avoid_unscalable_operators(spark, awkward, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward))
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, plan)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*READ_ONLY_JOBS, *COMPOSITE_JOBS})
)
def test_write_plans_avoid_unscalable_operators(spark, awkward, written_plans, name):
    JOBS[name](spark, awkward)
    assert written_plans and not re.findall(
        UNSCALABLE_PLAN_PATTERN, "".join(written_plans)
    )


def test_refresh_parses_charts_once_and_shuffles_prices_once(
    spark, sample, written_plans
):
    refresh.daily_refresh(spark, sample)
    assert (
        sum(bool(re.search("from_json.*market_caps", plan)) for plan in written_plans)
        == 1
    )
    scan_plans = (plan for plan in written_plans if "FileScan" in plan)
    (indicator_plan,) = (
        plan for plan in scan_plans if re.search("sma_10|ema_200|rsi_14|bb_width", plan)
    )
    assert indicator_plan.count("Exchange") == indicator_plan.count("FileScan") == 1


def test_first_write_caches_indicators_for_all_five_exports(
    spark, awkward, monkeypatch
):
    cache_loaded_flags = []
    original_conform = Table.conform

    def conform_spy(table, df):
        cache = df.select("*")._jdf.queryExecution().optimizedPlan().cacheBuilder()
        cache_loaded_flags.append(cache.isCachedColumnBuffersLoaded())
        return original_conform(table, df)

    monkeypatch.setattr(Table, "conform", conform_spy)
    JOBS["dashboard_chart_rows"](spark, awkward)
    assert cache_loaded_flags == [False, True, True, True, True]


def test_panel_prunes_old_quarter_partitions_and_shuffles_once(spark, sample, plan_of):
    plan = plan_of(JOBS["indicator_panel"](spark, sample))
    assert plan.count("Exchange") == 1
    assert len(re.findall(r"PartitionFilters: \[[^]]*>= 2025-01-01", plan)) == 5


def test_shuffle_keys_exclude_payloads(spark, sample, plan_of):
    keys = re.findall(
        r"hashpartitioning\(([^)]*)", plan_of(JOBS["price_revisions"](spark, sample))
    )
    assert keys and not re.search("payload#|body#", " ".join(keys))


def test_all_indicators_share_one_pruned_scan_one_shuffle_and_one_sort(
    spark, sample, plan_of
):
    plan = plan_of(with_indicators(reading.read_closed_bars(spark, sample, AS_OF)))
    for operator in ("FileScan", "Exchange", "Sort ", "ArrowEvalPython"):
        assert plan.count(operator) == 1
    assert "LessThan(close_date,2025-09-17)" in plan
    assert "ReadSchema: struct<series:string,close_date:date,price:double>" in plan


def test_charts_are_parsed_once_and_shuffled_once(spark, sample, plan_of):
    responses_df = spark.read.parquet(f"{sample}/chart_payloads.parquet")
    plan = plan_of(chart_closes(decode_valid_responses(responses_df, MARKET_CHART)))
    assert plan.count("from_json") == plan.count("Exchange") == 1


@pytest.mark.parametrize("name", ["rsi_screener", "market_cap_dominance"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(JOBS[name](spark, sample)))


def test_overall_sentiment_reshuffles_only_latest_rows_per_series(
    spark, sample, plan_of
):
    _, between_shuffles, _ = plan_of(JOBS["overall_sentiment"](spark, sample)).split(
        "Exchange"
    )
    assert re.search(r"Filter .* < 56\)", between_shuffles)


@pytest.mark.parametrize("name", ["daily_close", "latest_quote", "hourly_bars"])
def test_quotes_are_partially_aggregated_before_shuffle(spark, sample, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample))
    assert "partial_max" in plan.split("Exchange")[-1]
    assert "Window" not in plan


def test_band_breach_join_splits_skewed_partitions(spark, setting, plan_of):
    key_exprs = (
        "IF(id % 3 = 0, 'btc', string(id % 500)) AS series",
        "DATE '2025-09-01' AS alert_date",
    )
    points_df = spark.range(60_000).selectExpr(
        *key_exprs, "id AS point_id", "rand(1) AS price"
    )
    bands_df = spark.range(3).selectExpr(
        *key_exprs, "rand(2) AS upper_band", "-rand(3) AS lower_band"
    )
    with (
        setting("spark.sql.autoBroadcastJoinThreshold", -1),
        setting("spark.sql.shuffle.partitions", 32),
        setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k"),
        setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"),
    ):
        breaches_df = band_breaches(points_df, bands_df)
        breaches_df.collect()
    assert "skew=true" in plan_of(breaches_df)


def test_block_scan_prunes_old_month_partitions(spark, sample, tmp_path, plan_of):
    blocks_df = spark.read.parquet(f"{sample}/chain_blocks.parquet")
    blocks_df.write.partitionBy("timestamp_month").parquet(
        f"{tmp_path}/chain_blocks.parquet"
    )
    plan = plan_of(reading.read_recent_transactions(spark, str(tmp_path), AS_OF))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-06-01", plan)
