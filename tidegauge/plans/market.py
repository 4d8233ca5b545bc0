"""Jobs that compute market-wide, on-chain and macroeconomic metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from tidegauge.defaults import BROAD_INDEX, BTC, CORE_CPI, ETH, resolve_run_date
from tidegauge.feeds import charts, observations
from tidegauge.feeds.responses import decode_valid_responses
from tidegauge.functions.dates import months_before
from tidegauge.functions.windows import CUMULATIVE_FRAME, window_clause
from tidegauge.operators.changes import with_daily_growth, with_yoy_change
from tidegauge.operators.indicators import IndicatorSet
from tidegauge.operators.market_wide import with_latest_readings, with_market_caps
from tidegauge.operators.periods import get_lookback_range, filter_lookback_window
from tidegauge.operators.ranking import get_top_n
from tidegauge.operators.signals import score
from tidegauge.plans import reading
from tidegauge.sources import tables
from tidegauge.sources.inputs import Source, read_input
from tidegauge.sources.outputs import Output, open_store

_OTHERS_DOMINANCE_SQL = (
    "100 - (data_eth_dominance + data_btc_dominance) AS others_dominance"
)

# The rank error of an approximate quantile is at most the daily row count divided by this value.
_QUANTILE_ACCURACY = 1_000


def residual_dominance(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild the table of market share excluding BTC and ETH, per snapshot."""
    shares = read_input(spark, source, "market_snapshots").selectExpr(
        "*", _OTHERS_DOMINANCE_SQL
    )
    return open_store(spark, output).rebuild(tables.RESIDUAL_DOMINANCE, shares)


def enrich_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Join each snapshot to the BTC and ETH market caps for the same date."""
    return with_market_caps(
        read_input(spark, source, "market_snapshots"),
        read_input(spark, source, "daily_prices"),
        {"btc_cap": BTC, "eth_cap": ETH},
        day="status_timestamp",
    )


def ex_majors_ratio(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild the table of market cap excluding BTC and ETH divided by BTC's cap, per snapshot."""
    ex_majors_cap_sql = "data_quote_usd_total_market_cap - (btc_cap + eth_cap)"
    ratios = enrich_snapshots(spark, source).selectExpr(
        "*", f"try_divide({ex_majors_cap_sql}, btc_cap) AS total_three_divided_btc"
    )
    return open_store(spark, output).rebuild(tables.EX_MAJORS_RATIO, ratios)


def stablecoin_supply_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily ratio of BTC market cap to total stablecoin supply."""
    responses = decode_valid_responses(
        reading.read_stablecoin_responses(spark, source), charts.SUPPLY_CHART
    )
    supply = (
        charts.chart_closes(responses, charts.SUPPLY_MEASURES)
        .filter("market_cap > 0")
        .groupBy("close_date")
        .agg(
            expr("count(*) AS stablecoin_count"),
            expr("sum(market_cap) AS stablecoin_cap"),
        )
    )
    prices = read_input(spark, source, "daily_prices")
    with_btc_cap = with_market_caps(supply, prices, {"btc_cap": BTC}, day="close_date")
    return with_btc_cap.selectExpr("*", "btc_cap / stablecoin_cap AS supply_ratio")


def market_cap_dominance(
    spark: SparkSession, source: Source, as_of: date | None = None, top: int = 10
) -> DataFrame:
    """Rank each day's ``top`` assets by market cap and aggregate the rest into one extra row."""
    as_of = resolve_run_date(as_of)
    caps = reading.read_closed_bars(spark, source, as_of, "market_cap").filter(
        "market_cap > 0"
    )
    top_assets = get_top_n(
        caps, top, ["close_date"], [desc("market_cap"), "series"], "cap_rank"
    )
    # Safe to broadcast: at most ``top`` rows per day. Sum the remaining assets directly, because
    # subtracting the top assets from the total would lose a small remainder to rounding.
    ranks = broadcast(top_assets.select("close_date", "series", "cap_rank"))
    caps_by_rank = (
        caps.join(ranks, ["close_date", "series"], "left")
        .groupBy(
            "close_date",
            expr(f"coalesce(cap_rank, {top + 1}) AS cap_rank"),
            expr("IF(cap_rank IS NULL, NULL, series) AS series"),
        )
        .agg(expr("count(*) AS series_count"), expr("sum(market_cap) AS market_cap"))
    )
    return caps_by_rank.selectExpr(
        "*",
        "100 * market_cap / sum(market_cap) OVER (PARTITION BY close_date) AS dominance_pct",
    )


def market_breadth(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count the assets that are in an uptrend, overbought, oversold or bullish on each day."""
    as_of = resolve_run_date(as_of)
    panel = reading.build_signal_panel(
        spark, source, as_of, "market_cap", also=IndicatorSet(ema=(200,))
    )
    weighted = score(panel).selectExpr(
        "*", "IF(market_cap > 0, market_cap, NULL) AS weight"
    )
    return weighted.groupBy("close_date").agg(
        expr("count(*) AS series_count"),
        expr("count_if(price > sma_50) AS above_sma_50"),
        expr("count_if(price > ema_200) AS above_ema_200"),
        expr("count_if(rsi_14 > 70) AS overbought"),
        expr("count_if(rsi_14 < 30) AS oversold"),
        expr("count_if(endswith(overall_sentiment, 'BULLISH')) AS bullish_series"),
        expr("sum(weight * bullish_pct) / sum(weight) AS cap_weighted_bullish_pct"),
    )


def approx_return_quantiles(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Estimate each day's 5th, 50th and 95th percentile of returns across all assets."""
    as_of = resolve_run_date(as_of)
    daily_growth = with_daily_growth(
        reading.read_closed_bars(spark, source, as_of)
    ).filter("growth IS NOT NULL")
    quantiles = daily_growth.groupBy("close_date").agg(
        expr("count(*) AS return_count"),
        expr(
            f"percentile_approx(growth - 1, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY}) AS q"
        ),
    )
    return quantiles.selectExpr(
        "* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def yoy_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute inflation as the year-over-year percent change in monthly price index levels."""
    responses = decode_valid_responses(
        read_input(spark, source, "macro_payloads"), observations.MACRO_SERIES
    )
    start = observations.MACRO_START
    levels = observations.macro_readings(responses, start=months_before(start, 12))
    return with_yoy_change(levels).filter(f"obs_date >= DATE '{start}'")


def mvrv_zscore(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute each series' expanding-window MVRV z-score, so that valuations are comparable."""
    as_of = resolve_run_date(as_of)
    expanding_window = f"OVER ({window_clause(order='obs_date')} {CUMULATIVE_FRAME})"
    return reading.mvrv(spark, source, as_of).selectExpr(
        "*",
        f"count(*) {expanding_window} AS readings",
        f"try_divide(mvrv - avg(mvrv) {expanding_window}, stddev_samp(mvrv) {expanding_window}) AS zscore",
    )


def market_context_panel(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Join recent closes to on-chain, sentiment, equity, inflation and dominance metrics.

    Per-series metrics are joined on the exact date. Market-wide metrics are less frequent, so they
    are forward-filled.
    """
    as_of = resolve_run_date(as_of)
    panel = reading.read_closed_bars(spark, source, as_of)
    for metric_df, date_col, value_col in (
        (reading.mvrv(spark, source, as_of), "obs_date", "mvrv"),
        (reading.fear_greed(spark, source), "obs_date", "numeric_sentiment"),
        (
            reading.read_recent_transactions(spark, source, as_of),
            "block_date",
            "total_transactions",
        ),
    ):
        series_metric = metric_df.selectExpr(
            "series", f"date({date_col}) AS close_date", value_col
        )
        # Force a sort-merge join: Spark estimates the size of exploded responses from their
        # compressed files and would otherwise broadcast too much data.
        panel = panel.join(
            series_metric.hint("merge"), ["series", "close_date"], "left"
        )
    series = col("series")
    index_closes = reading.read_bar_closes(
        spark, source, "index", as_of, years=1
    ).filter(series == BROAD_INDEX)
    inflation = yoy_change(spark, source).filter(series == CORE_CPI)
    market_metrics = {
        "index_close": index_closes.select("bar_date", "close_price"),
        "cpi_yoy_pct": inflation.select("obs_date", "yoy_pct"),
        "others_dominance": read_input(spark, source, "market_snapshots").selectExpr(
            "status_timestamp", _OTHERS_DOMINANCE_SQL, "payload_id"
        ),
    }
    return with_latest_readings(
        filter_lookback_window(panel, as_of), market_metrics, *get_lookback_range(as_of)
    )
