"""Jobs that screen for technical events and evaluate signals against forward returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, desc, explode, expr, split

from tidegauge.defaults import resolve_run_date
from tidegauge.operators.changes import with_forward_returns
from tidegauge.operators.indicators import (
    EMA_SPANS,
    MACD,
    RSI,
    IndicatorSet,
    with_indicators,
)
from tidegauge.operators.median import compute_exact_median, count_values_by_range
from tidegauge.operators.panel import compute_panel, filter_recently_priced
from tidegauge.operators.ranking import get_top_n
from tidegauge.operators.runs import find_crossovers
from tidegauge.operators.signals import (
    FAMILIES,
    LABEL_SEPARATOR,
    VOTING_INDICATORS,
    score,
)
from tidegauge.operators.trading import backtest, walk_forward
from tidegauge.plans.reading import read_closed_bars, fear_greed
from tidegauge.sources.inputs import Source

HORIZON_DAYS = (1, 7, 30)

# The (fast, slow) line pairs to check for crossovers.
LINE_PAIRS = {
    "ema_12_26": ("ema_12", "ema_26"),
    "ema_50_200": ("ema_50", "ema_200"),
    "macd_signal": ("macd_line", "signal_line"),
}


def indicator_crossovers(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """List the days on which a fast line crosses a slow one: EMA-12/26, EMA-50/200 and MACD."""
    as_of = resolve_run_date(as_of)
    indicators = with_indicators(
        read_closed_bars(spark, source, as_of), MACD | IndicatorSet(ema=(50, 200))
    )
    return find_crossovers(indicators, LINE_PAIRS)


def rsi_screener(
    spark: SparkSession, source: Source, as_of: date | None = None, top: int = 10
) -> DataFrame:
    """Return the ``top`` assets by market cap for each day and RSI zone (overbought or oversold)."""
    as_of = resolve_run_date(as_of)
    bars = with_indicators(read_closed_bars(spark, source, as_of, "market_cap"), RSI)
    candidates = bars.selectExpr(
        "*",
        "CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END rsi_zone",
    ).filter("price IS NOT NULL AND market_cap > 0 AND rsi_zone IS NOT NULL")
    sort_cols = [desc("market_cap"), "series"]
    top_assets = get_top_n(
        candidates, top, ["close_date", "rsi_zone"], sort_cols, "cap_rank"
    )
    return top_assets.select(
        "close_date", "rsi_zone", "cap_rank", "series", "market_cap", "rsi_14"
    )


def signal_hit_rates(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Measure how often each signal label predicted the price direction 1, 7 and 30 days ahead."""
    as_of = resolve_run_date(as_of)
    bars = with_forward_returns(
        read_closed_bars(spark, source, as_of, "total_volume"), HORIZON_DAYS
    )
    signal_cols = [family.column for family in FAMILIES]
    horizon_stats_sql = ", ".join(
        f"""struct({days} AS horizon_days, count(return_{days}) AS returns,
                   count_if(return_{days} > 0) AS rises, count_if(return_{days} < 0) AS falls,
                   sum(return_{days}) AS total)""" for days in HORIZON_DAYS
    )
    # The six signals have about 2,000 combinations. Pre-aggregating by combination avoids exploding
    # every panel row across its ten labels and three horizons.
    combination_stats = (
        score(compute_panel(bars, as_of, VOTING_INDICATORS))
        .groupBy(concat_ws(LABEL_SEPARATOR, *signal_cols).alias("labels"))
        .agg(expr(f"array({horizon_stats_sql}) AS outcomes"))
    )
    label_stats = (
        combination_stats.withColumn(
            "signal_label", explode(split("labels", LABEL_SEPARATOR))
        )
        .selectExpr("signal_label", "inline(outcomes)")
        .filter("returns > 0")
        .groupBy("signal_label", "horizon_days")
        .agg(
            expr("sum(returns) AS observations"),
            expr("sum(IF(startswith(signal_label, 'BULLISH'), rises, falls)) AS hits"),
            expr("sum(total) AS total"),
        )
    )
    return label_stats.selectExpr(
        "* EXCEPT (total)",
        "hits / observations AS hit_rate",
        "total / observations AS mean_return",
    )


def fear_greed_forward_returns(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Summarize 1-, 7- and 30-day forward returns for each fear and greed level."""
    as_of = resolve_run_date(as_of)
    sentiment = fear_greed(spark, source).filter("numeric_sentiment IS NOT NULL")
    sentiment = sentiment.selectExpr(
        "series", "obs_date AS close_date", "numeric_sentiment"
    )
    bars = with_forward_returns(read_closed_bars(spark, source, as_of), HORIZON_DAYS)
    stack_args = ", ".join(f"{days}, return_{days}" for days in HORIZON_DAYS)
    returns = bars.join(sentiment.hint("merge"), ["series", "close_date"]).selectExpr(
        "numeric_sentiment",
        f"stack({len(HORIZON_DAYS)}, {stack_args}) AS (horizon_days, change)",
    )
    group_cols = ["numeric_sentiment", "horizon_days"]
    counts = count_values_by_range(returns, group_cols, "change")
    return_stats = counts.groupBy(*group_cols).agg(
        expr("sum(count) AS observations"),
        expr("sum(count * change) / sum(count) AS mean_return"),
        expr("sum(IF(change > 0, count, 0)) / sum(count) AS share_up"),
    )
    return return_stats.join(
        compute_exact_median(counts, group_cols, "change"), group_cols
    ).selectExpr(
        *group_cols,
        "observations",
        "mean_return",
        "median AS median_return",
        "share_up",
    )


def verdict_backtest(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Backtest the daily verdict over each series' full history against buy-and-hold.

    The strategy buys on a bullish verdict, sells on a bearish one, and keeps its position on neutral.
    """
    as_of = resolve_run_date(as_of)
    bars = with_indicators(
        read_closed_bars(spark, source, as_of, "total_volume"), VOTING_INDICATORS
    )
    stance_sql = "contains(nullif(overall_sentiment, 'NEUTRAL'), 'BULLISH') AS stance"
    return backtest(
        score(filter_recently_priced(bars))
        .filter("price > 0")
        .selectExpr("*", stance_sql)
    )


def ema_walk_forward(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    spans: tuple[int, ...] = EMA_SPANS,
) -> DataFrame:
    """Tune each series' EMA crossover monthly on its prior history and test it on the next month."""
    as_of = resolve_run_date(as_of)
    emas = with_indicators(
        read_closed_bars(spark, source, as_of), IndicatorSet(ema=tuple(spans))
    )
    return walk_forward(emas.filter("price > 0"), spans)
