"""Jobs that aggregate the six signals into verdicts and reports."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidegauge.defaults import resolve_run_date, resolve_utc_run_time
from tidegauge.operators.report import explode_families, format_report, summary
from tidegauge.operators.runs import find_value_runs
from tidegauge.operators.signals import FAMILIES, VERDICT_COLUMNS, score
from tidegauge.plans.ingest import ingest_market_chart
from tidegauge.plans.reading import get_latest_scores, build_signal_panel
from tidegauge.session import cached
from tidegauge.sources.inputs import Inputs, Source, repartition_if_small
from tidegauge.sources.outputs import Output, open_warehouse
from tidegauge.sources.tables import REPORT_HISTORY

log = logging.getLogger(__name__)


def overall_sentiment(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Combine the six indicator families into a verdict for each series' latest closed day."""
    as_of = resolve_run_date(as_of)
    latest_scores = get_latest_scores(spark, source, as_of).withColumn(
        "summary", summary()
    )
    return latest_scores.select(
        "series", "close_date", "price", *VERDICT_COLUMNS, "summary"
    )


def indicator_analysis(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the formatted values and signals of the six families for each series' latest day."""
    as_of = resolve_run_date(as_of)
    return explode_families(get_latest_scores(spark, source, as_of))


def indicator_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Render each series' technical analysis report and append it to the report history.

    Pass the output of a refresh as ``source`` to report on the six tables that it stored.
    ``run_time`` is printed in UTC and defaults to the morning of ``as_of``. Existing entries are
    preserved, and a retry with the same run time appends only the missing reports.
    """
    as_of = resolve_run_date(as_of)
    run_time = resolve_utc_run_time(as_of, run_time)
    warehouse = open_warehouse(spark, output)
    entries = get_latest_scores(spark, source, as_of).withColumns(
        {
            "as_of": lit(as_of),
            "run_time": lit(run_time),
            "report": format_report(run_time),
        }
    )
    with cached(entries.select(*REPORT_HISTORY.columns)) as reports:
        if reports.isEmpty():
            log.error("No report for %s: no series has recent prices.", as_of)
            return reports.select("series", "close_date", "report")
        warehouse.append_new(REPORT_HISTORY, reports)
    history = warehouse.read_since(REPORT_HISTORY, as_of)
    run_reports = history.filter(
        (history["as_of"] == as_of) & (history["run_time"] == run_time)
    )
    return run_reports.select("series", "close_date", "report")


def feed_to_sentiment(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest raw chart responses and compute each series' latest verdict in one run."""
    as_of = resolve_run_date(as_of)
    prices = repartition_if_small(ingest_market_chart(spark, source, output), "series")
    inputs = Inputs(readers={"daily_prices": lambda: prices})
    return overall_sentiment(spark, inputs, as_of).drop("summary")


def vote_tally(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the six signals and their vote counts for every panel day, to explain each verdict."""
    as_of = resolve_run_date(as_of)
    signal_cols = (family.column for family in FAMILIES)
    scored = score(build_signal_panel(spark, source, as_of))
    return scored.select("series", "close_date", *signal_cols, *VERDICT_COLUMNS)


def sentiment_history(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each series' verdict for every day in the panel."""
    as_of = resolve_run_date(as_of)
    return vote_tally(spark, source, as_of).select(
        "series", "close_date", *VERDICT_COLUMNS
    )


def sentiment_spells(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Group consecutive identical daily verdicts into streaks with a start, end and length."""
    as_of = resolve_run_date(as_of)
    return find_value_runs(
        sentiment_history(spark, source, as_of), "overall_sentiment"
    ).selectExpr(
        "series",
        "run_start AS spell_start",
        "run_end AS spell_end",
        "overall_sentiment",
        "previous_value AS previous_sentiment",
        "row_count",
    )
