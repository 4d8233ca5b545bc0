"""CSV import and export jobs for prices and indicators."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidegauge.defaults import resolve_run_date
from tidegauge.feeds import price_files
from tidegauge.operators.ranking import get_last_n_rows
from tidegauge.plans.indicators import sma, write_indicator_tables
from tidegauge.plans.ingest import ingest_sentiment_index
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import cached, run_concurrently
from tidegauge.sources import tables
from tidegauge.sources.inputs import Source, read_input
from tidegauge.sources.outputs import Output, open_csv_store, open_store
from tidegauge.sources.store import Store

CHART_PERIOD = 100

# The columns that each chart page plots.
PLOTTED_LINES = {
    "sma": ["price", "sma_10", "sma_20", "sma_50"],
    "ema": ["price", "ema_20", "ema_50", "ema_200"],
    "macd": ["macd_line", "signal_line", "histogram"],
    "rsi": ["rsi_14"],
    "bollinger_bands": [
        "price",
        "upper_band",
        "middle_band",
        "lower_band",
        "bb_width",
        "percent_b",
    ],
}


def export_price_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the daily price table as date-ordered CSV files and return the exported rows."""
    prices = read_input(spark, source, "daily_prices")
    return open_csv_store(spark, output).rebuild(tables.DAILY_PRICES, prices)


def export_newest_first(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Export the SMA table and the fear and greed table as CSV, sorted by date descending.

    Returns the exported rows with their line numbers within each series.
    """
    as_of = resolve_run_date(as_of)
    store = open_csv_store(spark, output)
    jobs = [partial(sma, as_of=as_of), ingest_sentiment_index]
    run_concurrently(spark, lambda job: job(spark, source, store), jobs)
    sma_rows, sentiment_rows = (
        store.read_numbered(table).selectExpr(
            f"'{job}' AS job",
            "series",
            f"{table.date_column} AS row_date",
            "line_no",
            *(name for name in table.columns if name not in table.key),
        )
        for job, table in (
            ("sma", tables.SMA),
            ("ingest_sentiment_index", tables.FEAR_GREED),
        )
    )
    return sma_rows.unionByName(sentiment_rows, allowMissingColumns=True)


def import_price_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load CSV price files into a typed daily table, quarantining invalid files and lines."""
    store = open_store(spark, output)
    with cached(_read_validated_lines(spark, source)) as lines:
        store.replace(
            tables.QUARANTINED_LINES, price_files.get_quarantined_lines(lines)
        )
        return store.rebuild(tables.IMPORTED_PRICES, price_files.imported_prices(lines))


def conform_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Report each CSV price file's missing columns and invalid line count before loading."""
    return price_files.summarise_file_conformance(_read_validated_lines(spark, source))


def dashboard_chart_rows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    period: int = CHART_PERIOD,
) -> DataFrame:
    """Export the five indicator tables as CSV and return their chart data points."""
    as_of = resolve_run_date(as_of)
    store = open_csv_store(spark, output)
    write_indicator_tables(read_closed_bars(spark, source, as_of), store)
    return build_chart_rows(store, period)


def build_chart_rows(store: Store, period: int = CHART_PERIOD) -> DataFrame:
    """Unpivot each series' latest ``period`` stored bars to one row per page, line and bar."""
    pages = (
        get_last_n_rows(store.read(table), period)
        .unpivot(
            ["series", "close_date"],
            PLOTTED_LINES[table.name],
            "line_name",
            "line_value",
        )
        .selectExpr(f"'{table.name}' AS page", "*")
        for table in tables.INDICATOR_TABLES
    )
    return reduce(DataFrame.unionByName, pages)


def _read_validated_lines(spark: SparkSession, source: Source) -> DataFrame:
    return price_files.validate_lines(read_input(spark, source, "price_exports"))
