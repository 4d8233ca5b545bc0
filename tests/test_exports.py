"""Tests for the row order and shuffle count of indicator CSV exports."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import bars, make_input_df, make_source
from tidegauge.operators.indicators import with_indicators
from tidegauge.plans.exports import dashboard_chart_rows
from tidegauge.sources.csv_store import CsvStore
from tidegauge.sources.tables import SMA

SERIES_NAMES = ["aaa", "bbb", "ccc", "ddd", "eee", None]
DUPLICATED_BARS = [
    bar for name in SERIES_NAMES for bar in bars(name, [1.0, None, 3.0])
] * 2


@pytest.fixture(autouse=True)
def several_files(setting):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


def assert_each_series_descends_in_one_file(export_dir):
    days = {}
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                days.setdefault((path, row["series"]), []).append(
                    int(row["close_date"][-2:])
                )
    assert len({path for path, _ in days}) > 1
    assert list(days.values()) == [[16, 16, 15, 15, 14, 14]] * len(SERIES_NAMES)


def test_chart_exports_preserve_order_without_a_second_shuffle(
    spark, output, monkeypatch
):
    plans, original_csv = [], DataFrameWriter.csv

    def csv_spy(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.partition("InMemoryRelation")[0])
        original_csv(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    dashboard_chart_rows(
        spark, make_source(spark, daily_prices=[*DUPLICATED_BARS, {}]), output
    )
    assert_each_series_descends_in_one_file(f"{output}/sma")
    assert len(plans) == 5 and "Exchange" not in "".join(plans)


def test_csv_export_regroups_repartitioned_rows_by_series(spark, output):
    indicators_df = with_indicators(
        make_input_df(spark, "daily_prices", DUPLICATED_BARS)
    )
    CsvStore(spark, output).replace(SMA, indicators_df.repartition(4))
    assert_each_series_descends_in_one_file(f"{output}/sma")
