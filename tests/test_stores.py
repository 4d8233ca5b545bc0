"""Tests for table storage: replace, append and merge, including interrupted writes."""

import csv
import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr, lit

from tests.building import make_input_df, make_source, collect_sorted_tuples
from tidegauge.plans.exports import export_price_csv
from tidegauge.sources.csv_store import read_csv
from tidegauge.sources.files import Record
from tidegauge.sources.schema import SchemaError
from tidegauge.sources.tables import DAILY_PRICES
from tidegauge.sources.warehouse import Warehouse

MONTHLY_TABLE = replace(DAILY_PRICES, grain="month")
JANUARY, FEBRUARY, MARCH = (date(2024, month, 10) for month in (1, 2, 3))

LAYOUTS = {
    "flat": DAILY_PRICES,
    "monthly": MONTHLY_TABLE,
    "bucketed": replace(DAILY_PRICES, buckets=4),
    "both": replace(MONTHLY_TABLE, buckets=4),
}
parametrize_layouts = pytest.mark.parametrize("table", LAYOUTS.values(), ids=LAYOUTS)


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


def prices(spark, price_by_date):
    rows = (
        {"series": "aaa", "close_date": day, "price": price}
        for day, price in price_by_date.items()
    )
    return make_input_df(spark, "daily_prices", rows)


def read_stored_prices(warehouse, table):
    return sorted(
        collect_sorted_tuples(warehouse.read(table).select("close_date", "price"))
    )


@parametrize_layouts
def test_replace_overwrites_previous_loads(spark, warehouse, table):
    for day in (JANUARY, FEBRUARY, MARCH):
        warehouse.replace(table, prices(spark, {day: 1.0}))
        assert read_stored_prices(warehouse, table) == [(day, 1.0)]
    assert len(list(Path(warehouse.root).rglob("*.parquet"))) == 2


@parametrize_layouts
def test_types_and_descriptions_are_stored(spark, warehouse, table):
    warehouse.replace(table, prices(spark, {JANUARY: 1.0}).withColumn("price", lit(7)))
    parquet_schema = spark.read.parquet(*warehouse.read(table).inputFiles()).schema
    assert parquet_schema == table.schema
    assert all(field.metadata["comment"] for field in parquet_schema)
    table_metadata = warehouse.describe(table)
    assert table_metadata["description"] == table.description
    assert table_metadata["columns"]["price"]["type"] == "double"


def test_schema_error_names_missing_column(spark, warehouse):
    with pytest.raises(SchemaError, match="market_cap"):
        warehouse.replace(DAILY_PRICES, prices(spark, {}).drop("market_cap"))
    assert warehouse.find(DAILY_PRICES) is None


@parametrize_layouts
def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    warehouse.replace(table, prices(spark, {JANUARY: 1.0, FEBRUARY: 2.0}))
    updates_df = prices(spark, {JANUARY: 5.0, FEBRUARY: 6.0})
    failing_df = updates_df.withColumn(
        "price", expr("IF(price > 5, raise_error('stop'), price)")
    )
    with pytest.raises((Py4JError, PySparkException)):
        warehouse.replace(table, failing_df)
    with pytest.raises((Py4JError, PySparkException)):
        warehouse.merge(table, updates_df, lambda existing_df, incoming_df: failing_df)
    assert read_stored_prices(warehouse, table) == [(JANUARY, 1.0), (FEBRUARY, 2.0)]


@parametrize_layouts
def test_merge_interrupted_before_commit_is_not_visible(
    spark, warehouse, table, monkeypatch
):
    warehouse.replace(table, prices(spark, {JANUARY: 1.0}))
    with monkeypatch.context() as patch:
        patch.setattr(Record, "write", lambda self, value: None)
        warehouse.merge(table, prices(spark, {JANUARY: 5.0, MARCH: 6.0}))
    assert read_stored_prices(warehouse, table) == [(JANUARY, 1.0)]
    warehouse.merge(table, prices(spark, {MARCH.replace(day=11): 7.0}))
    assert read_stored_prices(warehouse, table) == [
        (JANUARY, 1.0),
        (MARCH.replace(day=11), 7.0),
    ]


@parametrize_layouts
@pytest.mark.parametrize("write", ["replace", "append", "append_new", "merge"])
def test_write_metrics_cover_full_table_or_are_empty(spark, warehouse, table, write):
    with warehouse.tallying(table, ["count(*) AS n"]) as metrics:
        warehouse.replace(table, prices(spark, {JANUARY: 1.0, FEBRUARY: 2.0}))
        assert metrics == {"n": 2}
        getattr(warehouse, write)(table, prices(spark, {MARCH: 3.0}))
    assert metrics in ({}, {"n": warehouse.read(table).count()})


def test_ml_models_work_after_collecting_write_metrics(spark, warehouse):
    with warehouse.tallying(DAILY_PRICES, ["count(*) AS n"]):
        warehouse.replace(DAILY_PRICES, prices(spark, {JANUARY: 1.0}))
    training_df = spark.range(4).selectExpr(
        "double(id > 1) AS label", "array(double(id)) AS x"
    )
    training_df = training_df.withColumn("features", array_to_vector("x"))
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )


def test_merge_rewrites_only_affected_partitions_and_reuses_storage(spark, warehouse):
    warehouse.replace(MONTHLY_TABLE, prices(spark, {JANUARY: 1.0, FEBRUARY: 2.0}))
    root = Path(warehouse.root)
    january_files = list(root.rglob("period=2024-01-01/*.parquet"))
    for price in (3.0, 4.0, 5.0):
        assert warehouse.merge(MONTHLY_TABLE, prices(spark, {FEBRUARY: price})) == {
            date(2024, 2, 1)
        }
        assert read_stored_prices(warehouse, MONTHLY_TABLE) == [
            (JANUARY, 1.0),
            (FEBRUARY, price),
        ]
    assert list(root.rglob("period=2024-01-01/*.parquet")) == january_files
    assert len(list(root.rglob("period=2024-02-01"))) == 2


@parametrize_layouts
def test_append_keeps_duplicates_and_append_new_skips_existing_keys(
    spark, warehouse, table
):
    warehouse.append(table, prices(spark, {JANUARY: 0.0}))
    warehouse.merge(table, prices(spark, {JANUARY: 1.0}))
    warehouse.append(table, prices(spark, {JANUARY: 1.0}))
    for _ in range(2):
        warehouse.append_new(table, prices(spark, {JANUARY: 9.0, MARCH: 3.0}))
    assert read_stored_prices(warehouse, table) == [
        (JANUARY, 1.0),
        (JANUARY, 1.0),
        (MARCH, 3.0),
    ]


@parametrize_layouts
def test_published_view_reflects_every_write(spark, warehouse, table):
    warehouse.publish("followed", [table])
    reopened_warehouse = Warehouse(spark, warehouse.root)
    for write, price_by_date in (
        (reopened_warehouse.replace, {}),
        (reopened_warehouse.append, {JANUARY: 1.0}),
        (reopened_warehouse.merge, {JANUARY: 2.0, MARCH: 3.0}),
        (reopened_warehouse.replace, {FEBRUARY: 4.0}),
    ):
        write(table, prices(spark, price_by_date))
        view_df = spark.sql("SELECT close_date, price FROM followed.daily_prices")
        assert dict(view_df.collect()) == price_by_date


def test_read_with_mismatched_partitioning_raises(spark, warehouse):
    warehouse.replace(DAILY_PRICES, prices(spark, {JANUARY: 1.0}))
    with pytest.raises(SchemaError, match="partitioned otherwise"):
        warehouse.read(MONTHLY_TABLE)


def test_append_ignores_temporary_files_from_aborted_write(spark, warehouse):
    warehouse.replace(DAILY_PRICES, prices(spark, {JANUARY: 1.0}))
    orphaned_task_dir = (
        f"{warehouse.folder(DAILY_PRICES)}/a/_temporary/0/task_1_0001_m_000000"
    )
    prices(spark, {MARCH: 3.0}).write.parquet(orphaned_task_dir)
    warehouse.append_new(DAILY_PRICES, prices(spark, {MARCH: 3.0}))
    assert read_stored_prices(warehouse, DAILY_PRICES) == [(JANUARY, 1.0), (MARCH, 3.0)]


@pytest.mark.parametrize("kept_bytes", [0, 20])
def test_truncated_record_falls_back_to_previous_version(spark, tmp_path, kept_bytes):
    record = Record(spark, str(tmp_path / "mark"))
    assert record.read() is None
    record.write("first")
    record.write("second")
    latest_file = tmp_path / "mark.1.json"
    latest_file.write_bytes(latest_file.read_bytes()[:kept_bytes])
    assert record.read() == "first"
    record.write("third")
    assert record.read() == "third"


def test_csv_export_round_trips_edge_case_strings_and_numbers(spark, output):
    series_names = [
        "a",
        "A",
        " pad ",
        'q"uo,te',
        "back\\slash\\",
        "line\nbreak",
        "cr\r\nlf",
        "#1",
        "",
        "null",
        "币",
    ]
    values = [5e-324, 0.1 + 0.2, 1.7976931348623157e308, None, math.nan]
    rows = [
        {"series": name, "close_date": date(2024, 1, 9 - day), "price": value}
        for name in series_names
        for day, value in enumerate(values)
    ]
    export_price_csv(
        spark, make_source(spark, daily_prices=[rows[0] | {"series": "old"}]), output
    )
    exported_df = export_price_csv(spark, make_source(spark, daily_prices=rows), output)
    assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(
        make_input_df(spark, "daily_prices", rows).replace(math.nan, None)
    )
    for path in Path(output).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == DAILY_PRICES.columns
        assert lines == sorted(lines)
        assert all(line[-1] == "" for line in lines)


def test_export_does_not_overwrite_non_export_data(spark, warehouse):
    warehouse.replace(DAILY_PRICES, prices(spark, {JANUARY: 1.0}))
    with pytest.raises(FileExistsError):
        export_price_csv(spark, make_source(spark, daily_prices=[]), warehouse.root)
    assert read_stored_prices(warehouse, DAILY_PRICES) == [(JANUARY, 1.0)]


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "close_date,price\n2024-01-10,1.5\n2024-02-10,\n"
    )
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path))) == [
        (JANUARY, 1.5),
        (FEBRUARY, None),
    ]
