"""Test the end-to-end daily pipeline and its catalog tables."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.building import AS_OF
from tests.comparing import assert_same_rows, run_sql, run_named_sql
from tidegauge.plans.daily import refresh_and_report, table_catalog
from tidegauge.specs import build_spec_sql


def compute_sql_reports(source, as_of):
    """Compute the expected reports for ``as_of`` from responses fetched on or before that date."""
    responses = pq.read_table(f"{source}/chart_payloads.parquet")
    available_responses = responses.filter(
        pc.less_equal(responses["fetched_at"].cast(pa.date32()), as_of)
    )
    prices = run_named_sql(
        "ingest_market_chart", source, chart_payloads=available_responses
    )
    statement = f"""
        SELECT DATE '{AS_OF}' AS as_of, series, close_date, price, bullish_count, bearish_count,
               overall_sentiment, report
        FROM ({build_spec_sql("overall_sentiment")})
        JOIN ({build_spec_sql("indicator_report")}) USING (series, close_date)"""
    for days in (0, 180):
        statement = statement.replace(
            str(AS_OF - timedelta(days)), str(as_of - timedelta(days))
        )
    return run_sql(statement, source, daily_prices=prices)


def test_daily_reports_use_data_from_same_day_refresh(spark, sample):
    expected_reports = [
        compute_sql_reports(sample, AS_OF - timedelta(days)) for days in (1, 0)
    ]
    assert all(map(len, expected_reports))
    assert_same_rows(
        refresh_and_report(spark, sample), pa.concat_tables(expected_reports)
    )


def test_catalog_tables_reflect_data_and_schema_changes(spark, sample, caplog):
    rows = table_catalog(spark, sample).collect()
    assert "end with this session" in caplog.text
    assert all(row.description for row in rows)
    assert len({(row.job, row.table_name) for row in rows}) == 17
    before, after = (
        {row[1:] for row in rows if row.stage == stage} for stage in (1, 2)
    )
    rerun_jobs = {"ema", "ingest_close_history", "ingest_macro_series"}
    assert {row[0] for row in before ^ after} == rerun_jobs

    row_counts = {(row.stage, row.job): row.row_count for row in rows}
    for table in run_named_sql("daily_refresh", sample).to_pylist():
        assert row_counts[1, table["job"]] == table["row_count"]
    for job, series in (
        ("ingest_close_history", "idx-broad"),
        ("ingest_macro_series", "cpi-core"),
    ):
        assert row_counts[2, job] == run_named_sql(job, sample)[
            "series"
        ].to_pylist().count(series)
    ema_columns = {
        (r.stage, r.column_name): (r.data_type, r.non_null)
        for r in rows
        if r.job == "ema"
    }
    assert (
        ema_columns[2, "ema_100"] == ema_columns[1, "ema_9"]
        and (1, "ema_100") not in ema_columns
    )
