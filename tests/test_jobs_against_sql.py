"""Tests that every job with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_named_sql
from tidegauge.jobs import get_all_jobs
from tidegauge.specs import list_spec_names

JOBS = get_all_jobs()
JOBS_WITH_SQL_SPEC = [name for name in JOBS if name in list_spec_names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a result future for each selected case. Jobs run concurrently to keep the cores busy."""

    def run_job(name, source):
        return JOBS[name](spark, source).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_job_matches_sql_spec(request, results, folder, name):
    expected = run_named_sql(name, request.getfixturevalue(folder))
    assert expected.num_rows
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["empty"])
def test_job_handles_empty_input(results, folder, name):
    rows = results[name, folder].result().to_pylist()
    if name == "daily_refresh":
        assert {tuple(row.values())[1:] for row in rows} == {(0, 0, None, None)}
    elif name == "table_catalog":
        assert {(row["row_count"], row["non_null"]) for row in rows} == {(0, 0)}
    else:
        assert rows == []
