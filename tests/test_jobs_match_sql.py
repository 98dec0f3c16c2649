"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from keyward.plans import sql
from keyward.plans.catalog import JOBS
from tests.helpers import LARGE_SCALE_CONFIG, to_multiset, run_sql, session_settings

parametrize_sql_jobs = pytest.mark.parametrize("job", sql.list_sql_jobs())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Return the data directory and a future of each selected job's columns and rows. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(job):
        result_df = JOBS[job](spark, data_dir)
        return result_df.columns, to_multiset(result_df)

    with session_settings(
        spark, LARGE_SCALE_CONFIG if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(5) as pool:
        return data_dir, {
            job: pool.submit(run_job, job) for job in sorted(selected_jobs)
        }


@parametrize_sql_jobs
def test_job_matches_reference_sql(results, job):
    data_dir, futures = results
    columns, rows = futures[job].result()
    expected_columns, expected_rows = run_sql(sql.load_job_sql(job), data_dir)
    assert columns == expected_columns
    assert rows == to_multiset(expected_rows)


@parametrize_sql_jobs
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_dir, job):
    _, rows = run_sql(sql.load_job_sql(job), awkward_dir)
    assert rows
