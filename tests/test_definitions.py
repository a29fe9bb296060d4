"""Test every named job against its SQL definition and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.catalog import jobs
from quotemill.definitions import load_sql_definition
from tests.comparing import assert_matches_definition

JOBS = jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_sql_definition(job)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' jobs concurrently, since one small job cannot saturate all cores."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["snapshot"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["snapshot"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_job_matches_sql_definition(request, results, snapshot, name):
    data_dir = request.getfixturevalue(snapshot)
    assert_matches_definition(results[name, snapshot].result(), JOBS[name], data_dir)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("snapshot", ["empty_dir"])
def test_job_returns_no_rows_for_empty_tables(results, snapshot, name):
    assert len(results[name, snapshot].result()) == 0
