"""Tests that every job with a SQL equivalent returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from numeraire import sql_twins
from numeraire.jobs import JOBS
from tests.support import assert_frames_equal, run_sql_equivalent

EXACT_JOBS = [name for name in JOBS if sql_twins.has_sql_equivalent(name)]


@pytest.fixture(scope="module")
def input_dirs(awkward_dir, sample_dir):
    return {"awkward": awkward_dir, "sample": sample_dir}


@pytest.fixture(scope="module")
def started(spark, input_dirs, request):
    """Yield futures for the selected cases, run concurrently because a job on small tables leaves most cores idle."""

    def run_job(name, tables):
        return JOBS[name](spark, input_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_equivalent(started, input_dirs, name, tables):
    expected = run_sql_equivalent(name, input_dirs[tables])
    assert expected.num_rows > 0
    assert_frames_equal(started[name, tables].result(), expected)
