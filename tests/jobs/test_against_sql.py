"""Check that every job with an equivalent SQL query returns the same result as that query."""

import pytest

from fitloom.catalog import JOBS, get_equivalent_sql
from tests.support import assert_matches_sql, running_ahead

JOBS_WITH_SQL = [job for job in JOBS.values() if get_equivalent_sql(job)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)
    with running_ahead(
        lambda job: assert_matches_sql(job(spark, data_dir), job, data_dir),
        JOBS_WITH_SQL,
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()
