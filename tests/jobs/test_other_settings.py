"""Tests that results are independent of broadcast joins, session time zone and SQL dialect."""

import pytest
from fitloom.plans import churn, dating
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        churn.churn_best_splits,
        churn.churn_final_set_shift,
        dating.rating_baseline_pairs,
        dating.rating_baseline_rmse,
        dating.ratings_split_coverage,
        dating.seeker_candidate_pairs,
        dating.seeker_popular_fallback,
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, as_if_huge, job
):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)
