"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from fitloom.operators.quarantine import validate_lines
from fitloom.plans import churn, dating, flowers, wine
from fitloom.plans.inputs import CHURN_FEATURE_SET, SUBSCRIBER_CSV
from fitloom.sources.lines import read_lines
from tests.support import get_physical_plan

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


def test_rule_scoring_prunes_unused_columns(spark, sample_dir):
    scores = churn.churn_rule_scores(spark, sample_dir)

    assert get_scanned_columns(scores) == {
        "row_id",
        "service_calls",
        "day_minutes",
        "churn",
    }
    assert not re.search("Exchange|Python|UDF", get_physical_plan(scores))


@pytest.mark.parametrize(
    "job",
    [
        churn.subscribers_sample,
        churn.churn_value_validation,
        flowers.flower_nearest_center,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow|UDF", get_physical_plan(job(spark, sample_dir))
    )


def test_completeness_filters_are_pushed_down(spark, sample_dir):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(dating.user_top_rated(spark, sample_dir)),
    )

    assert (
        "IsNotNull(user_id)" in pushed_filters
        and "LessThan(rating,Infinity)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        dating.user_top_rated,
        dating.seeker_popular_fallback,
        flowers.flower_cluster_outliers,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))

    assert re.search(r"WindowGroupLimit .* Partial", plan) and not re.search(
        "Cartesian|NestedLoop", plan
    )


def test_preview_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        wine.wine_preview(spark, sample_dir)
    )


def test_requests_are_broadcast_only_when_small(spark, sample_dir, request):
    assert "BroadcastHashJoin" in get_physical_plan(
        dating.seeker_candidate_pairs(spark, sample_dir)
    )

    request.getfixturevalue("as_if_huge")

    assert "Broadcast" not in get_physical_plan(
        dating.seeker_candidate_pairs(spark, sample_dir)
    )


def test_parser_codegen_stays_below_jit_method_size_limit(spark, sample_dir, capsys):
    validate_lines(
        read_lines(spark, sample_dir, "churn_lines"),
        SUBSCRIBER_CSV,
        CHURN_FEATURE_SET.is_complete(),
    ).explain("codegen")

    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT
