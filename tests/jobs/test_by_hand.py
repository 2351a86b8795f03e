"""Job tests with hand-computed expected results on small synthetic tables containing ties, nulls and duplicates."""

from datetime import datetime
from math import inf, log2, nan, sqrt

import pytest

from fitloom.plans import churn, dating, flowers, intake
from fitloom.plans.inputs import CHURN_FEATURE_SET
from tests.awkward import make_edge_case_tables, make_line_table
from tests.support import assert_same_rows, running_ahead, write_tables

VALID_SUBSCRIBER = dict.fromkeys(CHURN_FEATURE_SET.features, 1) | dict.fromkeys(
    CHURN_FEATURE_SET.flags, "No"
)
TRAINING_ROWS = [
    {"churn": True},
    {"churn": False, "voice_mail_plan": "No "},
    {"churn": False},
    {"eve_minutes": inf},
]
# Columns: state code, service calls, day minutes and churn label.
FINAL_TEST_ROWS = [
    ("OH", 3, 281, True),
    ("OH", 3, 280, True),
    ("OH", 4, 175, False),
    ("oh", 4, 176, False),
    (None, 4, 100, True),
    ("OH", 1, nan, True),
]
# Columns: rating ID, user ID, profile ID, rating and timestamp second.
# The first three rows are the training set, with mean ratings of 6 overall, 5 for user 1 and 7 for profile 10.
RATINGS = [
    (1, 1, 10, 6, 0),
    (2, 1, 11, 4, 5),
    (3, 2, 10, 8, 10),
    (4, 2, 11, 9, 6),
    (4, 2, 11, 9, 6),
    (5, 2, 11, 8, 6),
    (6, 3, 10, 7, 9),
    (7, 1, 12, 3, 7),
    (8, 4, 10, nan, 7),
    (9, None, 10, 1, 7),
]
SERVED_PREDICTIONS = [
    (1, 2, 11, 9.0),
    (2, 2, 11, 5.0),
    (3, 2, 10, 5.0),
    (4, 2, 11, nan),
    (5, 1, 12, 9.0),
    (6, 3, None, 9.0),
]
# The first four points are at distances 1, 1, 2 and 0 from the first deployed center; the fifth equals the last center.
FLOWERS = [
    (4, [3.93, 3.27, 1.58, 0.41], "b"),
    (2, [3.93, 3.27, 1.58, 0.41], "B"),
    (9, [2.93, 3.27, 1.58, 0.41], None),
    (1, [4.93, 3.27, 1.58, 0.41], None),
    (5, [7.12, 3.15, 5.86, 2.19], "b"),
    (6, [1.0, 2.0, 3.0], "b"),
]

EXPECTED = {
    churn.churn_class_balance: [
        ("subscribers", "churned", 1, 1 / 4, 1.0),
        ("subscribers", "stayed", 2, 2 / 4, 1 / 2),
        ("subscribers", "unknown", 1, 1 / 4, None),
        ("subscribers_final", "churned", 4, 4 / 6, 2 / 4),
        ("subscribers_final", "stayed", 2, 2 / 6, 1.0),
    ],
    churn.churn_value_validation: [
        ("subscribers", 1, "voice_mail_plan", "unknown_flag", "No "),
        ("subscribers", 3, "eve_minutes", "not_finite", None),
        ("subscribers", 3, "churn", "missing", None),
        ("subscribers_final", 5, "day_minutes", "not_finite", None),
    ],
    churn.churn_metrics_by_state: [
        ("OH", 1, 1, 1, 0, 1 / 2, 1 / 2, 1 / 3),
        ("oh", 0, 0, 0, 1, 0.0, 0.0, 1.0),
        (None, 1, 0, 0, 0, 1.0, 1.0, 1.0),
    ],
    intake.csv_schema_report: [
        ("churn_lines", "a.csv", 1, "State", "string", 2, 0),
        ("churn_lines", "a.csv", 2, "a, b", "bigint", 2, 0),
        ("churn_lines", "a.csv", 3, "c", "boolean", 1, 1),
        ("churn_lines", "a.csv", 4, "d", "string", 0, 2),
        ("wine_lines", "w.csv", 1, "fixed acidity", "double", 2, 0),
        ("wine_lines", "w.csv", 2, "q", "int", 2, 0),
    ],
    dating.rating_matrix_summary: [(10, 7, 3, 3, 6, 1, 6 / 9, 45 / 7, 10, 3 / 7)],
    dating.ratings_split_coverage: [
        ("train", 3, 2, 2),
        ("scorable", 2, 1, 1),
        ("new_user", 1, 1, 1),
        ("new_profile", 1, 1, 1),
        ("both_new", 0, 0, 0),
    ],
    dating.rating_baseline_pairs: [
        (4, 2, 11, 9.0, 8.0 + 4 - 6),
        (5, 2, 11, 8.0, 8.0 + 4 - 6),
    ],
    dating.rating_baseline_rmse: [
        ("global", 4, 4, sqrt(23 / 4), sqrt(23 / 4)),
        ("user", 4, 3, sqrt(5 / 3), sqrt(5 / 4)),
        ("profile", 4, 3, sqrt(41 / 3), sqrt(41 / 4)),
        ("combined", 4, 2, sqrt(13 / 2), sqrt(13 / 4)),
    ],
    dating.profile_rater_estimates: [(10, 4, 4), (11, 4, 2), (12, 1, 1)],
    dating.user_top_rated: [
        (1, 1, 10, 6.0, " 1: 10"),
        (1, 2, 11, 4.0, " 2: 11"),
        (1, 3, 12, 3.0, " 3: 12"),
        (2, 1, 10, 8.0, " 1: 10"),
        (2, 2, 11, 8.0, " 2: 11"),
        (3, 1, 10, 7.0, " 1: 10"),
    ],
    dating.recommendation_ranking_quality: [
        (2, 2, 1, 1, 0.1, 1.0, 1 / log2(3)),
        (3, 0, 1, 0, 0.0, 0.0, 0.0),
    ],
    flowers.flower_cluster_species: [
        (0, "B", 1, 0.5, True),
        (0, "b", 1, 0.5, False),
        (2, "b", 1, 1.0, True),
    ],
    flowers.flower_cluster_outliers: [
        (0, 1, 9, 2.0),
        (0, 2, 2, 1.0),
        (0, 3, 4, 1.0),
        (0, 4, 1, 0.0),
        (2, 1, 5, 0.0),
    ],
}


def write_rows(data_dir, line_tables=None, **tables) -> str:
    """Write tables from tuple or dict rows, using each table's standard schema."""
    templates = make_edge_case_tables()
    for name, rows in tables.items():
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(templates[name].column_names, row))
            )
            for row in rows
        ]
        tables[name] = templates[name].from_pylist(records, templates[name].schema)
    return write_tables(data_dir, **tables, **(line_tables or {}))


def with_timestamps(ratings):
    return [
        (*rating, datetime(2025, 1, 1, second=second)) for *rating, second in ratings
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    columns = "state_code", "service_calls", "day_minutes", "churn"
    subscriber_lines = [
        'State,"a, b",c,d',
        "OH,1,TRUE,",
        "7,2147483648,,",
        "too,short",
        '"x,1,1,1',
    ]
    data_dir = write_rows(
        tmp_path_factory.mktemp("by_hand"),
        {
            "churn_lines": make_line_table(
                {"a.csv": subscriber_lines, "headless.csv": ["1,2"]}
            ),
            "wine_lines": make_line_table(
                {"w.csv": ['"fixed acidity";q', "7;5", "1e3; 6"]}
            ),
        },
        subscribers=[
            VALID_SUBSCRIBER | row | {"row_id": i}
            for i, row in enumerate(TRAINING_ROWS)
        ],
        subscribers_final=[
            VALID_SUBSCRIBER | dict(zip(columns, row), row_id=i)
            for i, row in enumerate(FINAL_TEST_ROWS)
        ],
        ratings=with_timestamps(RATINGS),
        served_predictions=SERVED_PREDICTIONS,
        flowers=FLOWERS,
    )
    with running_ahead(lambda job: job(spark, data_dir).collect(), EXPECTED) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job])


def test_fallback_orders_by_mean_count_and_id_and_excludes_self_and_rated_profiles(
    spark, tmp_path
):
    ratings_by_profile = {
        10: [8] * 5,
        11: [8] * 6,
        12: [8] * 5,
        13: [9] * 5,
        14: [10] * 4,
        15: [10] * 5,
    }
    ratings = [
        (100 + i, profile_id, value, 0)
        for profile_id, values in ratings_by_profile.items()
        for i, value in enumerate(values)
    ]
    data_dir = write_rows(
        tmp_path,
        ratings=with_timestamps((i, *rating) for i, rating in enumerate(ratings)),
        profiles=[
            *((profile_id, profile_id, "F") for profile_id in ratings_by_profile),
            (99, 15, None),
        ],
        seekers=[
            (1, 7, "F"),
            (2, 105, "F"),
            (3, 13, "F"),
            (4, None, "F"),
            (5, 7, None),
            (6, 7, "f"),
        ],
    )
    expected_by_request = {
        (1, 7): [13, 11, 10, 12],
        (2, 105): [13, 10, 12],
        (3, 13): [11, 10, 12],
    }

    assert_same_rows(
        dating.seeker_popular_fallback(spark, data_dir).collect(),
        [
            (
                *request,
                rank_no,
                profile_id,
                len(ratings_by_profile[profile_id]),
                ratings_by_profile[profile_id][0],
            )
            for request, profile_ids in expected_by_request.items()
            for rank_no, profile_id in enumerate(profile_ids, 1)
        ],
    )
