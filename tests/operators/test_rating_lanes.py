"""Tests for lane-partitioned fitting and scoring, with factor vectors either scanned by or routed to each lane."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fitloom.operators import rating_lanes
from fitloom.operators.factorization import FactorSettings, RatingMatrix
from fitloom.operators.parcels import unpack
from fitloom.operators.ratings import RATING_COLUMNS
from fitloom.operators.skew import ROWS_PER_SHARD
from fitloom.sources.scratch import materialize
from tests.costs import measure_io, make_synthetic_ratings
from tests.support import factor_vectors

SETTINGS = FactorSettings(rank=3, iterations=2)


@pytest.fixture(scope="module")
def ratings(spark):
    """Return synthetic ratings with one hot profile, signed ids of up to 64 bits, and one null rating id."""
    profile_expr = "if(rating_id % 3 = 0, 7, xxhash64(profile_id)) AS profile_id"
    columns = [
        "nullif(rating_id, 3) AS rating_id",
        "int(user_id - 50) AS user_id",
        profile_expr,
        "rating",
    ]
    return materialize(make_synthetic_ratings(spark, 3000, 600).selectExpr(*columns))


@pytest.mark.parametrize(("rows_per_shard", "n_lanes"), [(50, 3), (3, 42)])
def test_multi_lane_factors_and_scores_match_single_lane(
    ratings, configure, workspace, rows_per_shard, n_lanes
):
    train_df = ratings.filter("rating_id % 2 = 0")
    baseline_model = RatingMatrix(train_df).factorize(SETTINGS).save(workspace)
    expected_df = baseline_model.predict(ratings, keep_unscored=True)
    configure({ROWS_PER_SHARD: rows_per_shard})
    matrix = RatingMatrix(train_df)

    fitted_vectors = factor_vectors(matrix.factorize(SETTINGS).factors)
    scored_df = baseline_model.predict(
        RatingMatrix(ratings, held_out=True, carry=["rating_id"]), keep_unscored=True
    )

    assert matrix._n_lanes == n_lanes
    for actual, expected in zip(fitted_vectors, factor_vectors(baseline_model.factors)):
        assert actual == {
            member_id: pytest.approx(vector, abs=1e-8)
            for member_id, vector in expected.items()
        }
    assert (
        scored_df.dtypes == expected_df.dtypes
        and expected_df.filter("predicted IS NULL").count() > 0
    )
    assert sorted(scored_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_iteration_transfers_each_vector_about_once_regardless_of_block_count(
    spark, configure
):
    configure({ROWS_PER_SHARD: 2500})
    matrix = RatingMatrix(
        materialize(make_synthetic_ratings(spark, 60_000, 2000).select(*RATING_COLUMNS))
    )

    io_metrics = measure_io(
        spark, lambda: matrix.factorize(FactorSettings(iterations=2)).factors.count()
    )

    assert io_metrics.moved < 2 * (2 * np.zeros((4000, 8)).nbytes)


def test_solve_lane_does_not_hold_all_normal_equations_in_memory():
    n_users, rating_ids = 100_000, np.arange(300_000)
    batch = pa.record_batch(
        [rating_ids, rating_ids % n_users, rating_ids % 997, np.ones(len(rating_ids))],
        RATING_COLUMNS,
    )
    layout = rating_lanes.BlockLayout(
        {"user": np.arange(n_users)}, n_lanes=1, blocks_per_lane=1
    )
    lane = list(rating_lanes.index_lane(1, rating_lanes.deal_ratings(layout, [batch])))

    tracemalloc.start()
    solved = list(rating_lanes.solve_lane("user", FactorSettings(), lane))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (
        sum(
            len(ids)
            for _, ids, *_ in rating_lanes.read_vectors(FactorSettings(), solved)
        )
        == n_users
    )
    assert peak_bytes < np.zeros((n_users, 9, 9)).nbytes


def test_vectors_per_lane_are_bounded_regardless_of_member_count(spark, configure):
    sparse_df = materialize(
        make_synthetic_ratings(spark, 1200, 5000).select(*RATING_COLUMNS)
    )
    expected_vectors = factor_vectors(
        RatingMatrix(sparse_df).factorize(SETTINGS).factors
    )
    configure({ROWS_PER_SHARD: 100})

    matrix = RatingMatrix(sparse_df)
    vectors_per_lane = Counter()

    for row in matrix._stored.filter(
        "kind LIKE '% members' OR kind LIKE '% wanted'"
    ).collect():
        vectors_per_lane[row.to] += unpack(row.payload).size
    assert max(vectors_per_lane.values()) <= 300
    for actual, expected in zip(
        factor_vectors(matrix.factorize(SETTINGS).factors), expected_vectors
    ):
        assert actual == {
            member_id: pytest.approx(vector, abs=1e-8)
            for member_id, vector in expected.items()
        }
