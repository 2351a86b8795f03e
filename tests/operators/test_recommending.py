"""Tests for matrix factorization across partition layouts, and for pruned top-k search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from fitloom.operators.factorization import FactorModel, FactorSettings, RatingMatrix
from fitloom.operators.least_squares import init_factors
from fitloom.operators.metrics import rating_errors
from fitloom.operators.parcels import unpack
from fitloom.operators.search import CellIndex, WhiteningTransform, find_top_k_matches
from fitloom.operators.skew import ROWS_PER_SHARD
from fitloom.plans import dating
from fitloom.plans.dating.data import materialize_ratings
from fitloom.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    read_complete_ratings,
    factor_vectors,
    count_ratings_per_member,
    solve_ridge,
    top_ten,
)

RANK = 4


@pytest.fixture(scope="module")
def ratings(spark, awkward_dir):
    return materialize_ratings(spark, awkward_dir)


def assert_fits(model, ratings_df, awkward_dir):
    """Assert that each member has one vector, RMSE is low, and user factors are optimal given the profile factors."""
    pdf = read_complete_ratings(awkward_dir)
    assert_same_rows(
        model.factors.drop("factors").collect(), count_ratings_per_member(pdf)
    )
    assert (
        model.predict(ratings_df).agg(*rating_errors(col("predicted"))).first().rmse
        < 0.25 * pdf.rating.std()
    )
    user_factors, profile_factors = factor_vectors(model.factors)
    for user_id, user_ratings in pdf.groupby("user_id"):
        assert user_factors[user_id] == pytest.approx(
            solve_ridge(user_ratings, profile_factors), abs=1e-5
        )


def test_saved_model_scores_without_refitting(ratings, awkward_dir, workspace):
    RatingMatrix(ratings).factorize(FactorSettings(rank=RANK)).save(workspace)

    assert_fits(FactorModel.load(workspace), ratings, awkward_dir)


@pytest.mark.parametrize(("rows_per_shard", "n_partitions"), [(100, 7), (10**9, 1)])
def test_factors_match_reference_als_for_any_block_size_and_partitioning(
    ratings, awkward_dir, configure, rows_per_shard, n_partitions
):
    configure({ROWS_PER_SHARD: rows_per_shard})
    pdf = read_complete_ratings(awkward_dir)
    settings = FactorSettings(iterations=3)
    users = dict(
        zip(
            pdf.user_id,
            init_factors(pdf.user_id.to_numpy(), settings.rank, settings.seed),
        )
    )
    transposed_pdf = pdf.rename(
        columns={"user_id": "profile_id", "profile_id": "user_id"}
    )
    for _ in range(settings.iterations):
        profiles = {
            member_id: solve_ridge(group, users)
            for member_id, group in transposed_pdf.groupby("user_id")
        }
        users = {
            member_id: solve_ridge(group, profiles)
            for member_id, group in pdf.groupby("user_id")
        }

    fitted_vectors = factor_vectors(
        RatingMatrix(ratings.repartition(n_partitions)).factorize(settings).factors
    )

    for actual, expected in zip(fitted_vectors, (users, profiles)):
        assert actual == {
            member_id: pytest.approx(vector, abs=1e-8)
            for member_id, vector in expected.items()
        }


def test_hot_key_is_split_across_blocks(ratings, as_if_huge):
    blocks = RatingMatrix(ratings)._stored.filter("kind LIKE '% runs'").collect()

    assert (
        max(unpack(block.payload)[0].sum() for block in blocks)
        < 130
        < ratings.count() / 4
    )


def test_warm_start_resumes_from_saved_factors(ratings, workspace):
    matrix = RatingMatrix(ratings)
    one_iteration = FactorSettings(iterations=1)

    resumed_model = matrix.factorize(
        one_iteration, start=matrix.factorize(one_iteration).save(workspace)
    )

    assert_same_rows(
        resumed_model.factors.collect(),
        matrix.factorize(FactorSettings(iterations=2)).factors.collect(),
    )


def test_factors_stay_finite_with_extreme_outlier_rating(ratings):
    with_outlier_df = ratings.withColumn(
        "rating", expr("if(rating_id = 5, 9e18, rating)")
    )

    user_factors, profile_factors = factor_vectors(
        RatingMatrix(with_outlier_df).factorize().factors
    )

    assert np.isfinite([*user_factors.values(), *profile_factors.values()]).all()


def varied(draw, n):
    return draw.normal(size=(n, RANK)) * draw.lognormal(0, 0.3, size=(n, 1))


def equally_long(draw, n):
    vectors = draw.normal(size=(n, RANK))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def full_of_ties(draw, n):
    return draw.integers(0, 3, size=(n, RANK)).astype(float)


def all_alike(draw, n):
    return np.ones((n, RANK))


def assert_search_is_exact(spark, make_vectors, n_candidates, cell_size):
    rng = np.random.default_rng(3)
    users = dict(enumerate([*make_vectors(rng, 150), np.zeros(RANK), -np.ones(RANK)]))
    candidates = dict(
        zip(
            (rng.permutation(n_candidates) * 2**33).tolist(),
            make_vectors(rng, n_candidates),
        )
    )
    exclusion_rates = {0: 1, 1: 0.99, 2: 0.9}
    excluded = {
        (user, item)
        for user in users
        for item in candidates
        if rng.random() < exclusion_rates.get(user, 0.1)
    }

    def create_factors_df(vectors, side):
        records = [
            (member_id, vector.tolist()) for member_id, vector in vectors.items()
        ]
        return create_small_table(
            spark, records, f"{side}_id bigint, {side}_factors array<double>"
        )

    excluded_df = create_small_table(
        spark,
        [*excluded, *excluded, (5, -1), (-1, 0)],
        "user_id bigint, profile_id bigint",
    )
    matches_df = find_top_k_matches(
        create_factors_df(users, "user"),
        create_factors_df(candidates, "profile"),
        excluded_df,
        RANK,
        10,
        cell_size,
    )

    expected = []
    for user, user_vector in users.items():
        scores = {
            item: user_vector @ vector
            for item, vector in candidates.items()
            if (user, item) not in excluded
        }
        expected += [(user, *match) for match in top_ten(scores)]
    assert_same_rows(matches_df.collect(), expected)


@pytest.mark.parametrize(
    ("make_vectors", "n_candidates", "cell_size"),
    [
        (varied, 600, 40),
        (varied, 600, 12),
        (varied, 60, 4),
        (varied, 7, 40),
        (equally_long, 300, 40),
        (full_of_ties, 600, 40),
        (all_alike, 300, 10),
    ],
)
def test_search_matches_brute_force(spark, make_vectors, n_candidates, cell_size):
    assert_search_is_exact(spark, make_vectors, n_candidates, cell_size)


def test_search_matches_brute_force_without_broadcast(spark, as_if_huge):
    assert_search_is_exact(spark, varied, 600, 40)


@pytest.fixture(scope="module")
def fitted(spark, samples):
    return [
        FactorModel(dating.rating_factors(spark, str(samples / scale)), 8)
        for scale in ("sf0.01", "sf0.1")
    ]


def test_multi_cell_search_on_fitted_factors_matches_brute_force(spark, fitted):
    model = fitted[0]
    empty_df = create_small_table(spark, [], "user_id bigint, profile_id bigint")

    actual = find_top_k_matches(
        model.vectors("user"), model.vectors("profile"), empty_df, 8, 10, cell_size=64
    ).collect()

    users, profiles = factor_vectors(model.factors)
    vectors = np.array(list(profiles.values()))
    rankings = {
        user: top_ten(dict(zip(profiles, (vectors * query).sum(axis=1))))
        for user, query in users.items()
    }
    assert_same_rows(
        actual,
        [(user, *match) for user, matches in rankings.items() for match in matches],
    )


def test_scored_pairs_per_user_grow_sublinearly_with_candidate_count(fitted):
    pairs_per_user = []
    for model in fitted:
        queries, vectors = (
            np.array(list(side.values())) for side in factor_vectors(model.factors)
        )
        index = CellIndex(np.arange(len(vectors)), vectors, WhiteningTransform(queries))
        excluded = pa.nulls(1000, pa.list_(pa.int64()))
        users = {
            "user_id": np.arange(1000),
            "user_factors": list(queries[:1000]),
            "bar": np.full(1000, -np.inf),
        }
        index.search(pa.record_batch({**users, "excluded": excluded}), 10)
        pairs_per_user.append(index.n_scored / 1000)

    assert pairs_per_user[1] < 1.5 * pairs_per_user[0] < 200
