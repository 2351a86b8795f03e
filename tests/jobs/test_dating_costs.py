"""Tests for the I/O volume and task skew of dating jobs when the ratings span many shards."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from fitloom import streaming
from fitloom.operators.factorization import FactorSettings
from fitloom.operators.skew import BROADCAST_BYTES, ROWS_PER_SHARD
from fitloom.plans import dating
from tests.costs import measure_io, make_synthetic_ratings

N_RATINGS, N_MEMBERS, SHARD = 60_000, 2000, 5000

FITTING_JOBS = {
    "factors": dating.rating_factors,
    "seekers": dating.seeker_recommendations,
    "mutual": dating.mutual_recommendations,
    "grid": partial(dating.rating_model_grid, ranks=[8], penalties=[0.1]),
    "validation": dating.rating_validation_scores,
    "audit": dating.rating_prediction_audit,
    "all_users": dating.all_user_recommendations,
    "exposure": dating.recommendation_exposure,
    "refresh": streaming.stream_recommendation_refresh,
}


@pytest.fixture(scope="module")
def site_dir(spark, tmp_path_factory):
    """Write a synthetic dating site dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("site")
    tables = {
        "ratings": make_synthetic_ratings(spark, N_RATINGS, N_MEMBERS),
        "profiles": spark.range(N_MEMBERS).selectExpr(
            "id AS record_id", "id AS profile_id", "'F' AS gender"
        ),
        "seekers": spark.range(3).selectExpr(
            "id AS request_id", "id AS user_id", "'F' AS wanted_gender"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_shards(configure):
    configure({ROWS_PER_SHARD: SHARD})


@pytest.mark.parametrize("name", FITTING_JOBS)
def test_training_job_io_bytes_per_rating_are_bounded(spark, site_dir, name):
    metrics = measure_io(spark, lambda: FITTING_JOBS[name](spark, site_dir).collect())

    assert 30 < metrics.moved / N_RATINGS < 300


@pytest.fixture(scope="module")
def model_dir(spark, site_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("model"))
    dating.rating_factors(
        spark, site_dir, out_dir=out_dir, settings=FactorSettings(iterations=1)
    )
    return out_dir


def test_all_user_recommendations_are_shuffled_once_and_range_partitioned_by_user(
    spark, site_dir, model_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    job = partial(dating.all_user_recommendations, spark, site_dir, model_dir=model_dir)
    results = []
    k = 50

    metrics = measure_io(spark, lambda: results.append(job(k=k)))

    assert (
        k * N_MEMBERS
        == results[0].count()
        < metrics.rows_shuffled
        < 1.5 * k * N_MEMBERS
    )
    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(results[0].inputFiles())
    ]
    sort_keys = [
        (row["user_id"], row["rank_no"])
        for file_rows in rows_by_file
        for row in file_rows
    ]
    assert len(rows_by_file) > 1 and sort_keys == sorted(sort_keys)


@pytest.fixture(scope="module")
def repeats_dir(spark, tmp_path_factory):
    """Write skewed synthetic ratings: a third share one user-profile pair, and one rating has 20,000 duplicates."""
    data_dir = tmp_path_factory.mktemp("repeats")
    key_exprs = (
        f"if(rating_id % 3 = 0, 7, {key}) AS {key}" for key in ("user_id", "profile_id")
    )
    ratings_df = make_synthetic_ratings(spark, N_RATINGS, N_MEMBERS).selectExpr(
        "rating_id", *key_exprs, "rating", "rated_at"
    )
    duplicates_df = (
        ratings_df.filter("rating_id = 1").crossJoin(spark.range(20_000)).drop("id")
    )
    ratings_df.union(duplicates_df).coalesce(1).write.parquet(
        f"{data_dir}/ratings.parquet"
    )
    return str(data_dir)


def test_bucket_split_bounds_rows_per_task(spark, repeats_dir):
    bucketed = []

    metrics = measure_io(
        spark,
        lambda: bucketed.extend(
            dating.ratings_bucket_split(spark, repeats_dir).collect()
        ),
    )

    assert sorted(row.rating_id for row in bucketed) == list(range(N_RATINGS))
    assert metrics.most_rows_in_a_task < 1.3 * SHARD


def test_matrix_summary_bounds_rows_per_task(spark, repeats_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    ratings_df = spark.read.parquet(f"{repeats_dir}/ratings.parquet")
    summary = []

    metrics = measure_io(
        spark,
        lambda: summary.extend(
            dating.rating_matrix_summary(spark, repeats_dir).collect()
        ),
    )

    n_pairs = ratings_df.select("user_id", "profile_id").distinct().count()
    assert [(row.n_ratings, row.n_pairs, row.top_profile_id) for row in summary] == [
        (N_RATINGS, n_pairs, 7)
    ]
    assert metrics.most_rows_in_a_task < 1.3 * SHARD


def test_audit_shuffles_each_prediction_once(spark, site_dir, configure):
    configure({BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    predictions_df = spark.read.parquet(
        f"{site_dir}/ratings.parquet"
    ).withColumnRenamed("rating", "predicted")
    audit = []
    job = partial(
        dating.rating_prediction_audit, spark, site_dir, predictions=predictions_df
    )

    metrics = measure_io(spark, lambda: audit.extend(job().collect()))

    n_validation = sum(row.n_rows for row in audit)
    assert n_validation == 0.4 * N_RATINGS
    assert (
        metrics.rows_shuffled < 1.1 * (N_RATINGS + 2 * n_validation)
        and metrics.rows_written == n_validation
    )


def test_audit_splits_hot_key_across_tasks(spark, repeats_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ratings_df = spark.read.parquet(f"{repeats_dir}/ratings.parquet")
    audit = []
    predictions_df = ratings_df.selectExpr(
        "int(user_id) AS user_id", "int(profile_id) AS profile_id", "5 AS predicted"
    )
    job = partial(
        dating.rating_prediction_audit, spark, repeats_dir, predictions=predictions_df
    )

    metrics = measure_io(spark, lambda: audit.extend(job().collect()))

    assert sum(row.n_rows for row in audit) == 0.4 * N_RATINGS and {
        row.mean_predicted for row in audit
    } == {5}
    assert metrics.most_rows_in_a_task < 1.3 * SHARD


def test_mutual_recommendations_train_without_writing_a_copy_of_ratings(
    spark, site_dir
):
    job = partial(
        dating.mutual_recommendations,
        spark,
        site_dir,
        settings=FactorSettings(iterations=1),
    )

    assert measure_io(spark, lambda: job().collect()).rows_written < N_RATINGS / 4


@pytest.mark.parametrize("name", ["seekers", "mutual"])
def test_recommendations_from_saved_model_do_not_materialize_candidates(
    spark, site_dir, model_dir, name
):
    results = []

    metrics = measure_io(
        spark,
        lambda: results.extend(
            FITTING_JOBS[name](spark, site_dir, model_dir=model_dir).collect()
        ),
    )

    assert [row.n_candidates for row in results] == [
        N_MEMBERS - (name == "mutual")
    ] * 30
    assert metrics.rows_written < N_MEMBERS / 10
