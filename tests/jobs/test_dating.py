"""Tests for dating jobs that use matrix factorization or random splits, and for their persisted tables."""

import os
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fitloom.operators.factorization import RatingMatrix
from fitloom.operators.quarantine import filter_rejected
from fitloom.plans import dating, intake
from fitloom.sources.batch_table import BatchTable
from tests.awkward import (
    BOUNDARY_INT_FIELDS,
    PROFILE_COLUMNS,
    make_line_table,
    make_arrow_table,
)
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    read_complete_ratings,
    factor_vectors,
    run_job_sql,
    count_ratings_per_member,
    read_frame,
    read_requests_with_pools,
    solve_ridge,
    rows,
    stopped_at,
    top_ten,
    write_tables,
)


def compute_prediction_errors(ratings, users, profiles):
    """Return prediction errors keyed by rating ID, for ratings whose user and profile both have factors."""
    scorable = ratings[ratings.user_id.isin(users) & ratings.profile_id.isin(profiles)]
    return {
        row.rating_id: users[row.user_id] @ profiles[row.profile_id] - row.rating
        for row in scorable.itertuples()
    }


def rmse(errors):
    return np.sqrt(np.mean(np.square(list(errors.values()))))


def split_by_timestamp(ratings):
    train_mask = ratings.rated_at.dt.second % 10 <= 5
    return ratings[train_mask], ratings[~train_mask]


def compute_lift(recommendations, ratings):
    """Return the average of the recommended profiles' mean ratings minus the global mean rating."""
    profile_means = ratings.groupby("profile_id").rating.mean()
    return (
        profile_means[[row.profile_id for row in recommendations]].mean()
        - ratings.rating.mean()
    )


def test_factors_cover_all_members_and_fit_ratings(spark, data_dir):
    factors_df = dating.rating_factors(spark, data_dir)
    ratings = read_complete_ratings(data_dir)

    assert_same_rows(
        factors_df.drop("factors").collect(), count_ratings_per_member(ratings)
    )
    assert rows(factors_df.selectExpr("size(factors)").distinct()) == [(8,)]
    assert (
        rmse(compute_prediction_errors(ratings, *factor_vectors(factors_df)))
        < 0.5 * ratings.rating.std()
    )


def test_validation_scores_use_model_fitted_on_training_set_only(
    spark, data_dir, out_dir, workspace
):
    scores_df = dating.rating_validation_scores(spark, data_dir, out_dir=out_dir)
    training, validation = split_by_timestamp(read_complete_ratings(data_dir))
    users, profiles = factor_vectors(workspace.read("factors"))
    expected = compute_prediction_errors(validation, users, profiles)

    assert (set(users), set(profiles)) == (
        set(training.user_id),
        set(training.profile_id),
    )
    assert_same_rows(
        scores_df.selectExpr("rating_id", "predicted - rating").collect(),
        expected.items(),
    )
    assert rmse(expected) < 0.7 * np.sqrt(
        ((validation.rating - training.rating.mean()) ** 2).mean()
    )
    assert workspace.read_json("validation_error") == pytest.approx(
        {
            "n_total": len(validation),
            "n_scored": len(expected),
            "rmse": rmse(expected),
            "rmse_all_rows": rmse(expected) * np.sqrt(len(expected) / len(validation)),
        }
    )


def test_grid_search_skips_completed_trials_and_saves_best_model(
    spark, sample_dir, out_dir, workspace
):
    with stopped_at("trials/5/result"):
        dating.rating_model_grid(spark, sample_dir, out_dir=out_dir)
    with patch.object(
        RatingMatrix, "factorize", autospec=True, side_effect=RatingMatrix.factorize
    ) as factorize_spy:
        trials = (
            dating.rating_model_grid(spark, sample_dir, out_dir=out_dir)
            .orderBy("trial_no")
            .collect()
        )

    assert factorize_spy.call_count == 1
    assert [(row.n_factors, row.penalty) for row in trials] == [
        (n, p) for n in (4, 8) for p in (0.01, 0.1, 1)
    ]
    training, validation = split_by_timestamp(read_complete_ratings(sample_dir))
    for trial in trials:
        vectors = factor_vectors(workspace.read(f"trials/{trial.trial_no}/factors"))
        train_errors = compute_prediction_errors(training, *vectors)
        val_errors = compute_prediction_errors(validation, *vectors)
        assert trial[3:8] == pytest.approx(
            (
                len(training),
                len(validation),
                len(val_errors),
                rmse(train_errors),
                rmse(val_errors),
            )
        )
        assert trial.train_rmse < trial.validation_rmse
    best = min(trials, key=lambda trial: trial.validation_rmse)
    assert [trial for trial in trials if trial.is_best] == [best]
    assert best.validation_rmse < 0.7 * validation.rating.std()
    assert rows(workspace.read("factors")) == rows(
        workspace.read(f"trials/{best.trial_no}/factors")
    )


def test_fold_in_fits_new_users_with_fixed_profile_factors(
    spark, data_dir, out_dir, workspace
):
    new_users = dating.new_user_fold_in(spark, data_dir, out_dir=out_dir).collect()
    base_factors_df = spark.read.parquet(f"{out_dir}/factors/v00000001")
    users, profiles = factor_vectors(base_factors_df)
    ratings = read_complete_ratings(data_dir)
    assert set(users) == set(ratings[ratings.rated_at < datetime(2025, 6, 1)].user_id)

    expected = []
    for user_id, group in ratings[
        ~ratings.user_id.isin(users) & ratings.profile_id.isin(profiles)
    ].groupby("user_id"):
        vector = solve_ridge(group, profiles)
        expected.append(
            (
                user_id,
                len(group),
                vector.tolist(),
                rmse(compute_prediction_errors(group, {user_id: vector}, profiles)),
            )
        )
    assert expected
    assert_same_rows(new_users, expected)
    pooled_mse = np.average(
        [row.rmse**2 for row in new_users], weights=[row.n_ratings for row in new_users]
    )
    assert np.sqrt(pooled_mse) < 0.7 * ratings.rating.std()
    assert_same_rows(
        workspace.read("factors").collect(),
        base_factors_df.collect() + [("user", *row[:3]) for row in new_users],
    )


def test_seeker_recommendations_return_top_scoring_candidates(
    spark, data_dir, out_dir, workspace
):
    recommendations = dating.seeker_recommendations(
        spark, data_dir, out_dir=out_dir
    ).collect()
    users, profiles = factor_vectors(workspace.read("factors"))

    expected, unanswered = [], []
    for request_id, user_id, pool in read_requests_with_pools(data_dir):
        candidates = pool & profiles.keys()
        if user_id in users and candidates:
            scores = {
                profile_id: users[user_id] @ profiles[profile_id]
                for profile_id in candidates
            }
            expected += [
                (request_id, user_id, *entry, len(candidates))
                for entry in top_ten(scores)
            ]
        else:
            reason = (
                "no_candidates"
                if user_id in users
                else "no_user" if user_id is None else "unknown_user"
            )
            unanswered.append((request_id, reason))
    assert_same_rows(recommendations, expected)
    assert_same_rows(
        workspace.read("unanswered").select("request_id", "reason").collect(),
        unanswered,
    )
    assert compute_lift(recommendations, read_complete_ratings(data_dir)) >= 0.5


def test_mutual_recommendations_rank_by_minimum_of_both_scores(
    spark, data_dir, out_dir, workspace
):
    recommendations = dating.mutual_recommendations(
        spark, data_dir, out_dir=out_dir
    ).collect()
    users, profiles = factor_vectors(workspace.read("factors"))
    ids_with_both_factors = users.keys() & profiles.keys()

    expected = []
    for request_id, seeker, pool in read_requests_with_pools(data_dir):
        if seeker in ids_with_both_factors:
            candidates = (pool & ids_with_both_factors) - {seeker}
            scores = {
                candidate: (
                    users[seeker] @ profiles[candidate],
                    users[candidate] @ profiles[seeker],
                )
                for candidate in candidates
            }
            ranked = top_ten(
                {candidate: min(score_pair) for candidate, score_pair in scores.items()}
            )
            expected += [
                (
                    request_id,
                    seeker,
                    rank,
                    candidate,
                    *scores[candidate],
                    len(candidates),
                )
                for rank, candidate, _ in ranked
            ]
    assert_same_rows(recommendations, expected)
    assert compute_lift(recommendations, read_complete_ratings(data_dir)) > 0


def test_all_user_recommendations_return_top_unrated_profiles(
    spark, data_dir, out_dir, workspace
):
    recommendations = dating.all_user_recommendations(
        spark, data_dir, out_dir=out_dir
    ).collect()
    users, profiles = factor_vectors(workspace.read("factors"))
    ratings = read_complete_ratings(data_dir)
    members = run_job_sql(dating.profiles_upsert, data_dir)
    pool = set(members[members.gender == "F"].profile_id) & profiles.keys()

    expected = []
    for user_id, group in ratings.groupby("user_id"):
        scores = {
            profile_id: users[user_id] @ profiles[profile_id]
            for profile_id in pool - {user_id, *group.profile_id}
        }
        expected += [(user_id, *entry) for entry in top_ten(scores)]
    assert_same_rows(recommendations, expected)
    assert compute_lift(recommendations, ratings) >= 0.3


@pytest.mark.parametrize("wish", [{}, {"seeker": 13, "gender": "M"}])
def test_report_builds_ranked_recommendations_from_raw_files(
    spark, data_dir, out_dir, workspace, wish
):
    report = dating.recommender_report(
        spark, data_dir, out_dir=out_dir, **wish
    ).collect()
    users, profiles = factor_vectors(workspace.read("factors"))
    ratings, genders = (
        run_job_sql(job, data_dir)
        for job in (intake.rating_lines_ingest, intake.gender_lookup_load)
    )

    pool = (
        set(genders[genders.gender == wish.get("gender", "F")].profile_id)
        & profiles.keys()
    )
    expected = top_ten(
        {
            profile_id: users[wish.get("seeker", 1)] @ profiles[profile_id]
            for profile_id in pool
        }
    )
    assert_same_rows([row[:3] for row in report], expected)
    lines = [(f"{rank_no:2}: {profile_id}",) for rank_no, profile_id, _ in expected]
    assert rows(workspace.read("recommendations").select("line")) == lines

    ((n_ratings, n_train, n_validation, n_scored, rmse_scored, rmse_all_rows),) = {
        row[3:] for row in report
    }
    assert (
        n_ratings == n_train + n_validation == len(ratings) and n_scored <= n_validation
    )
    assert_binomial(n_train, n_ratings, 0.6)
    assert rmse_all_rows == pytest.approx(
        rmse_scored * np.sqrt(n_scored / n_validation)
    )
    assert all(
        filter_rejected(workspace.read(name)).count() > 0
        for name in ("rating_lines", "gender_lines")
    )


def test_report_rmse_beats_mean_baseline(spark, sample_dir):
    ratings = run_job_sql(intake.rating_lines_ingest, sample_dir)

    assert (
        dating.recommender_report(spark, sample_dir).first().rmse
        < 0.75 * ratings.rating.std()
    )


def test_report_is_empty_for_an_unknown_seeker(spark, awkward_dir):
    assert dating.recommender_report(spark, awkward_dir, seeker=123_456).isEmpty()


def test_report_handles_extreme_rating_values(spark, awkward_dir, tmp_path):
    lines = [
        *read_frame(awkward_dir, "rating_lines").line_text,
        *(f"1,2,{value}" for value in BOUNDARY_INT_FIELDS * 3),
    ]
    genders = pq.read_table(f"{awkward_dir}/gender_lines.parquet")
    data_dir = write_tables(
        tmp_path, rating_lines=make_line_table({"a.dat": lines}), gender_lines=genders
    )

    report = dating.recommender_report(spark, data_dir).toPandas()

    assert len(report) == 10 and np.isfinite(report.to_numpy()).all()
    assert set(report.n_ratings) == {
        len(run_job_sql(intake.rating_lines_ingest, data_dir))
    }


def test_recommendations_reuse_saved_model_and_exclude_rated_profiles(
    spark, awkward_dir, out_dir
):
    users, profiles = factor_vectors(
        dating.rating_factors(spark, awkward_dir, out_dir=out_dir)
    )
    ratings = read_complete_ratings(awkward_dir)

    with patch.object(
        RatingMatrix, "factorize", side_effect=AssertionError("refitted")
    ):
        recommendations_df = dating.seeker_recommendations(
            spark, awkward_dir, model_dir=out_dir, exclude_rated=True
        )

    expected = []
    for request_id, user_id, pool in read_requests_with_pools(awkward_dir):
        if user_id in users:
            unrated_ids = (pool & profiles.keys()) - {
                user_id,
                *ratings[ratings.user_id == user_id].profile_id,
            }
            scores = {
                profile_id: users[user_id] @ profiles[profile_id]
                for profile_id in unrated_ids
            }
            expected += [
                (request_id, user_id, *entry, len(unrated_ids))
                for entry in top_ten(scores)
            ]
    assert_same_rows(recommendations_df.collect(), expected)


def test_audit_counts_each_matched_rating_once_despite_duplicate_predictions(
    spark, awkward_dir, as_if_huge
):
    _, validation = split_by_timestamp(read_complete_ratings(awkward_dir))
    raw_df = spark.read.parquet(f"{awkward_dir}/ratings.parquet")
    predictions_df = raw_df.where("user_id <> 2").selectExpr(
        "user_id", "profile_id", "pmod(profile_id, 9) AS predicted"
    )

    audit_df = dating.rating_prediction_audit(
        spark, awkward_dir, predictions=predictions_df
    )

    matched = validation[validation.user_id != 2]
    by_rating = (matched.profile_id % 9).groupby(matched.rating)
    expected = [
        (rating, len(group), group.mean(), np.sqrt(((group - rating) ** 2).mean()))
        for rating, group in by_rating
    ]
    assert_same_rows(audit_df.collect(), expected)


def test_factor_model_audit_mean_prediction_increases_with_rating(spark, sample_dir):
    audit = (
        dating.rating_prediction_audit(spark, sample_dir)
        .where("n_rows >= 200")
        .orderBy("rating")
        .toPandas()
    )

    assert len(audit) >= 8 and audit.mean_predicted.is_monotonic_increasing


def test_exposure_counts_recommendations_per_profile(
    spark, awkward_dir, out_dir, workspace
):
    exposure = dating.recommendation_exposure(
        spark, awkward_dir, out_dir=out_dir
    ).collect()

    recommendations = workspace.read("recommendations").toPandas()
    expected = [
        (
            profile_id,
            len(group),
            (group.rank_no == 1).sum(),
            len(group) / recommendations.user_id.nunique(),
        )
        for profile_id, group in recommendations.groupby("profile_id")
    ]
    assert_same_rows(exposure, expected)


def test_bucket_split_is_uniform_even_for_hot_keys(spark, data_dir, out_dir, workspace):
    bucketed = dating.ratings_bucket_split(spark, data_dir, out_dir=out_dir).toPandas()

    assert sorted(bucketed.rating_id) == sorted(
        read_complete_ratings(data_dir).rating_id
    )
    assert ((bucketed.split_name == "train") == (bucketed.bucket_no <= 6)).all()
    for subset in (
        bucketed,
        *(
            bucketed[bucketed[key] == bucketed[key].mode()[0]]
            for key in ("user_id", "profile_id")
        ),
    ):
        for bucket_no in range(1, 11):
            assert_binomial((subset.bucket_no == bucket_no).sum(), len(subset), 0.1)
    assert (
        workspace.read_json("split_sizes")
        == bucketed.split_name.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    ("job", "output", "n_unusable"),
    [
        (dating.profiles_upsert, "members", 1),
        (dating.ratings_upsert_latest, "current_ratings", 6),
    ],
)
def test_upsert_is_resumable_and_idempotent(
    spark, awkward_dir, out_dir, workspace, job, output, n_unusable
):
    with stopped_at(output, version=2):
        job(spark, awkward_dir, out_dir=out_dir)

    assert_matches_sql(job(spark, awkward_dir, out_dir=out_dir), job, awkward_dir)
    assert_matches_sql(job(spark, awkward_dir, out_dir=out_dir), job, awkward_dir)
    assert workspace.latest(f"{output}/parts").name == "v00000004"
    assert_matches_sql(
        job(spark, awkward_dir, out_dir=out_dir, n_batches=5), job, awkward_dir
    )
    assert BatchTable(workspace, "quarantine").read().count() == n_unusable


def test_late_arriving_records_do_not_overwrite_newer_records(
    spark, awkward_dir, out_dir, tmp_path
):
    changelog = pq.read_table(f"{awkward_dir}/profiles.parquet")
    is_new = pc.field("record_id") >= 70
    newer_dir = write_tables(tmp_path / "newer", profiles=changelog.filter(is_new))
    older_dir = write_tables(tmp_path / "older", profiles=changelog.filter(~is_new))

    dating.profiles_upsert(spark, newer_dir, out_dir=out_dir)
    merged_df = dating.profiles_upsert(spark, older_dir, out_dir=out_dir)

    assert_matches_sql(merged_df, dating.profiles_upsert, awkward_dir)


def test_incremental_upsert_reads_only_new_files(spark, tmp_path, out_dir, workspace):
    landing_dir = tmp_path / "profiles.parquet"
    invalid_row = (3, None, "F")
    write_tables(
        landing_dir,
        **{
            "first [1]": make_arrow_table(
                [(1, 7, "F"), (2, 8, "F"), invalid_row], PROFILE_COLUMNS
            )
        },
    )
    dating.profiles_upsert(spark, str(tmp_path), out_dir=out_dir)

    # Corrupt the processed file, preserving its size and mtime, so that any attempt to reread it fails.
    processed_file = landing_dir / "first [1].parquet"
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_tables(
        landing_dir,
        second=make_arrow_table([invalid_row, (4, 7, "M")], PROFILE_COLUMNS),
    )

    assert rows(dating.profiles_upsert(spark, str(tmp_path), out_dir=out_dir)) == [
        (7, "M", 4),
        (8, "F", 2),
    ]
    assert rows(BatchTable(workspace, "quarantine").read()) == [
        (None, "F", 3, "incomplete")
    ]


def test_batches_are_balanced_despite_outlier_id(spark, tmp_path, out_dir):
    changelog = make_arrow_table(
        [(record_id, record_id, "F") for record_id in [*range(89), 10**12]],
        PROFILE_COLUMNS,
    )

    dating.profiles_upsert(
        spark, write_tables(tmp_path, profiles=changelog), out_dir=out_dir
    )

    parts = [
        spark.read.parquet(f"{out_dir}/members/parts/v0000000{version}")
        for version in (1, 2, 3)
    ]
    assert [part.count() for part in parts] == [30, 30, 90]
