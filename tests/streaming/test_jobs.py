"""Tests for streaming job outputs, and for recovery with identical results after a failure at any commit."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom import streaming
from fitloom.operators.quarantine import filter_rejected
from fitloom.operators.trees import load_tree
from fitloom.operators.upsert import open_latest_table
from fitloom.plans.churn.scoring import score_subscribers
from fitloom.plans.inputs import CHURN_FEATURE_SET
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.files import SharedPath
from fitloom.sources.scratch import get_shared_folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    filter_complete_points,
    read_complete_ratings,
    filter_complete_rows,
    factor_vectors,
    read_frame,
    read_requests_with_pools,
    solve_ridge,
    rows,
    squared_distances,
    stopped_at,
    top_ten,
    write_tables,
)


def write_landing_files(
    source_dir: str, landing_dir: Path, name: str, chunk_ids, n_chunks: int
) -> str:
    """Split a table into equal chunks and write the selected ones to its landing directory, one file per chunk."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    size = -(-len(table) // n_chunks)
    write_tables(
        landing_dir / f"{name}.parquet",
        **{f"piece{i:02}": table.slice(i * size, size) for i in chunk_ids},
    )
    return str(landing_dir)


def test_centers_update_incrementally_from_first_file(
    spark, awkward_dir, tmp_path, out_dir
):
    job = streaming.stream_flower_center_updates
    points = filter_complete_points(read_frame(awkward_dir, "flowers")).coords
    job(
        spark,
        write_landing_files(awkward_dir, tmp_path, "flowers", [0], 3),
        out_dir=out_dir,
    )

    clusters = job(
        spark,
        write_landing_files(awkward_dir, tmp_path, "flowers", [1, 2], 3),
        out_dir=out_dir,
    ).collect()

    assert sum(cluster.n_points for cluster in clusters) == len(points)
    assert sum(
        cluster.n_points * np.array(cluster[1:5]) for cluster in clusters
    ) == pytest.approx(points.sum())


def test_text_files_are_ingested_in_arrival_order(spark, tmp_path, out_dir, workspace):
    landing_dir = tmp_path / "gender_lines"
    landing_dir.mkdir()
    (landing_dir / "z.dat").write_text("1,F\n2,F\n3,U\n3,M\nx,F\n")
    assert rows(
        streaming.stream_gender_counts(spark, str(tmp_path), out_dir=out_dir)
    ) == [("F", 2), ("M", 1)]

    (landing_dir / "a.dat").write_text("003,F\n4,\n")
    assert rows(
        streaming.stream_gender_counts(spark, str(tmp_path), out_dir=out_dir)
    ) == [("", 1), ("F", 3)]
    lookup_df = open_latest_table(
        workspace, "gender_lookup", ["profile_id"], ["line_id"]
    ).read()
    assert rows(lookup_df.drop("line_id")) == [(1, "F"), (2, "F"), (3, "F"), (4, "")]


def test_rerun_ingests_new_files_and_deduplicates_redelivered_rows(
    spark, awkward_dir, tmp_path, out_dir
):
    job = streaming.stream_daily_rating_stats
    ratings = pq.read_table(f"{awkward_dir}/ratings.parquet")
    write_tables(tmp_path / "ratings.parquet", first=ratings.slice(0, 1200))
    job(spark, str(tmp_path), out_dir=out_dir)

    write_tables(tmp_path / "ratings.parquet", overlapping=ratings.slice(800))

    assert_matches_sql(job(spark, str(tmp_path), out_dir=out_dir), job, awkward_dir)


def test_alerts_match_batch_scores_from_saved_tree(spark, data_dir, out_dir, workspace):
    alerts_df = streaming.stream_churn_alerts(spark, data_dir, out_dir=out_dir)
    input_df = spark.read.parquet(f"{data_dir}/subscribers_final.parquet")

    batch_scores_df = score_subscribers(input_df, load_tree(workspace, "tree")).where(
        "scorable"
    )
    assert rows(alerts_df) == rows(
        batch_scores_df.selectExpr(
            "row_id", "churn_probability", "churn_probability > 0.5"
        )
    )
    assert alerts_df.count() == len(
        filter_complete_rows(
            read_frame(data_dir, "subscribers_final").assign(churn=False),
            CHURN_FEATURE_SET,
        )
    )
    quarantined_df = filter_rejected(spark.read.parquet(f"{out_dir}/alerts"))
    assert_same_rows(
        quarantined_df.select("record.*").collect(),
        input_df.join(alerts_df, "row_id", "left_anti").collect(),
    )


def test_alerts_meet_recall_and_false_positive_rate_thresholds(spark, sample_dir):
    alerts_pdf = streaming.stream_churn_alerts(spark, sample_dir).toPandas()

    alert_rates = (
        alerts_pdf.merge(read_frame(sample_dir, "subscribers_final"))
        .groupby("churn")
        .alert.mean()
    )
    assert alert_rates[True] >= 0.5 and alert_rates[False] <= 0.3


def test_alerts_reuse_saved_tree_after_restart(
    spark, awkward_dir, sample_dir, tmp_path, out_dir
):
    input_table = pq.read_table(f"{awkward_dir}/subscribers_final.parquet")
    write_tables(
        tmp_path, subscribers=pq.read_table(f"{awkward_dir}/subscribers.parquet")
    )
    write_tables(tmp_path / "subscribers_final.parquet", first=input_table.slice(0, 90))
    streaming.stream_churn_alerts(spark, str(tmp_path), out_dir=out_dir)

    write_tables(
        tmp_path, subscribers=pq.read_table(f"{sample_dir}/subscribers.parquet")
    )
    write_tables(tmp_path / "subscribers_final.parquet", second=input_table.slice(90))
    resumed_df = streaming.stream_churn_alerts(spark, str(tmp_path), out_dir=out_dir)

    assert rows(resumed_df) == rows(streaming.stream_churn_alerts(spark, awkward_dir))


def test_alerts_are_appended_exactly_once_after_mid_run_failure(
    spark, awkward_dir, tmp_path, out_dir
):
    job = streaming.stream_churn_alerts
    write_tables(
        tmp_path, subscribers=pq.read_table(f"{awkward_dir}/subscribers.parquet")
    )
    write_landing_files(awkward_dir, tmp_path, "subscribers_final", [0, 1], 3)
    # Deliberately corrupt the last file so that the job fails when it reads it.
    (tmp_path / "subscribers_final.parquet" / "piece02.parquet").write_text("cut off")
    with pytest.raises(Exception, match="piece02"):
        job(spark, str(tmp_path), out_dir=out_dir)
    assert not spark.read.parquet(f"{out_dir}/alerts").isEmpty()

    resumed_df = job(
        spark,
        write_landing_files(awkward_dir, tmp_path, "subscribers_final", [2], 3),
        out_dir=out_dir,
    )

    assert rows(resumed_df) == rows(job(spark, awkward_dir))


def test_centers_equal_mean_of_assigned_points(spark, data_dir, out_dir, workspace):
    with stopped_at("clusters", version=3):
        streaming.stream_flower_center_updates(spark, data_dir, out_dir=out_dir)
    clusters = streaming.stream_flower_center_updates(
        spark, data_dir, out_dir=out_dir
    ).collect()

    flowers_pdf = filter_complete_points(read_frame(data_dir, "flowers"))
    assignments_pdf = BatchTable(workspace, "assignments").read().toPandas()
    assert sorted(assignments_pdf.point_id) == sorted(flowers_pdf.point_id)
    assert workspace.read_json("clusters")["batch_id"] >= 2
    for cluster in clusters:
        cluster_pdf = flowers_pdf.merge(
            assignments_pdf[assignments_pdf.cluster_id == cluster.cluster_id]
        )
        assert (cluster.n_points, cluster.n_total) == (
            len(cluster_pdf),
            len(flowers_pdf),
        )
        assert cluster[1:5] == pytest.approx(np.stack(cluster_pdf.coords).mean(axis=0))
    points = np.stack(flowers_pdf.coords)
    cost = (
        squared_distances(points, [cluster[1:5] for cluster in clusters])
        .min(axis=1)
        .mean()
    )
    assert cost <= 0.12 * points.var(axis=0).sum()


def assert_recommendations_are_current(
    recommendations_df, data_dir, workspace, batch_no, model_batch_no
):
    ratings_pdf = read_complete_ratings(data_dir)
    assert BatchTable(workspace, "ratings").read().count() == len(ratings_pdf)
    users, profiles = factor_vectors(workspace.read("factors"))
    if model_batch_no < batch_no:
        matched_pdf = ratings_pdf[ratings_pdf.profile_id.isin(profiles)]
        users = {
            user_id: solve_ridge(group, profiles)
            for user_id, group in matched_pdf.groupby("user_id")
        }
    expected = []
    batch_numbers = (batch_no, model_batch_no)
    for request_id, user_id, candidates in read_requests_with_pools(data_dir):
        if user_id in users:
            scores = {
                profile_id: users[user_id] @ profiles[profile_id]
                for profile_id in candidates & profiles.keys()
            }
            expected += [
                (request_id, user_id, *match, len(scores), *batch_numbers)
                for match in top_ten(scores)
            ]
    assert_same_rows(recommendations_df.collect(), expected)


@pytest.mark.parametrize(
    ("output", "version"), [("ratings", 2), ("recommendations", 1)]
)
def test_recommendations_reflect_all_ratings_after_recovery(
    spark, awkward_dir, out_dir, workspace, output, version
):
    job = streaming.stream_recommendation_refresh
    with stopped_at(output, version):
        job(spark, awkward_dir, out_dir=out_dir)

    assert_recommendations_are_current(
        job(spark, awkward_dir, out_dir=out_dir), awkward_dir, workspace, 3, 3
    )
    assert workspace.latest("factors").name == "v00000001"


def test_refits_parts_and_scratch_stay_bounded_across_batches(
    spark, awkward_dir, tmp_path, out_dir, workspace
):
    write_tables(tmp_path, seekers=pq.read_table(f"{awkward_dir}/seekers.parquet"))
    write_landing_files(awkward_dir, tmp_path, "profiles", [0], 1)
    scratch_dir = SharedPath(spark, f"{get_shared_folder(spark)}/fitloom-scratch")
    scratch_before = scratch_dir.child_names()

    for chunk_ids in ([0], range(1, 9), range(9, 12)):
        landing_dir = write_landing_files(
            awkward_dir, tmp_path, "ratings", chunk_ids, 12
        )
        result_df = streaming.stream_recommendation_refresh(
            spark, landing_dir, out_dir=out_dir, min_batches=12
        )

    assert_recommendations_are_current(
        result_df, awkward_dir, workspace, batch_no=12, model_batch_no=9
    )
    assert workspace.latest("factors").name == "v00000002"
    assert len(workspace.latest("ratings/parts").manifest["older_parts"]) < 6
    assert scratch_dir.child_names() == scratch_before
