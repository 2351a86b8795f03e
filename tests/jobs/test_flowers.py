"""Tests for clustering jobs, checked against distances computed with NumPy."""

from unittest.mock import patch

import numpy as np
import pytest

from fitloom.operators.quarantine import filter_rejected
from fitloom.plans import flowers, intake
from fitloom.plans.flowers import fitting
from tests.support import (
    assert_matches_sql,
    filter_complete_points,
    run_job_sql,
    read_frame,
    squared_distances,
    stopped_at,
)


@pytest.fixture
def points(data_dir):
    return np.stack(
        filter_complete_points(read_frame(data_dir, "flowers"))
        .sort_values("point_id")
        .coords
    )


def scatter(points):
    return points.var(axis=0).sum() * len(points)


def test_report_computes_cluster_costs_from_raw_files(
    spark, data_dir, out_dir, workspace
):
    report = (
        flowers.cluster_report(spark, data_dir, out_dir=out_dir)
        .orderBy("cluster_id")
        .collect()
    )
    parsed = run_job_sql(intake.flower_lines_ingest, data_dir)
    points = np.stack(filter_complete_points(parsed).coords)
    centers = [list(row[1:5]) for row in report]
    sq_distances = squared_distances(points, centers)

    assert len(centers) == 3 and centers == sorted(centers) == workspace.read_json(
        "centers"
    )
    for row in report:
        cluster_sq_distances = sq_distances.min(axis=1)[
            sq_distances.argmin(axis=1) == row.cluster_id
        ]
        assert (row.n_points, row.n_total) == (len(cluster_sq_distances), len(points))
        assert (row.distance_sum, row.cost) == pytest.approx(
            (np.sqrt(cluster_sq_distances).sum(), cluster_sq_distances.sum())
        )
        assert row.holds_probe == (
            row.cluster_id
            == squared_distances([(5.1, 3.5, 1.4, 0.2)], centers).argmin()
        )
    assert sum(row.cost for row in report) <= 0.35 * scatter(points)
    incomplete_df = filter_rejected(workspace.read("flower_lines")).filter(
        "reason = 'incomplete'"
    )
    assert incomplete_df.count() == len(parsed) - len(points) > 0


def test_assignments_use_the_saved_centers(spark, data_dir, points, out_dir, workspace):
    assignments = (
        flowers.flower_cluster_assignments(spark, data_dir, out_dir=out_dir)
        .orderBy("point_id")
        .collect()
    )
    centers = workspace.read_json("centers")
    sq_distances = squared_distances(points, centers)

    assert len(centers) == 3 and centers == sorted(centers)
    assert [row.cluster_id for row in assignments] == sq_distances.argmin(
        axis=1
    ).tolist()
    assert all(row.center == centers[row.cluster_id] for row in assignments)
    assert [row.distance for row in assignments] == pytest.approx(
        np.sqrt(sq_distances.min(axis=1))
    )
    assert sq_distances.min(axis=1).sum() <= 0.35 * scatter(points)


def test_restarts_save_lowest_cost_run(spark, data_dir, points, out_dir, workspace):
    runs = (
        flowers.flower_cluster_restarts(spark, data_dir, out_dir=out_dir)
        .orderBy("run_no")
        .collect()
    )

    assert [run.run_no for run in runs] == list(range(1, 9))
    for run in runs:
        assert (
            run.n_points == len(points)
            and len(run.centers) == 3
            and run.centers == sorted(run.centers)
        )
        assert run.cost == pytest.approx(
            squared_distances(points, run.centers).min(axis=1).sum()
        )
        assert run.cost <= 0.35 * scatter(points)
    best = min(runs, key=lambda run: (run.cost, run.run_no))
    assert [run for run in runs if run.is_best] == [best]
    assert (
        best.cost <= 0.12 * scatter(points)
        and workspace.read_json("centers") == best.centers
    )


def test_sweep_compares_each_k_with_single_cluster_baseline(spark, data_dir, points):
    sweep = flowers.flower_cluster_count_sweep(spark, data_dir).orderBy("k").collect()

    assert (
        [row.k for row in sweep]
        == [len(row.centers) for row in sweep]
        == list(range(1, 9))
    )
    assert sweep[0].centers[0] == pytest.approx(points.mean(axis=0))
    for row in sweep:
        min_sq_distances = squared_distances(points, row.centers).min(axis=1)
        expected = (
            len(points),
            np.sqrt(min_sq_distances).sum(),
            min_sq_distances.sum(),
            min_sq_distances.sum() / scatter(points),
        )
        assert (
            row.n_points,
            row.distance_sum,
            row.cost,
            row.cost_share,
        ) == pytest.approx(expected)
    assert (
        max(row.cost_share for row in sweep[1:]) <= 0.35
        and sweep[-1].cost_share <= 0.12
    )


def test_refinement_resumes_from_last_checkpoint(spark, sample_dir, out_dir, workspace):
    with stopped_at("iterations/8"):
        flowers.flower_centers_refine(spark, sample_dir, out_dir=out_dir)

    with patch.object(
        fitting, "measure_clusters", wraps=fitting.measure_clusters
    ) as measure_clusters_spy:
        resumed_df = flowers.flower_centers_refine(spark, sample_dir, out_dir=out_dir)

    assert 1 <= measure_clusters_spy.call_count <= 3
    assert_matches_sql(resumed_df, flowers.flower_centers_refine, sample_dir)


def test_refinement_ignores_checkpoints_from_different_input(
    spark, sample_dir, awkward_dir, out_dir
):
    flowers.flower_centers_refine(spark, sample_dir, out_dir=out_dir, iterations=2)

    refined_df = flowers.flower_centers_refine(spark, awkward_dir, out_dir=out_dir)

    assert_matches_sql(refined_df, flowers.flower_centers_refine, awkward_dir)
