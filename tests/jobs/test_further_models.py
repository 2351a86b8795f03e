"""Tests for the random forest, linear SVM, clustering in any dimension, and sampling of keyless files."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors

from fitloom.operators.quarantine import filter_rejected
from fitloom.plans import churn, flowers, intake, wine
from fitloom.plans.inputs import CHURN_FEATURE_SET, WINE_FEATURE_SET
from tests.awkward import make_line_table
from tests.support import (
    assert_binomial,
    filter_complete_rows,
    run_job_sql,
    read_frame,
    rows,
    squared_distances,
    write_tables,
)


def test_saved_forest_ranks_churners_higher_and_reports_tree_baseline(
    spark, sample_dir, out_dir, workspace
):
    scores = churn.churn_forest_scores(spark, sample_dir, out_dir=out_dir)

    scorable = filter_complete_rows(
        read_frame(sample_dir, "subscribers_final").assign(churn=False),
        CHURN_FEATURE_SET,
    )
    scored = scorable.drop(columns="label").merge(scores.toPandas(), validate="1:1")
    assert len(scored) == len(scorable) == scores.count()
    assert (scored.prediction == (scored.churn_probability > 0.5)).all()
    trees = workspace.load_model("forest", RandomForestClassificationModel).trees
    first_row = scored.iloc[0]
    tree_probs = [
        tree.predictProbability(
            Vectors.dense(list(first_row[list(CHURN_FEATURE_SET.features)]))
        )[1]
        for tree in trees
    ]
    assert len(trees) >= 20 and first_row.churn_probability == pytest.approx(
        np.mean(tree_probs)
    )

    labelled = scored.dropna(subset="label")
    score_diffs = np.subtract.outer(
        *(
            labelled.churn_probability[labelled.label == label].to_numpy()
            for label in (1, 0)
        )
    )
    accuracy = (labelled.label == labelled.prediction).mean()
    metrics = workspace.read_json("final_set_metrics")
    assert (
        np.heaviside(score_diffs, 0.5).mean() >= 0.83
        and accuracy > 1 - labelled.label.mean()
    )
    assert metrics.keys() == {"forest", "tree"} and metrics["forest"][
        "accuracy"
    ] == pytest.approx(accuracy)
    assert rows(
        churn.churn_forest_scores(spark, sample_dir, model_dir=out_dir)
    ) == rows(scores)


def test_svm_is_near_optimal_and_classifies_high_quality_wines(
    spark, sample_dir, out_dir, workspace
):
    scores = wine.wine_svm_scores(spark, sample_dir, out_dir=out_dir).toPandas()

    wines = (
        filter_complete_rows(read_frame(sample_dir, "wines"), WINE_FEATURE_SET)
        .drop(columns="label")
        .merge(scores, how="outer")
    )
    weights = pd.Series(dict(workspace.read("weights").collect()))
    feature_cols = list(WINE_FEATURE_SET.features)
    assert (wines.label == (wines.quality >= 7)).all() and (
        wines.prediction == (wines.margin > 0)
    ).all()
    assert np.allclose(
        wines.margin, wines[feature_cols] @ weights[feature_cols] + weights.intercept
    )
    train = wines[wines.split_name == "train"]
    test = wines[wines.split_name == "test"]
    assert_binomial(len(train), len(wines), 0.7)
    assert (
        workspace.read_json("test_metrics")["accuracy"]
        == (test.label == test.prediction).mean()
        >= 0.83
    )

    stddevs = train[feature_cols].std(ddof=0)
    signs = 2 * train.label.to_numpy() - 1
    signed_x = ((train[feature_cols] - train[feature_cols].mean()) / stddevs).assign(
        one=1
    ).to_numpy() * signs[:, None]
    beta, min_loss = np.zeros(12), np.inf
    for step in range(1, 3000):
        min_loss = min(
            min_loss,
            np.maximum(0, 1 - signed_x @ beta).mean() + 0.005 * beta[:-1] @ beta[:-1],
        )
        beta += (
            (
                (signed_x @ beta < 1) @ signed_x / len(signed_x)
                - 0.01 * np.append(beta[:-1], 0)
            )
            * 2
            / np.sqrt(step)
        )
    model_loss = (
        np.maximum(0, 1 - signs * train.margin).mean()
        + 0.005 * ((weights[feature_cols] * stddevs) ** 2).sum()
    )
    assert model_loss <= min_loss + 0.003


def test_points_are_clustered_separately_by_dimensionality(spark, data_dir, sample_dir):
    report = flowers.cluster_any_width_report(spark, data_dir).toPandas()

    points = run_job_sql(intake.flower_lines_ingest, data_dir)
    assert set(report.n_dims) == set(points.n_dims)
    for n_dims, clusters in report.sort_values("cluster_id").groupby("n_dims"):
        coords = np.stack(points.coords[points.n_dims == n_dims])
        centers = list(map(list, clusters.center))
        sq_distances = squared_distances(coords, centers)
        nearest = sq_distances.argmin(axis=1)
        costs = sq_distances.min(axis=1)
        assert centers == sorted(centers) and len(centers) == min(
            3, len(set(map(tuple, coords)))
        )
        assert (clusters.n_total == len(coords)).all()
        for name, values in {
            "n_points": None,
            "distance_sum": np.sqrt(costs),
            "cost": costs,
        }.items():
            assert list(clusters[name]) == pytest.approx(
                np.bincount(nearest, values, len(centers))
            )
        if data_dir == sample_dir and len(coords) >= 30:
            assert (
                costs.mean()
                <= (0.35 if n_dims == 4 else 0.6) * coords.var(axis=0).sum()
            )


def test_cluster_report_accepts_custom_axes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        flower_lines=make_line_table({"a.csv": ["0,0,a", "0,2,a", "9,9,b", "1,2,3,c"]}),
    )

    report = flowers.cluster_report(
        spark, input_dir, axes=["x", "y z"], k=2, probe=[8, 8]
    )

    assert rows(report.select("x", "y z", "n_points", "holds_probe")) == [
        (0, 1, 2, False),
        (9, 9, 1, True),
    ]


def test_keyless_rows_are_numbered_per_file_and_sampled_independently(
    spark, sample_dir, out_dir, workspace
):
    result = churn.keyless_sample_split(spark, sample_dir, out_dir=out_dir).toPandas()

    lines = run_job_sql(intake.churn_csv_ingest, sample_dir).sort_values(
        ["file_name", "line_id"]
    )
    result = result.sort_values(["file_name", "row_no"])
    assert list(result.row_no) == list(lines.groupby("file_name").cumcount() + 1)
    assert np.array_equal(result.day_minutes, lines.day_minutes, equal_nan=True)
    churned, retained = (
        result[result.churn.isin([outcome])] for outcome in (True, False)
    )
    assert (
        churned.in_balanced.all() and not result[result.churn.isna()].in_balanced.any()
    )
    assert_binomial(
        (result.in_sample & (result.split_name == "test")).sum(), len(result), 0.1 * 0.2
    )
    assert_binomial(
        (retained.in_balanced & (retained.split_name == "test")).sum(),
        len(retained),
        388 / 2278 * 0.2,
    )
    assert workspace.read_json("sizes")["sample"] == result.in_sample.sum()
    assert not filter_rejected(workspace.read("churn_lines")).isEmpty()


def test_keyless_sampling_depends_only_on_file_name_and_contents(spark, tmp_path):
    lines = ["OH,1,415,No,No,0,1,1,1,1,1,1,1,1,1,1,1,1,1,False"] * 2000
    shuffled = make_line_table({"a.csv": lines[:77], "b.csv": lines}).take(
        np.random.default_rng(1).permutation(2077)
    )
    single_file_df = churn.keyless_sample_split(
        spark,
        write_tables(tmp_path / "one", churn_lines=make_line_table({"b.csv": lines})),
    )

    multi_file_df = churn.keyless_sample_split(
        spark, write_tables(tmp_path / "two", churn_lines=shuffled)
    )

    assert rows(multi_file_df.where("file_name = 'b.csv'")) == rows(single_file_df)
    assert_binomial(single_file_df.where("in_sample").count(), 2000, 0.1)
