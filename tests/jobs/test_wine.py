"""Tests for wine jobs that involve model training or randomness, and for persisted wine job outputs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fitloom.plans import intake, wine
from fitloom.plans.inputs import WINE_FEATURE_SET
from tests.support import (
    assert_binomial,
    assert_same_rows,
    filter_complete_rows,
    gini_gain,
    run_job_sql,
    read_frame,
    rows,
    route_rows_to_nodes,
)

FEATURE_COLUMNS = list(WINE_FEATURE_SET.features)


@pytest.fixture
def wines(data_dir):
    return filter_complete_rows(
        read_frame(data_dir, "wines"), WINE_FEATURE_SET
    ).set_index("sample_id")


def assert_is_elastic_net_minimum(wines, weights, intercept, penalty):
    """Assert the KKT optimality conditions: the L1 subgradient cancels the gradient of the smooth terms."""
    x = wines[FEATURE_COLUMNS].to_numpy()
    y = wines.label.to_numpy()
    non_constant = np.ptp(x, axis=0) > 0
    assert not weights[~non_constant].any()
    residuals = y - x @ weights - intercept
    x = x[:, non_constant]
    weights = weights[non_constant]
    beta = weights * x.std(axis=0)
    neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(y) / x.std(
        axis=0
    ) - 0.2 * penalty / y.std() * beta
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    assert neg_gradient[beta != 0] == pytest.approx(
        0.8 * penalty * np.sign(beta[beta != 0]), abs=1e-9
    )
    assert (np.abs(neg_gradient[beta == 0]) <= 0.8 * penalty + 1e-9).all()


def compute_max_gini_gain(wines):
    splits = (
        wines[name] <= value
        for name in FEATURE_COLUMNS
        for value in np.unique(wines[name])[:-1]
    )
    labels = wines[["label"]]
    return max(
        gini_gain({1: labels, 2: labels[left_mask], 3: labels[~left_mask]})
        for left_mask in splits
    )


def test_quality_report_runs_end_to_end(spark, sample_dir, out_dir, workspace):
    (report,) = wine.wine_quality_report(spark, sample_dir, out_dir=out_dir).collect()

    assert report.n_rows == len(
        filter_complete_rows(
            run_job_sql(intake.wine_csv_ingest, sample_dir), WINE_FEATURE_SET
        )
    )
    assert report.n_train + report.n_test == report.n_rows
    assert_binomial(report.n_train, report.n_rows, 0.7)
    weights = dict(zip(FEATURE_COLUMNS, report.weights, strict=True))
    assert weights["alcohol"] > 0 > weights["volatile_acidity"]
    assert min(report.indexed_accuracy, report.raw_accuracy) >= 0.42
    assert max(report.indexed_depth, report.raw_depth) <= 3

    matrix = workspace.read("raw_tree/confusion_matrix").toPandas()
    assert_binomial(matrix.n_rows.sum(), report.n_rows, 0.2)
    assert report.raw_accuracy == pytest.approx(
        np.average(matrix.label == matrix.prediction, weights=matrix.n_rows)
    )
    assert workspace.read("raw_tree/nodes").count() == report.raw_nodes
    assert "alcohol" in workspace.read_json("raw_tree/shape")["split_features"]
    assert [
        workspace.read(name).count()
        for name in ("schema", "column_summary", "correlations")
    ] == [12, 12, 144]
    assert not workspace.read("column_summary").where("n_missing > 0").isEmpty()


def test_elastic_net_weights_minimize_objective(spark, data_dir, wines):
    coefs = dict(wine.wine_elastic_net_weights(spark, data_dir).collect())

    assert len(coefs) == 12
    assert_is_elastic_net_minimum(
        wines,
        np.array([coefs[name] for name in FEATURE_COLUMNS]),
        coefs["intercept"],
        0.3,
    )


def test_regularization_path_steps_are_optimal_and_report_metrics(
    spark, data_dir, wines
):
    steps = wine.wine_penalty_path(spark, data_dir).orderBy("step_no").collect()
    x = wines[FEATURE_COLUMNS].to_numpy()
    y = wines.label.to_numpy()

    assert [step.penalty for step in steps] == [0, 0.01, 0.03, 0.1, 0.3, 1]
    for step in steps:
        weights = np.array(step.weights)
        assert_is_elastic_net_minimum(wines, weights, step.intercept, step.penalty)
        beta = weights * x.std(axis=0)
        mse = np.mean((y - x @ weights - step.intercept) ** 2)
        assert step.rmse == pytest.approx(np.sqrt(mse))
        assert step.objective == pytest.approx(
            mse / 2
            + step.penalty * (0.8 * np.abs(beta).sum() + 0.1 / y.std() * beta @ beta)
        )
        assert step.n_nonzero == np.count_nonzero(weights)


def test_regression_scores_match_saved_weights(
    spark, data_dir, wines, out_dir, workspace
):
    scores = (
        wine.wine_regression_scores(spark, data_dir, out_dir=out_dir)
        .toPandas()
        .set_index("sample_id")
    )
    coefs = dict(workspace.read("weights").collect())

    expected = (
        wines[FEATURE_COLUMNS] @ np.array([coefs[name] for name in FEATURE_COLUMNS])
        + coefs["intercept"]
    )
    assert_same_rows(scores.predicted_quality.items(), expected.items())
    train, test = (scores[scores.split_name == name] for name in ("train", "test"))
    assert_binomial(len(train), len(train) + len(test), 0.7)
    assert train.predicted_quality.mean() == pytest.approx(
        train.quality.mean(), abs=1e-9
    )


def test_models_beat_chance_on_held_out_wines(spark, sample_dir):
    regression = (
        wine.wine_regression_scores(spark, sample_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    tree = (
        wine.wine_tree_predictions(spark, sample_dir)
        .where("split_name = 'test'")
        .toPandas()
    )

    assert (
        np.sqrt(((regression.predicted_quality - regression.quality) ** 2).mean())
        < 0.9 * regression.quality.std()
    )
    assert (tree.predicted_quality == tree.quality).mean() >= 0.44


def test_tree_predicts_majority_class_of_training_rows(spark, data_dir, wines):
    scores = wine.wine_tree_predictions(spark, data_dir).toPandas()

    assert sorted(scores.sample_id) == sorted(wines.index)
    for prediction, group in scores[scores.split_name == "train"].groupby(
        "predicted_quality", dropna=False
    ):
        assert prediction in group.quality.mode().tolist()


def test_exported_node_statistics_match_training_rows(spark, data_dir, wines):
    nodes = wine.wine_tree_nodes(spark, data_dir).collect()
    rows_by_node = route_rows_to_nodes(wines, nodes)

    for node in nodes:
        counts = rows_by_node[node.node_id].label.value_counts()
        assert (
            node.n_rows == counts.sum()
            and node.n_correct == counts[node.predicted_quality] == counts.max()
        )
        assert node.node_depth == int(np.log2(node.node_id)) <= 3
    assert gini_gain(rows_by_node) >= 0.8 * compute_max_gini_gain(wines)
    assert sum(node.n_correct for node in nodes if node.feature is None) >= 0.46 * len(
        wines
    )


def test_three_class_tree_returns_full_holdout_confusion_matrix(spark, sample_dir):
    matrix = wine.wine_three_class_tree(spark, sample_dir).toPandas()
    classes = (
        np.sign(
            filter_complete_rows(
                read_frame(sample_dir, "wines"), WINE_FEATURE_SET
            ).label
            - 6
        )
        + 1
    )

    assert sorted(zip(matrix.label, matrix.prediction)) == [
        (a, b) for a in range(3) for b in range(3)
    ]
    for label, group in matrix.groupby("label"):
        assert set(group.n_label_rows) == {(classes == label).sum()}
        assert_binomial(group.n_test.sum(), (classes == label).sum(), 0.2)
    assert np.average(matrix.label == matrix.prediction, weights=matrix.n_test) >= 0.52


def test_split_is_complete_disjoint_and_independent_of_label(
    spark, data_dir, out_dir, workspace
):
    split = wine.wine_train_test_split(spark, data_dir, out_dir=out_dir).toPandas()
    source_df = read_frame(data_dir, "wines")

    assert sorted(split.sample_id) == sorted(source_df.sample_id)
    for subset in (
        split,
        *(group for _, group in split.groupby("quality") if len(group) >= 100),
    ):
        assert_binomial((subset.split_name == "train").sum(), len(subset), 0.7)
    assert (
        workspace.read_json("split_sizes") == split.split_name.value_counts().to_dict()
    )
    assert workspace.read("wines").columns == [*source_df.columns, "split_name"]


def test_saved_pipeline_preserves_label_indices_on_subset(
    spark, data_dir, wines, out_dir, workspace
):
    prepared = wine.wine_indexed_features(spark, data_dir, out_dir=out_dir)

    counts = wines.label.value_counts()
    label_order = sorted(counts.index, key=lambda label: (-counts[label], str(label)))
    vectors = wines[FEATURE_COLUMNS].to_numpy().tolist()
    assert_same_rows(
        prepared.collect(),
        zip(wines.index, map(label_order.index, wines.label), vectors),
    )

    source_df = spark.read.parquet(f"{data_dir}/wines.parquet")
    subset_df = workspace.load_model("preparation", PipelineModel).transform(
        source_df.where("quality = 8")
    )
    assert rows(subset_df.select("label").distinct()) == [(label_order.index(8),)]
    assert workspace.read("quarantine").count() == source_df.count() - len(wines)


def test_bin_edges_are_approximate_quantiles(spark, data_dir):
    edges = wine.wine_feature_bins(spark, data_dir).orderBy("edge_no").toPandas()
    source_df = read_frame(data_dir, "wines")

    assert set(edges.column_name) == set(FEATURE_COLUMNS)
    for name, group in edges.groupby("column_name"):
        values = source_df[name][np.isfinite(source_df[name])]
        assert (
            group.edge_no.tolist() == list(range(1, 32))
            and group.edge.is_monotonic_increasing
        )
        assert group.edge.isin(values).all() and set(group.n_values) == {len(values)}
        for edge_no, edge in zip(group.edge_no, group.edge):
            assert (
                (values < edge).mean() - 0.005
                <= edge_no / 32
                <= (values <= edge).mean() + 0.005
            )


def test_sampled_correlations_approximate_full_table_correlations(spark, sample_dir):
    sampled = wine.wine_sampled_correlation(spark, sample_dir).toPandas()
    features = read_frame(sample_dir, "wines")[FEATURE_COLUMNS]

    (n_sample,) = set(sampled.n_sample)
    assert_binomial(n_sample, len(features), 0.1)
    errors = (
        sampled.pivot(index="column_a", columns="column_b", values="r")
        - features.where(np.isfinite(features)).corr()
    )
    assert (
        len(sampled) == 121
        and (errors.abs() <= 5 / np.sqrt(n_sample)).to_numpy().mean() >= 0.9
    )


def test_regression_errors_aggregate_test_scores_by_quality(spark, data_dir):
    errors = wine.wine_regression_errors(spark, data_dir).collect()
    scores = (
        wine.wine_regression_scores(spark, data_dir)
        .where("split_name = 'test'")
        .toPandas()
    )

    by_label = scores.groupby("quality").predicted_quality
    expected = [
        (label, len(preds), preds.mean(), np.sqrt(((preds - label) ** 2).mean()))
        for label, preds in by_label
    ]
    assert_same_rows(errors, expected)
