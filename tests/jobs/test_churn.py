"""Tests for churn jobs that use model training or random sampling, and for persisted churn outputs."""

import pytest

from fitloom.operators.quarantine import filter_rejected
from fitloom.operators.trees import Node, Tree, load_tree
from fitloom.plans import churn, intake
from fitloom.plans.churn.training import NON_CHURNER_FRACTION
from fitloom.plans.inputs import CHURN_FEATURE_SET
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


def read_complete_lines(data_dir, file_prefix):
    lines = filter_complete_rows(
        run_job_sql(intake.churn_csv_ingest, data_dir), CHURN_FEATURE_SET
    )
    return lines[lines.file_name.str.startswith(file_prefix)]


def assert_metrics_match_counts(report):
    retained, churned = sorted(report, key=lambda row: row.label)
    assert (retained.label, churned.label) == (0, 1)
    for row, n_correct, n_predicted in [
        (retained, retained.predicted_0, retained.predicted_0 + churned.predicted_0),
        (churned, churned.predicted_1, retained.predicted_1 + churned.predicted_1),
    ]:
        assert row.n_test == row.predicted_0 + row.predicted_1
        assert row.class_precision == pytest.approx(n_correct / max(n_predicted, 1))
        assert row.class_recall == pytest.approx(n_correct / max(row.n_test, 1))
    accuracy = (retained.predicted_0 + churned.predicted_1) / (
        retained.n_test + churned.n_test
    )
    assert retained.accuracy == churned.accuracy == pytest.approx(accuracy)


def group_by_stage(report_df):
    report_rows = report_df.orderBy("label").collect()
    stages = [
        [row for row in report_rows if row.stage == stage]
        for stage in ("plain", "rebalanced")
    ]
    for stage in stages:
        assert_metrics_match_counts(stage)
    return stages


def test_report_evaluates_tree_on_holdout_and_saves_intermediate_outputs(
    spark, data_dir, out_dir, workspace
):
    report = (
        churn.churn_report(spark, data_dir, out_dir=out_dir).orderBy("label").collect()
    )
    training = read_complete_lines(data_dir, "train")

    assert_metrics_match_counts(report)
    for row in report:
        assert row.n_rows == (training.label == row.label).sum()
        assert_binomial(row.n_test, row.n_rows, 0.2)
    assert report[1].accuracy >= 0.82 and report[1].class_recall >= 0.1

    assert workspace.read("schema").count() == 20
    summary_df = workspace.read("column_summary")
    lines = run_job_sql(intake.churn_csv_ingest, data_dir)
    raw_training = lines[lines.file_name.str.startswith("train")]
    assert (
        rows(summary_df.selectExpr("n_values + n_missing"))
        == [(len(raw_training),)] * 16
    )
    assert all(
        row.n_missing == raw_training[row.column_name].isna().sum()
        for row in summary_df.collect()
    )
    assert summary_df.where("column_name = 'day_minutes'").first().n_missing > 0
    assert workspace.read("correlations").count() == 16 * 16
    prepared_df = workspace.read("prepared")
    assert prepared_df.columns == [
        "line_id",
        *CHURN_FEATURE_SET.features,
        "label",
        "file_set",
    ]
    assert prepared_df.where("file_set = 'final'").count() == len(
        read_complete_lines(data_dir, "final")
    )
    assert {
        row.reason for row in filter_rejected(workspace.read("churn_lines")).collect()
    } == {"malformed", "incomplete"}
    split_features = workspace.read_json("tree/shape")["split_features"]
    assert "service_calls" in split_features
    assert all(name in workspace.read_text("tree/rules") for name in split_features)


def test_rebalancing_keeps_all_churners_and_downsamples_non_churners(spark, data_dir):
    baseline, (retained, churned) = group_by_stage(
        churn.churn_rebalanced_report(spark, data_dir)
    )

    assert (
        [row.n_kept for row in baseline]
        == [row.n_rows for row in baseline]
        == [retained.n_rows, churned.n_rows]
    )
    assert churned.n_kept == churned.n_rows
    assert_binomial(retained.n_kept, retained.n_rows, NON_CHURNER_FRACTION)
    for row in (*baseline, retained, churned):
        assert_binomial(row.n_test, row.n_kept, 0.2)
    assert (
        baseline[0].accuracy >= 0.82
        and churned.accuracy >= 0.6
        and churned.class_recall >= 0.4
    )


def test_final_report_scores_every_complete_test_row(spark, data_dir):
    baseline, rebalanced = group_by_stage(
        churn.churn_final_test_report(spark, data_dir)
    )
    test_set = read_complete_lines(data_dir, "final")

    for row in (*baseline, *rebalanced):
        assert row.n_test == (test_set.label == row.label).sum()
    assert baseline[0].accuracy > (test_set.label == 0).mean()
    assert min(row.class_recall for row in rebalanced) >= 0.5


def test_exported_node_statistics_match_training_data(
    spark, data_dir, out_dir, workspace
):
    nodes = churn.churn_tree_nodes(spark, data_dir, out_dir=out_dir).collect()
    examples = filter_complete_rows(
        read_frame(data_dir, "subscribers"), CHURN_FEATURE_SET
    )
    rows_by_node = route_rows_to_nodes(examples, nodes)

    for node in nodes:
        labels = rows_by_node[node.node_id].label
        assert (node.n_rows, node.n_churned, node.prediction) == (
            len(labels),
            labels.sum(),
            labels.mean() > 0.5,
        )
    assert (
        gini_gain(rows_by_node)
        >= 0.8 * run_job_sql(churn.churn_best_splits, data_dir).gain.max()
    )
    n_correct = sum(
        max(node.n_churned, node.n_rows - node.n_churned)
        for node in nodes
        if node.feature is None
    )
    assert n_correct / len(examples) >= (examples.label == 0).mean() + 0.02
    shape = workspace.read_json("tree/shape")
    assert (shape["n_nodes"], shape["depth"]) == (len(nodes), 2)


def test_split_feature_indices_match_predictor_order(spark, sample_dir):
    features = {
        row.feature: row
        for row in churn.churn_tree_split_features(spark, sample_dir).collect()
    }

    assert len(features) == 13
    assert (
        features["day_minutes"].feature_index,
        features["service_calls"].feature_index,
    ) == (4, 12)
    assert [name for name, row in features.items() if row.min_depth == 0] in (
        ["service_calls"],
        ["day_minutes"],
    )
    assert (
        0
        < features["day_minutes"].n_splits
        <= sum(row.n_splits for row in features.values())
        <= 3
    )
    assert all(
        (row.min_depth is None) == (row.n_splits == 0) for row in features.values()
    )


def test_batch_scores_match_leaf_churn_rates_of_saved_tree(
    spark, data_dir, out_dir, workspace
):
    scores_df = churn.churn_batch_scores(spark, data_dir, out_dir=out_dir)
    nodes = load_tree(workspace, "tree").nodes.values()
    test_set = read_frame(data_dir, "subscribers_final")
    train_by_node = route_rows_to_nodes(
        filter_complete_rows(read_frame(data_dir, "subscribers"), CHURN_FEATURE_SET),
        nodes,
    )
    test_by_node = route_rows_to_nodes(
        filter_complete_rows(test_set.assign(churn=False), CHURN_FEATURE_SET), nodes
    )

    expected = {row_id: (False, None, None) for row_id in test_set.row_id}
    for leaf_id in (node.node_id for node in nodes if not node.children):
        churn_rate = train_by_node[leaf_id].label.mean()
        expected |= dict.fromkeys(
            test_by_node[leaf_id].row_id, (True, int(churn_rate > 0.5), churn_rate)
        )
    assert_same_rows(
        scores_df.drop("label").collect(),
        [(row_id, *score) for row_id, score in expected.items()],
    )
    labelled_scores = scores_df.dropna().toPandas()
    assert (labelled_scores.label == labelled_scores.prediction).mean() > (
        labelled_scores.label == 0
    ).mean()


def test_rule_scores_accept_custom_node_table(spark, awkward_dir, tmp_path):
    tree = Tree(
        [
            Node(1, "international_plan", 0.5),
            Node(2, prediction=1),
            Node(3, prediction=0),
        ]
    )
    tree.to_table(spark).select(
        "node_id", "feature", "threshold", "prediction"
    ).write.parquet(f"{tmp_path}/nodes")

    scores_df = churn.churn_rule_scores(spark, awkward_dir, nodes=f"{tmp_path}/nodes")

    expected_by_plan = {"No": (2, 1), "Yes": (3, 0)}
    subscribers = read_frame(awkward_dir, "subscribers").itertuples()
    expected = [
        (row.row_id, *expected_by_plan.get(row.international_plan, (None, None)))
        for row in subscribers
    ]
    assert_same_rows(scores_df.drop("label").collect(), expected)


def test_cross_validation_predicts_every_row_once_per_depth(spark, data_dir):
    cv_results = (
        churn.churn_depth_cross_validation(spark, data_dir)
        .orderBy("max_depth")
        .collect()
    )
    labels = filter_complete_rows(
        read_frame(data_dir, "subscribers"), CHURN_FEATURE_SET
    ).label

    assert [row.max_depth for row in cv_results] == [1, 2, 3, 4, 5, 6]
    for row in cv_results:
        assert (row.n_rows, row.n_churned) == (len(labels), labels.sum())
        assert row.accuracy == pytest.approx(
            1 - (row.n_churned - row.n_caught + row.n_false_alarms) / row.n_rows
        )
    best = max(cv_results, key=lambda row: (row.accuracy, -row.max_depth))
    assert [row for row in cv_results if row.is_best] == [best]
    assert best.accuracy >= 0.89 and best.accuracy > cv_results[0].accuracy


def test_stratified_sample_balances_the_classes(spark, data_dir, out_dir, workspace):
    sample = churn.churn_stratified_sample(spark, data_dir, out_dir=out_dir).toPandas()
    subscribers = read_frame(data_dir, "subscribers")
    input_counts = subscribers.churn.value_counts()
    sample_counts = sample.churn.value_counts()

    assert sample.row_id.is_unique and sample.churn.notna().all()
    for label, n_rows in input_counts.items():
        assert set(sample[sample.churn == label].keep_fraction) == {
            input_counts.min() / n_rows
        }
        assert_binomial(sample_counts[label], n_rows, input_counts.min() / n_rows)
    assert workspace.read("balanced").columns == list(subscribers.columns)
    assert workspace.read_json("class_sizes")["after"] == {
        "true": sample_counts[True],
        "false": sample_counts[False],
    }


def test_sample_returns_ten_percent_of_rows_unchanged(spark, sample_dir):
    subscribers_df = spark.read.parquet(f"{sample_dir}/subscribers.parquet")
    sample_df = churn.subscribers_sample(spark, sample_dir)

    assert sample_df.exceptAll(subscribers_df).isEmpty()
    for predicate in ("true", "churn", "NOT churn", "row_id <= 1500"):
        assert_binomial(
            sample_df.where(predicate).count(),
            subscribers_df.where(predicate).count(),
            0.1,
        )


def test_drop_correlated_removes_only_charge_columns(
    spark, sample_dir, out_dir, workspace
):
    churn.churn_drop_correlated(spark, sample_dir, out_dir=out_dir)

    subscribers = read_frame(sample_dir, "subscribers")
    output_df = workspace.read("subscribers")
    assert output_df.columns == [
        name for name in subscribers.columns if not name.endswith("_charge")
    ]
    assert output_df.count() == len(subscribers)


def test_every_subscriber_is_either_prepared_or_quarantined(
    spark, data_dir, out_dir, workspace
):
    prepared_df = churn.churn_labelled_features(spark, data_dir, out_dir=out_dir)

    expected, expected_quarantined = [], []
    for name in ("subscribers", "subscribers_final"):
        table = read_frame(data_dir, name)
        complete_rows = filter_complete_rows(table, CHURN_FEATURE_SET)
        vectors = complete_rows[list(CHURN_FEATURE_SET.features)].to_numpy().tolist()
        expected += [
            (name, *row)
            for row in zip(complete_rows.row_id, complete_rows.label, vectors)
        ]
        expected_quarantined += [
            (name, row_id)
            for row_id in sorted(set(table.row_id) - set(complete_rows.row_id))
        ]
    assert_same_rows(prepared_df.collect(), expected)
    assert (
        rows(workspace.read("quarantine").select("source_table", "row_id"))
        == expected_quarantined
    )
    assert workspace.read("labelled_features").schema["features"].metadata[
        "feature_names"
    ] == list(CHURN_FEATURE_SET.features)


def test_alert_threshold_metrics_match_batch_scores(spark, data_dir):
    thresholds = churn.churn_alert_thresholds(spark, data_dir, max_depth=4).collect()
    scores = churn.churn_batch_scores(spark, data_dir, max_depth=4).dropna().toPandas()

    expected = []
    for threshold in set(scores.churn_probability):
        flagged = scores[scores.churn_probability >= threshold].label
        metrics = (
            flagged.mean(),
            flagged.sum() / scores.label.sum(),
            flagged.mean() / scores.label.mean(),
        )
        expected.append((threshold, len(flagged), flagged.sum(), *metrics))
    assert_same_rows(thresholds, expected)
