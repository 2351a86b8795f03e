"""Tests for regression, clustering and evaluation metrics, using cases small enough to verify by hand."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, lit

from fitloom.operators.clustering import (
    ClusterFit,
    assign_clusters,
    fit_centers,
    measure_clusters,
    build_weighted_points,
)
from fitloom.operators.features import FeatureSet
from fitloom.operators.metrics import (
    class_metrics,
    confusion_matrix,
    rating_errors,
    binary_classification_report,
)
from fitloom.operators.regression import (
    LinearModel,
    fit_elastic_net_path,
    fit_elastic_net,
)
from fitloom.sources.tables import create_small_table
from tests.support import assert_same_rows, rows

THREE_FEATURES = FeatureSet("label", ("a", "b", "c"))


@pytest.fixture
def scored(spark):
    return create_small_table(
        spark,
        [(0, 0), (0, 0), (0, 0), (1, 0), (1, 1), (1, 2)],
        "label int, prediction int",
    )


def make_points(spark, *coords):
    return create_small_table(
        spark, [(point,) for point in coords], "coords array<double>"
    )


def test_elastic_net_path_matches_converged_spark_ml_model(spark):
    features = spark.range(500).selectExpr(
        "id", "id % 17 AS a", "a + id % 5 AS b", "id % 3 AS c"
    )
    train_df = features.selectExpr("*", "a - b / 2 + id % 2 AS label")

    (step,) = fit_elastic_net_path(train_df, THREE_FEATURES, [0.05], l1_share=0.8)

    spark_ml_model = fit_elastic_net(
        train_df, THREE_FEATURES, 0.05, l1_share=0.8, iterations=500
    )
    assert (
        step.model.weights == pytest.approx(spark_ml_model.weights, abs=1e-3)
        and step.model.weights["c"] == 0
    )
    assert step.model.intercept == pytest.approx(spark_ml_model.intercept, abs=1e-3)


def test_least_squares_handles_duplicate_and_constant_features(spark):
    train_df = spark.range(50).selectExpr(
        "id AS a", "id AS b", "0.1D AS c", "3 + 2 * id AS label"
    )

    (step,) = fit_elastic_net_path(train_df, THREE_FEATURES, [0], l1_share=0.8)

    weights = step.model.weights
    assert (
        weights["a"] + weights["b"],
        step.model.intercept,
        step.rmse,
    ) == pytest.approx((2, 3, 0), abs=1e-5)
    assert weights["c"] == 0


def test_constant_label_yields_intercept_only_model(spark):
    train_df = spark.range(50).selectExpr(
        "id AS a", "id % 3 AS b", "id % 7 AS c", "6 AS label"
    )

    for step in fit_elastic_net_path(train_df, THREE_FEATURES, [0, 0.3], l1_share=0.8):
        assert (step.model, step.objective, step.rmse) == (
            LinearModel(6, {"a": 0, "b": 0, "c": 0}),
            0,
            0,
        )


def test_measure_clusters_reports_both_costs_and_keeps_empty_cluster_center(spark):
    fits = measure_clusters(
        make_points(spark, [3, 4], [0, 2], [1], None), [(0, 0), (50, 50)]
    )

    assert fits == [
        ClusterFit([1.5, 3], n_points=2, distance_sum=7, cost=29),
        ClusterFit([50, 50]),
    ]


def test_equidistant_point_is_assigned_to_lowest_cluster_id(spark):
    assigned = assign_clusters(make_points(spark, [1, 0]), [(9, 9), (2, 0), (0, 0)])

    assert rows(assigned.select("cluster_id", "squared_distance")) == [(1, 1.0)]


def test_frequent_point_keeps_its_weight_without_duplicating_centers(spark):
    weighted_points = build_weighted_points(
        make_points(spark, *[[0, 0]] * 98, [0, 100], [100, 0]), 2
    )

    assert (
        fit_centers(weighted_points, 3)
        == fit_centers(weighted_points, 5)
        == [[0, 0], [0, 100], [100, 0]]
    )
    assert fit_centers(weighted_points, 1) == [[1, 1]]


def test_confusion_matrix_includes_class_seen_only_in_predictions(scored):
    assert [n_rows for _, _, n_rows in rows(confusion_matrix(scored))] == [
        3,
        0,
        0,
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    assert confusion_matrix(scored, classes=[0, 7]).count() == 16


def test_class_metrics_agree_with_spark_ml(scored):
    metrics = class_metrics(scored).orderBy("label").collect()

    assert_same_rows(
        metrics,
        [
            (0, 3, 4, 3, 0.75, 1, 2 / 3),
            (1, 3, 1, 1, 1, 1 / 3, 2 / 3),
            (2, 0, 1, 0, 0, 0, 2 / 3),
        ],
    )
    as_doubles = scored.selectExpr(
        "double(label) AS label", "double(prediction) AS prediction"
    )
    for name, value in {
        "precisionByLabel": metrics[0].class_precision,
        "accuracy": metrics[0].micro_f1,
    }.items():
        assert MulticlassClassificationEvaluator(metricName=name).evaluate(
            as_doubles
        ) == pytest.approx(value)


def test_binary_classification_report_evaluates_only_non_null_predictions(spark):
    df = create_small_table(
        spark,
        [(0, 0), (0, None), (1, 0), (1, None), (1, None)],
        "label int, prediction int",
    )

    report = binary_classification_report(df, n_rows=lit(True))

    assert rows(report) == [(0, 2, 1, 1, 0, 0.5, 1, 0.5), (1, 3, 1, 1, 0, 0, 0, 0.5)]


def test_null_predictions_lower_only_the_rmse_over_all_rows(spark):
    df = create_small_table(
        spark, [(1, 4), (5, 1), (2, None), (3, None)], "rating double, predicted double"
    )

    assert_same_rows(
        df.agg(*rating_errors(col("predicted"))).collect(), [(4, 2, 12.5**0.5, 2.5)]
    )
