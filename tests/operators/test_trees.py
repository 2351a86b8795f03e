"""Tests for decision tree training, export and prediction."""

from collections import Counter

import pytest

from fitloom.operators.features import FeatureSet
from fitloom.operators.trees import (
    Node,
    Tree,
    find_best_splits,
    confusion_by_depth,
    fit_tree,
    load_tree,
    save_tree,
)
from fitloom.sources.tables import create_small_table
from tests.support import assert_same_rows, rows

ONE_FEATURE = FeatureSet("y", ("x",))


@pytest.mark.parametrize("risky", ["Yes", "No"])
def test_flag_split_becomes_threshold_for_either_positive_value(spark, risky):
    feature_set = FeatureSet("y", ("x", "a plan"), flags=("a plan",))
    df = spark.range(60).selectExpr(
        "id % 5 AS x", "if(id % 3 = 0, 'Yes', 'No') AS `a plan`"
    )
    examples = feature_set.examples(df.selectExpr("*", f"`a plan` = '{risky}' AS y"))

    tree = fit_tree(examples, feature_set, max_depth=2, classes=(0, 1))

    assert tree.split_depths() == {"a plan": [0]}
    assert examples.filter(tree.predict() == examples.label).count() == 60
    assert rows(examples.select("label", tree.positive_share()).distinct()) == [
        (0, 0.0),
        (1, 1.0),
    ]


def test_tree_predicts_original_labels_after_save_and_load(spark, workspace):
    examples = ONE_FEATURE.examples(
        spark.range(10).selectExpr("id AS x", "if(id < 3, -4, 250) AS y")
    )

    save_tree(workspace, "tree", fit_tree(examples, ONE_FEATURE, max_depth=3))

    assert rows(
        examples.select(load_tree(workspace, "tree").predict() == examples.y).distinct()
    ) == [(True,)]
    assert workspace.read_json("tree/shape") == {
        "n_nodes": 3,
        "depth": 1,
        "split_features": ["x"],
    }
    assert workspace.read_text("tree/rules").splitlines() == [
        "if x <= 2.5:",
        "    predict -4 (3 of 3 rows)",
        "else:",
        "    predict 250 (7 of 7 rows)",
    ]


def test_single_class_produces_root_only_tree(spark):
    examples = ONE_FEATURE.examples(spark.range(5).selectExpr("id AS x", "6 AS y"))

    tree = fit_tree(examples, ONE_FEATURE, max_depth=3)

    assert tree.nodes == {1: Node(1, prediction=6, n_rows=5, n_correct=5)}
    assert rows(examples.select(tree.predict()).distinct()) == [(6,)]


def test_rejects_label_outside_declared_classes(spark):
    examples = ONE_FEATURE.examples(spark.range(4).selectExpr("id AS x", "id AS y"))

    with pytest.raises(
        Exception, match=r"Label 3 is outside the declared classes \[0, 1, 2\]"
    ):
        fit_tree(examples, ONE_FEATURE, max_depth=3, classes=(0, 1, 2))


def test_truncated_deep_tree_matches_shallow_tree(spark):
    feature_set = FeatureSet("y", ("a", "b"))
    df = spark.range(900).selectExpr(
        "id % 30 AS a", "id div 30 AS b", "a * b + pmod(hash(id), 200) > 330 AS y"
    )
    examples = feature_set.examples(df)

    confusion_matrices = confusion_by_depth(
        fit_tree(examples, feature_set, 5, classes=(0, 1)), examples, [1, 2, 4]
    )

    for depth, confusion in confusion_matrices.items():
        shallow_tree = fit_tree(examples, feature_set, depth, classes=(0, 1))
        assert confusion == Counter(
            rows(examples.select("label", shallow_tree.predict()))
        )


def test_predict_supports_thousand_node_tree(spark):
    depth = 9
    splits = [
        Node(2**level + offset, "id", (2 * offset + 1) * 2 ** (depth - level - 1) - 1)
        for level in range(depth)
        for offset in range(2**level)
    ]
    tree = Tree(
        [
            *splits,
            *(Node(2**depth + value, prediction=value) for value in range(2**depth)),
        ]
    )

    assert rows(spark.range(2**depth).select("id", tree.predict())) == [
        (value, value) for value in range(2**depth)
    ]


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [Node(1)],
        [Node(1, "x", 0), Node(2, prediction=0)],
        [Node(1, prediction=0), Node(2, prediction=0)],
        [Node(1, prediction=0), Node(1, prediction=1)],
        [Node(1, "x"), Node(2, prediction=0), Node(3, prediction=1)],
    ],
)
def test_rejects_invalid_node_tables(nodes):
    with pytest.raises(ValueError, match="needs"):
        Tree(nodes)


def test_best_split_breaks_ties_by_lowest_threshold(spark):
    examples = create_small_table(
        spark,
        [(1, 5, 1), (2, 5, 0), (3, 5, 0), (4, 5, 1)],
        "x int, constant int, label int",
    )

    best_splits = find_best_splits(examples, ["x", "constant"]).collect()

    assert_same_rows(
        best_splits, [("x", 1.0, 1 / 6, 1, 3), ("constant", None, None, None, None)]
    )
