"""Decision tree classifiers trained with Spark ML and stored as threshold rules.

The rules score rows with a single ``CASE`` expression. This needs no feature vector, reads only the split
columns, and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, fields, replace

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, min_by, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.names import quoted
from fitloom.functions.numeric import all_finite, double_sql
from fitloom.operators.features import FeatureSet, class_sizes
from fitloom.operators.ordering import running_totals
from fitloom.operators.profiling import count_by, with_column_names, stack_values
from fitloom.sources.tables import create_small_table
from fitloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

ROOT = 1

_NODE_SCHEMA = "node_id int, feature string, threshold double, prediction int, n_rows bigint, n_correct bigint, node_depth int"
_FLAG_THRESHOLD = 0.5
_GAIN_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Node:
    """A tree node. Node ``n`` routes rows with ``feature <= threshold`` to ``2n`` and the rest to ``2n + 1``.

    Leaves have no feature. ``n_rows`` counts the training rows at the node, and ``n_correct`` counts those
    whose label equals ``prediction``.
    """

    node_id: int
    feature: str | None = None
    threshold: float | None = None
    prediction: int | None = None
    n_rows: int = 0
    n_correct: int = 0

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    @property
    def children(self) -> tuple[int, ...]:
        return () if self.feature is None else (2 * self.node_id, 2 * self.node_id + 1)


class Tree:
    """A binary decision tree. Its column expressions return null if any split feature is not finite."""

    def __init__(self, nodes: Iterable[Node]):
        sorted_nodes = sorted(nodes, key=lambda node: node.node_id)
        if [node.node_id for node in sorted_nodes] != [
            ROOT,
            *(child for node in sorted_nodes for child in node.children),
        ]:
            raise ValueError(
                "A tree needs node 1, both children of every split and no other node"
            )
        for node in sorted_nodes:
            if (node.threshold if node.children else node.prediction) is None:
                raise ValueError(
                    f"Node {node.node_id} needs a {'threshold' if node.children else 'prediction'}"
                )
        self.nodes = {node.node_id: node for node in sorted_nodes}

    @classmethod
    def from_table(cls, nodes: DataFrame) -> Tree:
        """Build a tree from ``node_id``, ``feature``, ``threshold``, ``prediction`` and optional count columns."""
        node_columns = [
            field.name for field in fields(Node) if field.name in nodes.columns
        ]
        return cls(
            Node(**row.asDict()) for row in nodes.select(*node_columns).collect()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark,
            ((*astuple(node), node.depth) for node in self.nodes.values()),
            _NODE_SCHEMA,
        )

    @property
    def depth(self) -> int:
        return max(node.depth for node in self.nodes.values())

    def split_depths(self) -> dict[str, list[int]]:
        """Map each split feature to the depths of its splits, with features nearest the root first."""
        depths: dict[str, list[int]] = {}
        for node in self.nodes.values():
            if node.children:
                depths.setdefault(node.feature, []).append(node.depth)
        return depths

    def rules(self) -> str:
        """Format the tree as indented if/else text."""
        return "".join(f"{line}\n" for line in self._rule_lines(ROOT))

    def leaf_id(self) -> Column:
        return self._at_leaf(lambda leaf: str(leaf.node_id))

    def predict(self) -> Column:
        return self._at_leaf(lambda leaf: str(int(leaf.prediction)))

    def positive_share(self) -> Column:
        """Return the fraction of training rows with label 1 in each row's leaf. Assumes 0/1 labels."""

        def positive_rate_sql(leaf: Node) -> str:
            n_positive = (
                leaf.n_correct if leaf.prediction == 1 else leaf.n_rows - leaf.n_correct
            )
            return double_sql(
                n_positive / leaf.n_rows if leaf.n_rows else leaf.prediction
            )

        return self._at_leaf(positive_rate_sql)

    def _at_leaf(self, value_sql: Callable[[Node], str]) -> Column:
        def build_node_sql(node: Node) -> str:
            if not node.children:
                return value_sql(node)
            left_sql, right_sql = (
                build_node_sql(self.nodes[child]) for child in node.children
            )
            return f"if({quoted(node.feature)} <= {double_sql(node.threshold)}, {left_sql}, {right_sql})"

        return when(
            all_finite(self.split_depths()), expr(build_node_sql(self.nodes[ROOT]))
        )

    def _rule_lines(self, node_id: int) -> Iterator[str]:
        node = self.nodes[node_id]
        indent = "    " * node.depth
        if not node.children:
            yield f"{indent}predict {node.prediction} ({node.n_correct} of {node.n_rows} rows)"
            return
        left_id, right_id = node.children
        yield f"{indent}if {node.feature} <= {node.threshold}:"
        yield from self._rule_lines(left_id)
        yield f"{indent}else:"
        yield from self._rule_lines(right_id)


def fit_tree(
    examples: DataFrame,
    feature_set: FeatureSet,
    max_depth: int,
    classes: Sequence[int] | None = None,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
) -> Tree:
    """Fit a Gini decision tree on ``feature_set.examples(...)``, treating flags as binary categorical features.

    ``classes`` lists the allowed labels; any other label fails the job. If omitted, the observed labels are
    indexed by descending frequency. Ties within a leaf resolve to the earlier class. Predictions are always
    labels, not class indexes. Empty input produces a single-node tree that predicts the first class.
    """
    classes = list(class_sizes(examples, "label") if classes is None else classes)
    if not classes or examples.isEmpty():
        log.warning("There are no complete rows to learn %s from", feature_set.label)
        return Tree([Node(ROOT, prediction=classes[0] if classes else 0)])

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    indexed_label = (
        _class_index("label", classes)
        .cast("double")
        .alias("label", metadata=label_metadata)
    )
    train_df = feature_set.training_table(examples).select(indexed_label, "features")
    classifier = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    return Tree(_extract_nodes(classifier.fit(train_df), feature_set, classes))


def confusion_by_depth(
    tree: Tree, examples: DataFrame, depths: Iterable[int]
) -> dict[int, Counter]:
    """Count examples per ``(label, prediction)`` for the tree truncated at each depth.

    Splits are greedy, so a truncated tree predicts the same as one trained with that depth limit. Labels are
    counted per leaf in a single pass, and each leaf's ancestors are derived from its node ID.
    """
    leaf_counts = count_by(
        examples.withColumn("leaf_id", tree.leaf_id()), "leaf_id", "label"
    ).collect()
    counts_by_depth = {depth: Counter() for depth in depths}
    for depth, confusion in counts_by_depth.items():
        for leaf_id, label, n_rows in leaf_counts:
            ancestor_id = leaf_id >> max(tree.nodes[leaf_id].depth - depth, 0)
            confusion[label, tree.nodes[ancestor_id].prediction] += n_rows
    return counts_by_depth


def save_tree(workspace: Workspace, name: str, tree: Tree) -> DataFrame:
    """Write a tree's ``rules`` text, ``shape`` and ``nodes`` table, in that order, and return the table."""
    shape = {
        "n_nodes": len(tree.nodes),
        "depth": tree.depth,
        "split_features": list(tree.split_depths()),
    }
    log.info("Tree %s: %s", name, shape)
    workspace.write_text(f"{name}/rules", tree.rules())
    workspace.write_json(f"{name}/shape", shape)
    return workspace.write(f"{name}/nodes", tree.to_table(workspace.spark).coalesce(1))


def has_tree(workspace: Workspace, name: str) -> bool:
    return workspace.has(f"{name}/nodes")


def load_tree(workspace: Workspace, name: str) -> Tree:
    return Tree.from_table(workspace.read(f"{name}/nodes"))


def find_best_splits(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Search every value of each feature for the ``threshold`` with the highest Gini ``gain`` on 0/1 labels.

    Ties resolve to the lowest threshold. ``n_left`` counts rows at or below it and ``n_right`` rows above it.
    """
    value_counts = (
        stack_values(examples, features, keep=["label"])
        .groupBy("position", col("value").alias("threshold"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("positive"))
    )

    def weighted_gini_sql(n_rows: str, n_positive: str) -> str:
        return f"2D * ({n_positive}) * (1 - ({n_positive}) / ({n_rows}))"

    parent_impurity = weighted_gini_sql("total_n", "total_positive")
    left_impurity = weighted_gini_sql("running_n", "running_positive")
    right_impurity = weighted_gini_sql(
        "total_n - running_n", "total_positive - running_positive"
    )
    candidates = (
        running_totals(
            value_counts,
            order_by=["threshold"],
            amounts=["n", "positive"],
            within=["position"],
        )
        .filter("running_n < total_n")
        .selectExpr(
            "position",
            "threshold",
            f"({parent_impurity} - {left_impurity} - {right_impurity}) / total_n AS gain",
            "running_n AS n_left",
            "total_n - running_n AS n_right",
        )
    )
    max_gain_by_feature = candidates.groupBy("position").agg(
        F.max("gain").alias("best_gain")
    )
    best_splits = (
        candidates.join(broadcast(max_gain_by_feature), "position")
        .filter(col("gain") >= col("best_gain") - _GAIN_TOLERANCE)
        .groupBy("position")
        .agg(
            *(
                min_by(name, "threshold").alias(name)
                for name in ("threshold", "gain", "n_left", "n_right")
            )
        )
    )
    return with_column_names(best_splits, features).withColumnRenamed(
        "column_name", "feature"
    )


def _class_index(label_column: str, classes: Sequence[int]) -> Column:
    """Map each row's label to its index in ``classes``. An unknown label fails the job."""
    label_sql = quoted(label_column)
    branches = " ".join(
        f"WHEN {int(label)} THEN {index}" for index, label in enumerate(classes)
    )
    message = f"format_string('Label %s is outside the declared classes {list(classes)}', {label_sql})"
    return expr(f"CASE {label_sql} {branches} ELSE raise_error({message}) END")


def _extract_nodes(
    model: DecisionTreeClassificationModel,
    feature_set: FeatureSet,
    classes: Sequence[int],
) -> Iterator[Node]:
    """Yield nodes by traversing the JVM model, since the Python API exposes the structure only as debug text."""
    stack = [(ROOT, model._java_obj.rootNode())]
    while stack:
        node_id, java_node = stack.pop()
        class_counts = [round(count) for count in java_node.impurityStats().stats()]
        index = int(java_node.prediction())
        node = Node(
            node_id,
            prediction=classes[index],
            n_rows=sum(class_counts),
            n_correct=class_counts[index],
        )
        if java_node.numDescendants() > 0:
            split = java_node.split()
            children = [java_node.leftChild(), java_node.rightChild()]
            feature = feature_set.features[split.featureIndex()]
            is_flag = feature in feature_set.flags
            if is_flag and list(split.leftCategories()) == [1.0]:
                children.reverse()
            node = replace(
                node,
                feature=feature,
                threshold=_FLAG_THRESHOLD if is_flag else split.threshold(),
            )
            stack.extend(zip(node.children, children))
        yield node
