"""Scoring subscribers with churn models."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.classifiers import fit_forest, score_forest
from fitloom.operators.metrics import threshold_metrics, binary_metrics
from fitloom.operators.trees import Node, Tree, load_tree, save_tree
from fitloom.plans.churn.training import (
    CHURNED,
    STAYED,
    TREE_DEPTH,
    fit_churn_tree,
    read_examples,
)
from fitloom.plans.common import report_metrics
from fitloom.plans.inputs import CHURN_FEATURE_SET
from fitloom.sources.tables import as_table, read_table, create_small_table
from fitloom.sources.workspace import Workspace

# Production model: predicts churn for high daytime usage, or for low usage with frequent service calls.
DEPLOYED_TREE = Tree(
    [
        Node(1, "service_calls", 3),
        Node(2, "day_minutes", 280),
        Node(3, "day_minutes", 175),
        Node(4, prediction=STAYED),
        Node(5, prediction=CHURNED),
        Node(6, prediction=CHURNED),
        Node(7, prediction=STAYED),
    ]
)

_CHURN_METRIC_NAMES = {"precision": "churn_precision", "recall": "churn_recall"}


def score_subscribers(subscribers: DataFrame, tree: Tree) -> DataFrame:
    """Add ``label``, ``scorable`` and, for scorable rows, ``churn_probability``. Supports streaming DataFrames."""
    encoded = CHURN_FEATURE_SET.encode(
        subscribers.withColumn(
            "scorable", CHURN_FEATURE_SET.is_scorable().eqNullSafe(True)
        )
    )
    return encoded.withColumn(
        "churn_probability", when(col("scorable"), tree.positive_share())
    )


def churn_batch_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_depth: int = TREE_DEPTH,
) -> DataFrame:
    """Train and save a churn tree, then reload it to score the final test set, keeping the true labels.

    Writes ``tree`` and ``scores``. Subscribers that cannot be scored are retained with a null score.
    """
    workspace = Workspace(spark, out_dir)
    save_tree(
        workspace, "tree", fit_churn_tree(read_examples(spark, data_dir), max_depth)
    )
    scored = score_subscribers(
        read_table(spark, data_dir, "subscribers_final"), load_tree(workspace, "tree")
    )
    prediction = (col("churn_probability") > 0.5).cast("int").alias("prediction")
    return workspace.write(
        "scores",
        scored.select("row_id", "label", "scorable", prediction, "churn_probability"),
    )


def churn_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    n_trees: int = 30,
    max_depth: int = 7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the scorable rows of the final test set with a random forest, and compare it with a single tree.

    Writes the ``forest``, the shallow ``tree`` and the ``scores``, and reports both models' ``final_set_metrics``.
    If ``model_dir`` is set to the ``out_dir`` of an earlier run, loads the models from there instead of training.
    """
    workspace = Workspace(spark, out_dir)
    model_store = Workspace(spark, model_dir) if model_dir else workspace
    if not model_dir:
        examples = read_examples(spark, data_dir)
        if examples.isEmpty():
            return create_small_table(
                spark,
                [],
                "row_id bigint, label int, churn_probability double, prediction int",
            )
        workspace.save_model(
            "forest", fit_forest(examples, CHURN_FEATURE_SET, n_trees, max_depth, seed)
        )
        save_tree(workspace, "tree", fit_churn_tree(examples, seed=seed))

    test_df = CHURN_FEATURE_SET.encode(
        read_table(spark, data_dir, "subscribers_final").filter(
            CHURN_FEATURE_SET.is_scorable()
        )
    )
    scored = score_forest(
        model_store.load_model("forest", RandomForestClassificationModel),
        test_df,
        CHURN_FEATURE_SET,
        ["row_id"],
    )
    columns = (
        "row_id",
        "label",
        "probability AS churn_probability",
        "int(probability > 0.5) AS prediction",
    )
    scores = workspace.write("scores", scored.selectExpr(*columns))
    predictions = {
        "forest": scores,
        "tree": test_df.withColumn(
            "prediction", load_tree(model_store, "tree").predict()
        ),
    }
    metrics = {
        name: binary_metrics(df).first().asDict() for name, df in predictions.items()
    }
    report_metrics(workspace, "final_set_metrics", metrics)
    return scores


def churn_alert_thresholds(
    spark: SparkSession, data_dir: str, *, max_depth: int = 4
) -> DataFrame:
    """Compute alert volume, precision and recall at every score threshold on the final test set.

    Rebalancing shifts the precision-recall trade-off by a fixed amount. This table instead lets a retention
    team choose the threshold that matches its call capacity.
    """
    tree = fit_churn_tree(read_examples(spark, data_dir), max_depth)
    test_df = CHURN_FEATURE_SET.examples(
        read_table(spark, data_dir, "subscribers_final")
    )
    return threshold_metrics(
        test_df.withColumn("score", tree.positive_share()), "score"
    ).withColumnsRenamed(_CHURN_METRIC_NAMES)


def churn_rule_scores(
    spark: SparkSession, data_dir: str, *, nodes: DataFrame | str | None = None
) -> DataFrame:
    """Apply exported rules to every subscriber without retraining.

    ``nodes`` is a node table, such as the output of :func:`churn_tree_nodes`, or the path to one. Defaults to
    the deployed tree.
    """
    tree = _tree(spark, nodes)
    return CHURN_FEATURE_SET.encode(read_table(spark, data_dir, "subscribers")).select(
        "row_id",
        tree.leaf_id().alias("leaf_id"),
        tree.predict().alias("prediction"),
        "label",
    )


def churn_metrics_by_state(
    spark: SparkSession, data_dir: str, *, nodes: DataFrame | str | None = None
) -> DataFrame:
    """Compute classification metrics per state on the final test set, using the deployed tree by default."""
    test_df = CHURN_FEATURE_SET.encode(read_table(spark, data_dir, "subscribers_final"))
    scored = test_df.withColumn("prediction", _tree(spark, nodes).predict()).dropna(
        subset=["label", "prediction"]
    )
    return binary_metrics(scored, by=["state_code"]).withColumnsRenamed(
        _CHURN_METRIC_NAMES
    )


def _tree(spark: SparkSession, nodes: DataFrame | str | None) -> Tree:
    return DEPLOYED_TREE if nodes is None else Tree.from_table(as_table(spark, nodes))
