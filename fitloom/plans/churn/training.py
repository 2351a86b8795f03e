"""Training and inspecting churn decision trees."""

from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.sampling import bucket_no, in_stratified_sample
from fitloom.operators.trees import Tree, confusion_by_depth, fit_tree, save_tree
from fitloom.plans.inputs import CHURN_FEATURE_SET
from fitloom.session import run_concurrently
from fitloom.sources.tables import read_table, create_small_table
from fitloom.sources.workspace import Workspace

STAYED, CHURNED = 0, 1
TREE_DEPTH = 2

# Ratio of churners to non-churners in the subscriber base. Sampling non-churners at this rate balances the classes.
NON_CHURNER_FRACTION = 388 / 2278


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and encode the complete rows of the training set."""
    return CHURN_FEATURE_SET.examples(read_table(spark, data_dir, "subscribers"))


def fit_churn_tree(
    examples: DataFrame, max_depth: int = TREE_DEPTH, seed: int = DEFAULT_SEED
) -> Tree:
    return fit_tree(
        examples, CHURN_FEATURE_SET, max_depth, classes=(STAYED, CHURNED), seed=seed
    )


def in_balanced_sample(key: str, non_churner_fraction: float, seed: int) -> Column:
    """Return a filter that keeps all churners and a random fraction of non-churners."""
    return in_stratified_sample(
        key, "label", {STAYED: non_churner_fraction, CHURNED: 1.0}, seed
    )


def churn_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_depth: int = TREE_DEPTH,
) -> DataFrame:
    """Train the churn tree and export it as a portable table of rules.

    Writes the node table, the rules as text and the tree's shape under ``tree``.
    """
    nodes = save_tree(
        Workspace(spark, out_dir),
        "tree",
        fit_churn_tree(read_examples(spark, data_dir), max_depth),
    )
    n_churned = expr(
        f"if(prediction = {CHURNED}, n_correct, n_rows - n_correct) AS n_churned"
    )
    return nodes.filter("n_rows > 0").select(
        "node_id",
        "node_depth",
        "feature",
        "threshold",
        "n_rows",
        n_churned,
        "prediction",
    )


def churn_tree_split_features(
    spark: SparkSession, data_dir: str, *, max_depth: int = TREE_DEPTH
) -> DataFrame:
    """Return each feature's split count and minimum split depth in the churn tree."""
    depths = fit_churn_tree(read_examples(spark, data_dir), max_depth).split_depths()
    rows = [
        (
            name,
            index,
            len(depths.get(name, ())),
            min(depths.get(name, ()), default=None),
        )
        for index, name in enumerate(CHURN_FEATURE_SET.features)
    ]
    return create_small_table(
        spark, rows, "feature string, feature_index int, n_splits int, min_depth int"
    )


def churn_depth_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 3,
    max_depth: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the churn tree's depth by k-fold cross-validation, scoring every row once per depth.

    A shallow tree is a truncated deep tree, so one fit and one scoring pass per fold cover all depths.
    """
    examples = read_examples(spark, data_dir)
    fold_col = bucket_no("row_id", n_folds, seed)
    depths = range(1, max_depth + 1)

    def evaluate_fold(fold: int) -> dict[int, Counter]:
        tree = fit_churn_tree(examples.filter(fold_col != fold), max_depth, seed)
        return confusion_by_depth(tree, examples.filter(fold_col == fold), depths)

    fold_results = run_concurrently(
        spark, [partial(evaluate_fold, fold) for fold in range(1, n_folds + 1)]
    )
    rows = []
    for depth in depths:
        counts = sum((result[depth] for result in fold_results), Counter())
        tp = counts[CHURNED, CHURNED]
        fp = counts[STAYED, CHURNED]
        accuracy = (tp + counts[STAYED, STAYED]) / max(counts.total(), 1)
        rows.append(
            (depth, counts.total(), tp + counts[CHURNED, STAYED], tp, fp, accuracy)
        )
    best_row = max(rows, key=lambda row: row[-1])
    return create_small_table(
        spark,
        [(*row, row is best_row) for row in rows],
        "max_depth int, n_rows bigint, n_churned bigint, n_caught bigint, n_false_alarms bigint, "
        "accuracy double, is_best boolean",
    )
