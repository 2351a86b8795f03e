"""End-to-end churn jobs, from raw input files to a model evaluation report.

All three jobs apply the same loading and preprocessing to the training and final test files, and quarantine
malformed lines and incomplete rows in ``churn_lines``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.metrics import binary_classification_report
from fitloom.operators.quarantine import well_formed
from fitloom.operators.sampling import is_held_out
from fitloom.operators.trees import Tree, save_tree
from fitloom.plans.churn.training import (
    NON_CHURNER_FRACTION,
    TREE_DEPTH,
    fit_churn_tree,
    in_balanced_sample,
)
from fitloom.plans.common import build_profiling_steps, union_named
from fitloom.plans.inputs import CHURN_FEATURE_SET, SUBSCRIBER_CSV
from fitloom.plans.intake.load import FINAL_FILES, TRAINING_FILES, load_subscriber_lines
from fitloom.session import run_concurrently
from fitloom.sources.workspace import Workspace


def churn_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    holdout: float = 0.2,
    max_depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a shallow churn tree from the raw subscriber files.

    Returns the confusion counts, precision, recall and accuracy on a holdout of the training files, one row
    per outcome. Also writes the training set's ``schema``, ``column_summary`` and ``correlations`` (computed
    before dropping incomplete rows), both sets as ``prepared``, and the ``tree`` with its rules and split features.
    """
    workspace = Workspace(spark, out_dir)
    subscribers = load_subscriber_lines(
        workspace, data_dir, CHURN_FEATURE_SET.is_complete()
    )
    raw_train_df = _filter_by_file_set(
        well_formed(workspace.read("churn_lines")), TRAINING_FILES
    )
    examples = _prepare_examples(_filter_by_file_set(subscribers, TRAINING_FILES))
    is_holdout = is_held_out("line_id", holdout, seed)
    tree, *_ = run_concurrently(
        spark,
        [
            partial(
                _train_tree,
                workspace,
                "tree",
                examples.filter(~is_holdout),
                max_depth,
                seed,
            ),
            *build_profiling_steps(
                workspace, raw_train_df.select(*SUBSCRIBER_CSV.columns)
            ),
            partial(
                workspace.write,
                "prepared",
                _prepare_examples(subscribers),
                partition_by=["file_set"],
            ),
        ],
    )
    scored = examples.withColumn("prediction", when(is_holdout, tree.predict()))
    return workspace.write(
        "report", binary_classification_report(scored, n_rows=lit(True))
    )


def churn_rebalanced_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    holdout: float = 0.2,
    non_churner_fraction: float = NON_CHURNER_FRACTION,
    max_depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the baseline churn tree with one trained after downsampling non-churners.

    Non-churners outnumber churners six to one, so the baseline has low churn recall. Each stage takes its
    holdout after sampling, so the rebalanced tree is evaluated on balanced data; see
    :func:`churn_final_test_report` to evaluate both trees on the original class distribution.
    """
    workspace = Workspace(spark, out_dir)
    examples = _prepare_examples(
        _filter_by_file_set(
            load_subscriber_lines(workspace, data_dir, CHURN_FEATURE_SET.is_complete()),
            TRAINING_FILES,
        )
    )
    is_holdout = is_held_out("line_id", holdout, seed)
    stage_filters = _build_stage_filters(non_churner_fraction, seed)
    trees = _train_stage_trees(
        workspace, examples.filter(~is_holdout), stage_filters, max_depth, seed
    )
    reports = {}
    for stage, stage_filter in stage_filters.items():
        scored = examples.withColumn(
            "prediction", when(stage_filter & is_holdout, trees[stage].predict())
        )
        reports[stage] = binary_classification_report(
            scored, n_rows=lit(True), n_kept=stage_filter
        )
    return workspace.write("report", union_named(reports, "stage"))


def churn_final_test_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    non_churner_fraction: float = NON_CHURNER_FRACTION,
    max_depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate the baseline and rebalanced churn trees on the unseen final test files."""
    workspace = Workspace(spark, out_dir)
    examples = _prepare_examples(
        load_subscriber_lines(workspace, data_dir, CHURN_FEATURE_SET.is_complete())
    )
    stage_filters = _build_stage_filters(non_churner_fraction, seed)
    trees = _train_stage_trees(
        workspace,
        _filter_by_file_set(examples, TRAINING_FILES),
        stage_filters,
        max_depth,
        seed,
    )
    test_df = _filter_by_file_set(examples, FINAL_FILES)
    reports = {
        stage: binary_classification_report(
            test_df.withColumn("prediction", tree.predict())
        )
        for stage, tree in trees.items()
    }
    return workspace.write("report", union_named(reports, "stage"))


def _filter_by_file_set(subscribers: DataFrame, file_set: str) -> DataFrame:
    return subscribers.filter(col("file_set") == file_set)


def _prepare_examples(subscribers: DataFrame) -> DataFrame:
    """Encode both plan flags and the label as numbers, and select the identifiers, features and label."""
    return CHURN_FEATURE_SET.encode(subscribers).select(
        "file_set", "line_id", *CHURN_FEATURE_SET.features, "label"
    )


def _build_stage_filters(non_churner_fraction: float, seed: int) -> dict[str, Column]:
    """Return the row filter for each stage."""
    return {
        "plain": lit(True),
        "rebalanced": in_balanced_sample("line_id", non_churner_fraction, seed),
    }


def _train_tree(
    workspace: Workspace, name: str, training: DataFrame, max_depth: int, seed: int
) -> Tree:
    tree = fit_churn_tree(training, max_depth, seed)
    save_tree(workspace, name, tree)
    return tree


def _train_stage_trees(
    workspace: Workspace,
    training: DataFrame,
    stage_filters: Mapping[str, Column],
    max_depth: int,
    seed: int,
) -> dict[str, Tree]:
    training_tasks = [
        partial(
            _train_tree,
            workspace,
            f"{stage}_tree",
            training.filter(stage_filter),
            max_depth,
            seed,
        )
        for stage, stage_filter in stage_filters.items()
    ]
    return dict(zip(stage_filters, run_concurrently(workspace.spark, training_tasks)))
