"""End-to-end wine job, from raw laboratory files to a model report."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.features import class_sizes
from fitloom.operators.metrics import accuracy, confusion_matrix
from fitloom.operators.quarantine import well_formed
from fitloom.operators.regression import fit_elastic_net
from fitloom.operators.sampling import is_held_out
from fitloom.operators.trees import Tree, fit_tree, save_tree
from fitloom.plans.common import build_profiling_steps
from fitloom.plans.inputs import WINE_FEATURE_SET, WINE_CSV
from fitloom.plans.intake.load import load_lines
from fitloom.plans.wine.grade_trees import TREE_DEPTH
from fitloom.plans.wine.linear import L1_SHARE, PENALTY, QUICK_ITERATIONS
from fitloom.plans.wine.prepare import TRAIN, TRAIN_FRACTION, with_split
from fitloom.session import run_concurrently
from fitloom.sources.workspace import Workspace


def wine_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
    raw_holdout: float = 0.2,
    max_depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Ingest the raw laboratory files and report how well the measurements predict a wine's grade.

    Returns one row with the weights of an iteration-capped elastic net, and the node count, depth and holdout
    accuracy of two decision trees. The ``indexed`` tree uses frequency-indexed grades and the same split as the
    regression; the ``raw`` tree uses grades in ascending order and a separate split.

    Also writes the typed and quarantined rows to ``wine_lines``; the ``schema``, ``column_summary`` and
    ``correlations`` of the well-formed rows, including incomplete ones; and the ``raw_tree`` with its rules,
    split features and ``confusion_matrix``.
    """
    workspace = Workspace(spark, out_dir)
    complete_df = load_lines(
        workspace, data_dir, "wine_lines", WINE_FEATURE_SET.is_complete()
    )
    wines_df = with_split(
        WINE_FEATURE_SET.encode(complete_df), "line_id", train_share, seed
    )
    is_train = col("split_name") == TRAIN
    is_raw_test = is_held_out("line_id", raw_holdout, seed)
    grades = list(class_sizes(wines_df, "label"))

    def fit_and_save_raw_tree() -> Tree:
        tree = fit_tree(
            wines_df.filter(~is_raw_test),
            WINE_FEATURE_SET,
            max_depth,
            classes=sorted(grades),
            seed=seed,
        )
        save_tree(workspace, "raw_tree", tree)
        predictions_df = wines_df.filter(is_raw_test).withColumn(
            "prediction", tree.predict()
        )
        workspace.write("raw_tree/confusion_matrix", confusion_matrix(predictions_df))
        return tree

    raw_tree, indexed_tree, regression_model, *_ = run_concurrently(
        spark,
        [
            fit_and_save_raw_tree,
            partial(
                fit_tree,
                wines_df.filter(is_train),
                WINE_FEATURE_SET,
                max_depth,
                classes=grades,
                seed=seed,
            ),
            partial(
                fit_elastic_net,
                wines_df.filter(is_train),
                WINE_FEATURE_SET,
                PENALTY,
                L1_SHARE,
                QUICK_ITERATIONS,
            ),
            *build_profiling_steps(
                workspace,
                well_formed(workspace.read("wine_lines")).select(*WINE_CSV.columns),
            ),
        ],
    )
    report_df = wines_df.agg(
        count("*").alias("n_rows"),
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_test"),
        lit(list(regression_model.weights.values())).alias("weights"),
        lit(regression_model.intercept).alias("intercept"),
        *_build_tree_metrics("indexed", indexed_tree, tested=~is_train),
        *_build_tree_metrics("raw", raw_tree, tested=is_raw_test),
    )
    return workspace.write("report", report_df)


def _build_tree_metrics(prefix: str, tree: Tree, tested: Column) -> list[Column]:
    return [
        lit(len(tree.nodes)).alias(f"{prefix}_nodes"),
        lit(tree.depth).alias(f"{prefix}_depth"),
        accuracy(tree.predict(), tested).alias(f"{prefix}_accuracy"),
    ]
