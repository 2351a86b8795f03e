"""Cleaning, encoding and class balancing for the subscriber tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.correlation import drop_redundant, find_redundant
from fitloom.operators.features import class_sizes
from fitloom.operators.profiling import columns_of_type
from fitloom.operators.quarantine import filter_incomplete
from fitloom.operators.sampling import (
    compute_balancing_fractions,
    class_fraction,
    in_sample,
    in_stratified_sample,
    split_name,
)
from fitloom.plans.churn.training import NON_CHURNER_FRACTION
from fitloom.plans.common import report_metrics, union_named
from fitloom.plans.inputs import CHURN_FEATURE_SET
from fitloom.plans.intake.load import load_subscriber_lines
from fitloom.session import run_concurrently
from fitloom.sources.lines import with_row_keys
from fitloom.sources.tables import read_table
from fitloom.sources.workspace import Workspace

SUBSCRIBER_TABLES = ("subscribers", "subscribers_final")


def read_train_and_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and final test sets, tagging each row with its ``source_table``."""
    return union_named(
        {name: read_table(spark, data_dir, name) for name in SUBSCRIBER_TABLES},
        "source_table",
    )


def churn_value_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid value that excludes a subscriber row from training, with the reason."""
    return CHURN_FEATURE_SET.invalid_values(
        read_train_and_test_sets(spark, data_dir), keep=["source_table", "row_id"]
    )


def churn_drop_correlated(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = 0.95,
) -> DataFrame:
    """Find numeric columns highly correlated with an earlier column, and write ``subscribers`` without them."""
    workspace = Workspace(spark, out_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    numeric_cols = columns_of_type(subscribers, exclude=["row_id"])
    redundant = workspace.write(
        "redundant_columns",
        find_redundant(subscribers, numeric_cols, threshold).coalesce(1),
    )
    workspace.write("subscribers", drop_redundant(subscribers, redundant))
    return redundant


def churn_labelled_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Encode the training and test sets as a label and a vector of the 13 features.

    Writes ``labelled_features``, with the feature names in its column metadata and manifest. Incomplete rows
    are written to ``quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    subscribers = read_train_and_test_sets(spark, data_dir)
    metadata = {"feature_names": list(CHURN_FEATURE_SET.features)}
    features_df = CHURN_FEATURE_SET.examples(subscribers).select(
        "source_table",
        "row_id",
        col("label").cast("double"),
        CHURN_FEATURE_SET.vector().alias("features", metadata=metadata),
    )
    saved_df, _ = run_concurrently(
        spark,
        [
            lambda: workspace.write(
                "labelled_features",
                features_df,
                partition_by=["source_table"],
                **metadata,
            ),
            lambda: workspace.write(
                "quarantine",
                filter_incomplete(subscribers, CHURN_FEATURE_SET.is_complete()),
            ),
        ],
    )
    return saved_df.select(*features_df.columns)


def churn_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes by deterministically downsampling the majority class.

    Writes the sampled rows with all columns to ``balanced``, and reports ``class_sizes`` before and after.
    """
    workspace = Workspace(spark, out_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    class_counts = class_sizes(subscribers, "churn")
    fractions = compute_balancing_fractions(class_counts)
    balanced = workspace.write(
        "balanced",
        subscribers.filter(in_stratified_sample("row_id", "churn", fractions, seed)),
    )
    report_metrics(
        workspace,
        "class_sizes",
        {"before": class_counts, "after": class_sizes(balanced, "churn")},
    )
    return balanced.select(
        "row_id", "churn", class_fraction("churn", fractions).alias("keep_fraction")
    )


def keyless_sample_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    fraction: float = 0.1,
    train_fraction: float = 0.8,
    non_churner_fraction: float = NON_CHURNER_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample, split and rebalance subscriber files that have no key column.

    Each row is keyed by file name and position among that file's well-formed lines, so duplicate rows are sampled
    independently. Writes valid and quarantined rows to ``churn_lines``, and reports the ``sizes`` of all subsets.
    """
    workspace = Workspace(spark, out_dir)
    subscribers = load_subscriber_lines(workspace, data_dir).select(
        "line_id", "file_name", "day_minutes", "churn"
    )
    assignments = with_row_keys(subscribers).select(
        "file_name",
        "row_no",
        "day_minutes",
        "churn",
        in_sample("row_key", fraction, seed).alias("in_sample"),
        split_name(
            "row_key", {"train": train_fraction, "test": 1 - train_fraction}, seed
        ).alias("split_name"),
        in_stratified_sample(
            "row_key", "churn", {True: 1, False: non_churner_fraction}, seed
        ).alias("in_balanced"),
    )
    assignments = workspace.write("draws", assignments)
    subset_filters = {
        "sample": "in_sample",
        "train": "split_name = 'train'",
        "test": "split_name = 'test'",
        "churned": "churn",
        "stayed": "NOT churn",
        "balanced_churned": "in_balanced AND churn",
        "balanced_stayed": "in_balanced AND NOT churn",
    }
    sizes = assignments.agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in subset_filters.items()
        )
    )
    report_metrics(workspace, "sizes", sizes.first().asDict())
    return assignments
