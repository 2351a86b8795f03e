"""Exploratory data analysis of the subscriber tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.correlation import correlation_matrix
from fitloom.operators.profiling import (
    columns_of_type,
    compare_distributions,
    count_by,
    summarize,
)
from fitloom.operators.sampling import sample_fraction
from fitloom.operators.trees import find_best_splits
from fitloom.plans.churn.prepare import SUBSCRIBER_TABLES, read_train_and_test_sets
from fitloom.plans.inputs import CHURN_FEATURE_SET
from fitloom.sources.tables import read_table


def subscribers_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of subscribers for exploratory analysis."""
    return sample_fraction(
        read_table(spark, data_dir, "subscribers"), "row_id", fraction, seed
    )


def churn_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over the finite values of each numeric subscriber column, one row per column."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return summarize(subscribers, columns_of_type(subscribers, exclude=["row_id"]))


def churn_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric subscriber columns over the full table."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return correlation_matrix(
        subscribers, columns_of_type(subscribers, exclude=["row_id"])
    )


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in the training and test sets, with the sampling fractions that balance the classes."""
    churn = col("churn")
    n_rows = col("n_rows")
    source_window = Window.partitionBy("source_table")
    n_labelled = when(churn.isNotNull(), n_rows)
    return count_by(
        read_train_and_test_sets(spark, data_dir), "source_table", "churn"
    ).select(
        "source_table",
        when(churn, "churned")
        .when(~churn, "stayed")
        .otherwise("unknown")
        .alias("outcome"),
        n_rows,
        (n_rows / F.sum(n_rows).over(source_window)).alias("share"),
        (F.min(n_labelled).over(source_window) / n_labelled).alias("keep_fraction"),
    )


def churn_final_set_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between the training set and the final test set.

    ``max_gap`` is the Kolmogorov-Smirnov statistic, the largest difference between the two cumulative
    distributions. When it is large, test metrics may not be representative of the training population.
    """
    train_df, test_df = (
        CHURN_FEATURE_SET.encode(read_table(spark, data_dir, name))
        for name in SUBSCRIBER_TABLES
    )
    return compare_distributions(
        train_df, test_df, CHURN_FEATURE_SET.features
    ).withColumnsRenamed(
        {
            "n_left": "n_train",
            "n_right": "n_final",
            "mean_left": "mean_train",
            "mean_right": "mean_final",
        }
    )


def churn_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature by its exact best split over all thresholds, which a binned tree only approximates."""
    return find_best_splits(
        CHURN_FEATURE_SET.examples(read_table(spark, data_dir, "subscribers")),
        CHURN_FEATURE_SET.features,
    )
