"""Exploratory analysis of the wine samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import DoubleType

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.correlation import correlation_matrix
from fitloom.operators.ordering import preview
from fitloom.operators.profiling import (
    STATISTICS,
    columns_of_type,
    quantile_edges,
    summarize_groups,
)
from fitloom.operators.sampling import sample_fraction
from fitloom.plans.inputs import WINE_FEATURE_SET
from fitloom.sources.tables import read_table


def wine_preview(spark: SparkSession, data_dir: str, *, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` samples without sorting or collecting the full table."""
    return preview(read_table(spark, data_dir, "wines"), "sample_id", n_rows)


def wine_summary_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature per grade, for ungraded wines and overall."""
    grade = when(col("overall"), "all").otherwise(
        coalesce(col("quality").cast("string"), lit("ungraded"))
    )
    summary_df = summarize_groups(
        read_table(spark, data_dir, "wines"), WINE_FEATURE_SET.features, "quality"
    )
    return summary_df.select(
        grade.alias("grade"), "column_name", "n_values", *STATISTICS
    )


def wine_sampled_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate feature correlations from a reproducible sample, reporting the sample size as ``n_sample``."""
    sample_df = sample_fraction(
        read_table(spark, data_dir, "wines"), "sample_id", fraction, seed
    )
    n_sample = sample_df.agg(count("*")).scalar().alias("n_sample")
    return correlation_matrix(sample_df, columns_of_type(sample_df, DoubleType)).select(
        "column_a", "column_b", n_sample, "r"
    )


def wine_feature_bins(
    spark: SparkSession, data_dir: str, *, n_bins: int = 32
) -> DataFrame:
    """Compute quantile bin edges for each feature, the candidate split thresholds for a decision tree."""
    return quantile_edges(
        read_table(spark, data_dir, "wines"), WINE_FEATURE_SET.features, n_bins
    )
