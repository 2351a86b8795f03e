"""Jobs that summarize, split and rank the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.text import format_ranking_line
from fitloom.operators.ordering import latest_by_key, top_k
from fitloom.operators.ratings import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    count_raters,
    summarize_matrix,
)
from fitloom.operators.sampling import bucket_no
from fitloom.plans.common import save_split
from fitloom.plans.dating import data
from fitloom.sources.tables import read_table
from fitloom.sources.workspace import Workspace


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix before factorization: member counts, repeated pairs, density and the top profile."""
    n_rows = read_table(spark, data_dir, "ratings").agg(count("*")).scalar()
    return summarize_matrix(data.materialize_ratings(spark, data_dir)).select(
        n_rows.alias("n_rows"), "*"
    )


def profile_rater_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raters of each profile, to show where recommendations rely on sparse data.

    The count is exact: most profiles have a few dozen raters, so a sketch would be larger than the ids themselves.
    """
    pairs = read_table(spark, data_dir, "ratings").filter(
        "user_id IS NOT NULL AND profile_id IS NOT NULL"
    )
    return count_raters(pairs).withColumnRenamed("n_raters", "est_raters")


def ratings_bucket_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the ratings to ten reproducible random buckets: six for training and four for validation.

    Writes both splits to ``ratings`` and reports ``split_sizes``.
    """
    split_name = when(
        col("bucket_no") <= data.N_TRAINING_BUCKETS, data.TRAIN
    ).otherwise(data.VALIDATION)
    bucketed = (
        data.read_ratings(spark, data_dir)
        .select(
            *RATING_COLUMNS,
            bucket_no("rating_id", data.N_BUCKETS, seed).alias("bucket_no")
        )
        .withColumn("split_name", split_name)
    )
    return save_split(
        Workspace(spark, out_dir), "ratings", bucketed, [data.TRAIN, data.VALIDATION]
    )


def user_top_rated(
    spark: SparkSession, data_dir: str, *, k: int = data.LIST_LENGTH
) -> DataFrame:
    """Return each user's ``k`` highest-rated profiles with numbered display lines, using the latest rating per pair."""
    latest = latest_by_key(
        data.read_raw_ratings(spark, data_dir), PAIR_COLUMNS, ["rated_at", "rating_id"]
    )
    top_rated = top_k(
        latest.select(*PAIR_COLUMNS, "rating"),
        k,
        [desc("rating"), "profile_id"],
        within=["user_id"],
    )
    display_line = format_ranking_line("rank_no", "profile_id").alias("display_line")
    return top_rated.select("user_id", "rank_no", "profile_id", "rating", display_line)
