"""Shared readers and filters for the ratings, members and requests used by the dating jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, second

from fitloom.functions.numeric import all_finite
from fitloom.operators.factorization import RatingMatrix
from fitloom.operators.ordering import latest_by_key
from fitloom.operators.ratings import RATING_COLUMNS
from fitloom.operators.skew import aggregate_in_shards
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import read_table

TRAIN, VALIDATION = "train", "validation"
N_BUCKETS, N_TRAINING_BUCKETS = 10, 6
LIST_LENGTH = 10


def is_complete_rating() -> Column:
    """Return a predicate for rows with a non-null user, profile and timestamp, and a finite rating."""
    return expr(
        "user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL"
    ) & all_finite(["rating"])


def deduplicate_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Deduplicate by ``rating_id``. Redelivered rows are exact copies; a re-rated pair has a new id and is kept."""
    return aggregate_in_shards(
        raw_ratings, ["rating_id"], lambda df: df.dropDuplicates(["rating_id"])
    )


def read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete rows of ``ratings``, including duplicates."""
    return read_table(spark, data_dir, "ratings").filter(is_complete_rating())


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the complete ratings."""
    return deduplicate_ratings(read_raw_ratings(spark, data_dir))


def materialize_ratings(
    spark: SparkSession, data_dir: str, in_training: Column | None = None
) -> DataFrame:
    """Materialize the deduplicated ratings as a scratch table for reuse, with an optional ``in_training`` flag."""
    flag_columns = [] if in_training is None else [in_training.alias("in_training")]
    return materialize(
        deduplicate_ratings(
            read_raw_ratings(spark, data_dir).select(*RATING_COLUMNS, *flag_columns)
        )
    )


def materialize_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build a block matrix of the deduplicated ratings, for jobs that only fit on them and need no scratch table."""
    raw_ratings = read_raw_ratings(spark, data_dir).select(*RATING_COLUMNS)
    return RatingMatrix(deduplicate_ratings(raw_ratings), sized_by=raw_ratings)


def is_training_by_timestamp() -> Column:
    """Return the training predicate for a 60/40 train/validation split.

    The split uses the last digit of the seconds in ``rated_at``, so any other system can reproduce it.
    """
    return second("rated_at") % N_BUCKETS < N_TRAINING_BUCKETS


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each member's ``profile_id``, with the gender from their latest record as ``pool``."""
    profiles = read_table(spark, data_dir, "profiles").filter(
        col("profile_id").isNotNull()
    )
    return as_members(latest_by_key(profiles, ["profile_id"], ["record_id"]))


def as_members(genders: DataFrame) -> DataFrame:
    return genders.selectExpr("profile_id", "gender AS pool")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seekers' requests, with the requested gender as the candidate ``pool``."""
    return read_table(spark, data_dir, "seekers").selectExpr(
        "request_id", "user_id", "wanted_gender AS pool"
    )
