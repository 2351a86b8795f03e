"""Mean-based baselines evaluated on the validation ratings, and cold-start coverage of the validation set."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from fitloom.operators.metrics import rating_errors
from fitloom.operators.ratings import PROFILE, RATING_COLUMNS, USER, MeanModel
from fitloom.plans.dating import data
from fitloom.session import run_concurrently
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import create_small_table

# Coverage status of a validation rating, keyed by (user seen in training, profile seen in training).
_STATUSES = {
    (True, True): "scorable",
    (False, True): "new_user",
    (True, False): "new_profile",
    (False, False): "both_new",
}


def rating_baseline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each validation rating as user mean + profile mean - global mean."""
    model, validation = _fit_means(spark, data_dir)
    return model.attach(validation, "inner").select(
        *RATING_COLUMNS, model.predictors()["combined"].alias("predicted")
    )


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of four mean-based baselines that a factor model should outperform."""
    model, validation = _fit_means(spark, data_dir)
    error_structs = [
        struct(lit(name).alias("baseline"), *rating_errors(predicted))
        for name, predicted in model.predictors().items()
    ]
    return (
        model.attach(validation, "left")
        .agg(array(*error_structs).alias("errors"))
        .select(inline("errors"))
    )


def ratings_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many validation ratings cannot be scored because the user or profile is unseen in training."""
    model, validation = _fit_means(spark, data_dir)
    status_cases = (
        when(
            (isnotnull("user_mean") == user_known)
            & (isnotnull("profile_mean") == profile_known),
            status,
        )
        for (user_known, profile_known), status in _STATUSES.items()
    )
    validation_counts = (
        model.attach(validation, "left")
        .groupBy(coalesce(*status_cases).alias("status"))
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("profile_id").alias("n_profiles"),
        )
    )
    training_counts = model.members.selectExpr(
        f"'{data.TRAIN}' AS status",
        f"sum(n_ratings) FILTER (WHERE side = '{USER}') AS n_ratings",
        f"count_if(side = '{USER}') AS n_users",
        f"count_if(side = '{PROFILE}') AS n_profiles",
    )
    statuses = create_small_table(
        spark,
        [[status] for status in (data.TRAIN, *_STATUSES.values())],
        "status string",
    )
    return statuses.join(
        training_counts.unionByName(validation_counts), "status", "left"
    ).fillna(0)


def _fit_means(spark: SparkSession, data_dir: str) -> tuple[MeanModel, DataFrame]:
    """Fit a mean model on the training ratings and return it with the validation ratings.

    Duplicates share a timestamp and fall in the same split, so each split can be deduplicated separately.
    """
    raw_ratings = data.read_raw_ratings(spark, data_dir)
    in_training = data.is_training_by_timestamp()
    training, validation = (
        data.deduplicate_ratings(raw_ratings.filter(in_split).select(*RATING_COLUMNS))
        for in_split in (in_training, ~in_training)
    )
    return tuple(
        run_concurrently(
            spark, [partial(MeanModel.fit, training), partial(materialize, validation)]
        )
    )
