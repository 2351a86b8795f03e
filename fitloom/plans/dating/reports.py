"""End-to-end dating job, from raw input files to one seeker's recommendations."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.text import format_ranking_line
from fitloom.operators.factorization import FactorSettings, RatingMatrix
from fitloom.operators.metrics import rating_errors
from fitloom.operators.recommend import recommend
from fitloom.operators.sampling import bucket_no
from fitloom.plans.common import report_metrics
from fitloom.plans.dating import data
from fitloom.plans.intake.load import load_gender_lookup, load_lines
from fitloom.session import run_concurrently
from fitloom.sources.tables import create_small_table
from fitloom.sources.workspace import Workspace


def recommender_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    seeker: int = 1,
    gender: str = "F",
    k: int = data.LIST_LENGTH,
    seed: int = DEFAULT_SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Ingest the raw rating and gender files, fit and validate a model, and recommend matches for one seeker.

    Returns the ranked recommendations; each row also includes the 60/40 split sizes and the validation error.
    Writes both parsed inputs, their quarantined rows, ``factors`` and the numbered ``recommendations``.
    """
    workspace = Workspace(spark, out_dir)
    rating_lines, genders = run_concurrently(
        spark,
        [
            partial(load_lines, workspace, data_dir, "rating_lines"),
            partial(load_gender_lookup, workspace, data_dir),
        ],
    )
    ratings = rating_lines.withColumnRenamed("line_id", "rating_id")
    in_training = (
        bucket_no("rating_id", data.N_BUCKETS, seed) <= data.N_TRAINING_BUCKETS
    )
    training = RatingMatrix(ratings.filter(in_training))
    model = training.factorize(settings).save(workspace)

    def write_recommendations() -> DataFrame:
        request = create_small_table(
            spark,
            [(1, seeker, gender)],
            "request_id bigint, user_id bigint, pool string",
        )
        ranked = recommend(request, data.as_members(genders), model, k).select(
            "rank_no", "profile_id", "score"
        )
        return workspace.write(
            "recommendations",
            ranked.withColumn("line", format_ranking_line("rank_no", "profile_id")),
        )

    def evaluate_model() -> Row:
        scored = model.predict(ratings.filter(~in_training), keep_unscored=True)
        return scored.agg(*rating_errors(col("predicted"))).first()

    recommendations, errors = run_concurrently(
        spark, [write_recommendations, evaluate_model]
    )
    counts = {
        "n_ratings": training.n_ratings + errors.n_total,
        "n_train": training.n_ratings,
        "n_validation": errors.n_total,
        "n_scored": errors.n_scored,
    }
    metrics = {"rmse": errors.rmse, "rmse_all_rows": errors.rmse_all_rows}
    report_metrics(workspace, "validation", counts | metrics)
    return recommendations.orderBy("rank_no").select(
        "rank_no",
        "profile_id",
        "score",
        *(lit(value).cast("bigint").alias(name) for name, value in counts.items()),
        *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )
