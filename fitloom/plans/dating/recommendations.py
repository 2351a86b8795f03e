"""Jobs that generate and evaluate member recommendations.

Jobs that use the factor model fit it on all ratings, save it as ``factors`` and score with the saved copy. If
``model_dir`` is set to the ``out_dir`` of an earlier run, they load that run's model instead of fitting one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, expr

from fitloom.functions.numeric import all_finite
from fitloom.operators import recommend
from fitloom.operators.factorization import FactorModel, FactorSettings
from fitloom.operators.ordering import latest_by_key, top_k
from fitloom.operators.ranking import ranking_metrics
from fitloom.operators.ratings import PAIR_COLUMNS, PROFILE, USER
from fitloom.operators.search import find_top_k_matches
from fitloom.plans.common import report_metrics
from fitloom.plans.dating import data
from fitloom.sources.tables import as_table, read_table
from fitloom.sources.workspace import Workspace


def seeker_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates for scoring by pairing each request with every member whose current gender matches."""
    pairs = recommend.build_candidate_pairs(
        data.read_requests(spark, data_dir), data.read_members(spark, data_dir)
    )
    return pairs.select("request_id", *PAIR_COLUMNS)


def seeker_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    k: int = data.LIST_LENGTH,
    exclude_rated: bool = False,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Recommend to each seeker the top ``k`` members of the requested gender by predicted rating.

    Candidates include the seeker's own profile and profiles they have rated, unless ``exclude_rated`` is set.
    Writes ``recommendations``. Requests with no results are written to ``unanswered`` with a reason.
    """
    workspace = Workspace(spark, out_dir)
    model = _load_or_fit_model(workspace, data_dir, model_dir, settings)
    requests = data.read_requests(spark, data_dir)
    members = data.read_members(spark, data_dir)
    rated = data.read_raw_ratings(spark, data_dir) if exclude_rated else None
    recommendations = workspace.write(
        "recommendations", recommend.recommend(requests, members, model, k, rated)
    )
    workspace.write(
        "unanswered",
        recommend.find_unanswered_requests(requests, model, recommendations),
    )
    return recommendations


def mutual_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    k: int = data.LIST_LENGTH,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Recommend to each seeker the top ``k`` eligible members, using the predicted ratings in both directions."""
    model = _load_or_fit_model(Workspace(spark, out_dir), data_dir, model_dir, settings)
    return recommend.recommend_mutual(
        data.read_requests(spark, data_dir),
        data.read_members(spark, data_dir),
        model,
        k,
    )


def all_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    gender: str = "F",
    k: int = data.LIST_LENGTH,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Precompute each user's top ``k`` profiles of ``gender``, excluding their own profile and any they have rated.

    The search is exact. ``recommendations`` is written sorted by user, so each user's rows are in one file and
    a filter on ``user_id`` skips the other files.
    """
    workspace = Workspace(spark, out_dir)
    model = _load_or_fit_model(workspace, data_dir, model_dir, settings)
    users = model.vectors(USER)
    eligible = recommend.get_pool_members(data.read_members(spark, data_dir), gender)
    candidates = model.vectors(PROFILE).join(eligible, "profile_id", "left_semi")
    rated = data.read_raw_ratings(spark, data_dir).select(*PAIR_COLUMNS)
    excluded = rated.unionByName(users.selectExpr("user_id", "user_id AS profile_id"))
    recommendations = find_top_k_matches(users, candidates, excluded, model.rank, k)
    return workspace.write(
        "recommendations", recommendations.sortWithinPartitions("user_id", "rank_no")
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    lists: DataFrame | str | None = None,
) -> DataFrame:
    """Count how many users each profile is recommended to, to identify overexposed members.

    ``lists`` is the output of :func:`all_user_recommendations`, or its path. If omitted, that job runs first.
    """
    if lists is None:
        lists = all_user_recommendations(spark, data_dir, out_dir=out_dir)
    lists = as_table(spark, lists)
    n_users = lists.agg(expr("count_if(rank_no = 1)")).scalar()
    return (
        lists.groupBy("profile_id")
        .agg(count("*").alias("n_lists"), expr("count_if(rank_no = 1) AS n_first"))
        .withColumn("user_share", col("n_lists") / n_users)
    )


def recommendation_ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = data.LIST_LENGTH,
    liked_from: float = 7,
) -> DataFrame:
    """Compute per-user precision, recall and NDCG at ``k`` for the served predictions.

    Uses the latest prediction served for each pair. A profile is relevant if the user's latest validation rating
    of it is at least ``liked_from``. Writes ``list_quality`` and reports the averages over users as ``mean_quality``.
    """
    workspace = Workspace(spark, out_dir)
    served = (
        read_table(spark, data_dir, "served_predictions")
        .dropna(subset=PAIR_COLUMNS)
        .filter(all_finite(["predicted"]))
    )
    ranked = top_k(
        latest_by_key(served, PAIR_COLUMNS, ["prediction_id"]),
        k,
        [desc("predicted"), "profile_id"],
        ["user_id"],
    )
    validation = data.read_raw_ratings(spark, data_dir).filter(
        ~data.is_training_by_timestamp()
    )
    relevant = latest_by_key(
        validation, PAIR_COLUMNS, ["rated_at", "rating_id"]
    ).filter(col("rating") >= liked_from)

    user_metrics = workspace.write("list_quality", ranking_metrics(ranked, relevant, k))
    means = (
        avg(f"{metric}_at_{k}").alias(metric)
        for metric in ("precision", "recall", "ndcg")
    )
    report_metrics(workspace, "mean_quality", user_metrics.agg(*means).first().asDict())
    return user_metrics


def seeker_popular_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = data.LIST_LENGTH,
    min_ratings: int = 5,
) -> DataFrame:
    """Recommend the highest-rated eligible members that each seeker has not rated. Also covers cold-start seekers."""
    profile_stats = (
        data.read_ratings(spark, data_dir)
        .groupBy("profile_id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
        .filter(col("n_ratings") >= min_ratings)
    )
    members = data.read_members(spark, data_dir).join(profile_stats, "profile_id")
    requests = data.read_requests(spark, data_dir)
    rated = data.read_raw_ratings(spark, data_dir)
    return recommend.recommend_popular(requests, members, rated, k)


def _load_or_fit_model(
    workspace: Workspace, data_dir: str, model_dir: str | None, settings: FactorSettings
) -> FactorModel:
    if model_dir:
        return FactorModel.load(Workspace(workspace.spark, model_dir))
    return (
        data.materialize_rating_matrix(workspace.spark, data_dir)
        .factorize(settings)
        .save(workspace)
    )
