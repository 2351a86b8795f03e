"""Top-k recommendations for batches of requests.

A request has ``request_id``, ``user_id`` and the ``pool`` to recommend from. Members have ``profile_id`` and
the ``pool`` they belong to. Candidates are filtered by pool before ranking, because filtering afterwards
could leave fewer than k results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, desc, isnull, when

from fitloom.functions.vectors import dot
from fitloom.operators.factorization import FactorModel
from fitloom.operators.ordering import top_k
from fitloom.operators.ratings import PAIR_COLUMNS, PROFILE, USER
from fitloom.operators.skew import join_lookups, join_pools
from fitloom.sources.scratch import materialize


def get_pool_members(members: DataFrame, pool: str) -> DataFrame:
    """Return the ``profile_id`` of every member of the given pool."""
    return members.filter(col("pool") == pool).select("profile_id")


def build_candidate_pairs(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each request that has a non-null ``user_id`` with every member of its pool. Null pools match nothing."""
    return join_pools(
        requests.filter(col("user_id").isNotNull()), members, "pool", "profile_id"
    )


def get_requester_ratings(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ratings given by users who appear in ``requests``."""
    return join_lookups(
        ratings,
        "rating_id",
        {"user_id": requests.select("user_id").distinct()},
        "left_semi",
    )


def recommend(
    requests: DataFrame,
    members: DataFrame,
    model: FactorModel,
    k: int,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` members of each request's pool by predicted rating (``score``).

    If ``ratings`` is provided, exclude the user's own profile and the profiles they have already rated.
    """
    requesters = requests.join(model.vectors(USER), "user_id")
    candidates = members.join(model.vectors(PROFILE), "profile_id")
    excluded = None if ratings is None else _build_excluded_pairs(requests, ratings)
    return _select_top_k_per_request(
        requesters,
        candidates,
        excluded,
        k,
        score=dot("user_factors", "profile_factors", model.rank),
    )


def recommend_mutual(
    requests: DataFrame, members: DataFrame, model: FactorModel, k: int
) -> DataFrame:
    """Return each request's top ``k`` pool members by the lower of the two directional scores, excluding the user."""
    requester_lookup = {
        "member_id": requests.selectExpr("user_id AS member_id").distinct()
    }
    requester_model = FactorModel(
        join_lookups(model.factors, "side", requester_lookup, "left_semi"), model.rank
    )

    def join_factors(
        df: DataFrame, factor_model: FactorModel, key: str, role: str
    ) -> DataFrame:
        user_df = factor_model.vectors(USER)
        profile_df = factor_model.vectors(PROFILE)
        return df.join(user_df.toDF(key, f"{role}_taste"), key).join(
            profile_df.toDF(key, f"{role}_appeal"), key
        )

    return _select_top_k_per_request(
        join_factors(requests, requester_model, "user_id", "seeker"),
        join_factors(members, model, "profile_id", "candidate"),
        _build_self_pairs(requests).distinct(),
        k,
        seeker_score=dot("seeker_taste", "candidate_appeal", model.rank),
        candidate_score=dot("candidate_taste", "seeker_appeal", model.rank),
    )


def recommend_popular(
    requests: DataFrame, members: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each request's ``k`` highest-rated pool members, excluding the user and the pairs in ``ratings``.

    ``members`` must also have ``n_ratings`` and ``mean_rating``. Means are compared at nine decimal places so that
    summation order does not affect the ranking. Ties are broken by higher rating count, then by lower id.
    """
    pairs = build_candidate_pairs(
        requests, members.withColumn("merit", F.round("mean_rating", 9))
    )
    sort_order = [desc("merit"), desc("n_ratings"), "profile_id"]
    eligible_pairs = pairs.join(
        _build_excluded_pairs(requests, ratings), list(PAIR_COLUMNS), "left_anti"
    )
    top_matches = top_k(eligible_pairs, k, sort_order, within=["request_id"])
    return top_matches.select(
        "request_id", "user_id", "rank_no", "profile_id", "n_ratings", "mean_rating"
    )


def find_unanswered_requests(
    requests: DataFrame, model: FactorModel, recommendations: DataFrame
) -> DataFrame:
    """Return requests without results, with a ``reason`` of ``no_user``, ``unknown_user`` or ``no_candidates``."""
    reason = (
        when(isnull("user_id"), "no_user")
        .when(isnull("known"), "unknown_user")
        .otherwise("no_candidates")
    )
    known_users = (
        model.vectors(USER)
        .join(requests, "user_id", "left_semi")
        .selectExpr("user_id", "true AS known")
    )
    return (
        requests.join(recommendations, "request_id", "left_anti")
        .join(known_users, "user_id", "left")
        .select(*requests.columns, reason.alias("reason"))
    )


def _build_self_pairs(requests: DataFrame) -> DataFrame:
    return requests.selectExpr("user_id", "user_id AS profile_id")


def _build_excluded_pairs(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pair each requester with their own profile and every profile they rated, without duplicates."""
    return (
        get_requester_ratings(ratings, requests)
        .select(*PAIR_COLUMNS)
        .union(_build_self_pairs(requests))
        .distinct()
    )


def _select_top_k_per_request(
    requesters: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    k: int,
    **scores: Column,
) -> DataFrame:
    """Return each request's top ``k`` candidates by the minimum of ``scores``, breaking ties by lower id.

    Also adds ``n_candidates``, computed as the pool size minus the request's distinct ``excluded`` pairs to avoid
    generating the pairs twice. Counting reads only candidate ids, so candidate vectors are read once and are not
    materialized.
    """
    requesters = materialize(requesters)
    pairs = build_candidate_pairs(requesters, candidates)
    partial_counts = requesters.join(candidates.groupBy("pool").count(), "pool").select(
        "request_id", "count"
    )
    if excluded is not None:
        pairs = pairs.join(excluded, list(PAIR_COLUMNS), "left_anti")
        excluded_in_pool = requesters.join(excluded, "user_id").join(
            candidates, ["profile_id", "pool"], "left_semi"
        )
        partial_counts = partial_counts.union(
            excluded_in_pool.selectExpr("request_id", "-1L")
        )

    scored = pairs.select(
        "request_id",
        *PAIR_COLUMNS,
        *(score.alias(name) for name, score in scores.items()),
    )
    top_matches = top_k(
        scored,
        k,
        [array_min(array(*scores)).desc(), "profile_id"],
        within=["request_id"],
    )
    candidate_counts = partial_counts.groupBy("request_id").agg(
        F.sum("count").alias("n_candidates")
    )
    return top_matches.join(candidate_counts, "request_id").select(
        "request_id", "user_id", "rank_no", "profile_id", *scores, "n_candidates"
    )
