"""Jobs that recommend dating site members to each other based on their ratings."""

from fitloom.plans.dating.baselines import (
    rating_baseline_pairs,
    rating_baseline_rmse,
    ratings_split_coverage,
)
from fitloom.plans.dating.matrix import (
    profile_rater_estimates,
    rating_matrix_summary,
    ratings_bucket_split,
    user_top_rated,
)
from fitloom.plans.dating.models import (
    new_user_fold_in,
    rating_factors,
    rating_model_grid,
    rating_prediction_audit,
    rating_validation_scores,
)
from fitloom.plans.dating.recommendations import (
    all_user_recommendations,
    mutual_recommendations,
    recommendation_exposure,
    recommendation_ranking_quality,
    seeker_candidate_pairs,
    seeker_popular_fallback,
    seeker_recommendations,
)
from fitloom.plans.dating.reports import recommender_report
from fitloom.plans.dating.stores import profiles_upsert, ratings_upsert_latest

__all__ = [
    "all_user_recommendations",
    "mutual_recommendations",
    "new_user_fold_in",
    "profile_rater_estimates",
    "profiles_upsert",
    "rating_baseline_pairs",
    "rating_baseline_rmse",
    "rating_factors",
    "rating_matrix_summary",
    "rating_model_grid",
    "rating_prediction_audit",
    "rating_validation_scores",
    "ratings_bucket_split",
    "ratings_split_coverage",
    "ratings_upsert_latest",
    "recommendation_exposure",
    "recommendation_ranking_quality",
    "recommender_report",
    "seeker_candidate_pairs",
    "seeker_popular_fallback",
    "seeker_recommendations",
    "user_top_rated",
]
