"""Statistics and mean-based predictions for a table of ``rating_id``, ``user_id``, ``profile_id`` and ``rating``.

A member has two sides: as a user they give ratings, and as a profile they receive them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from fitloom.operators.skew import join_lookups, join_aggregated, aggregate_in_shards
from fitloom.sources.scratch import materialize

USER, PROFILE = SIDES = ("user", "profile")
OTHER_SIDE = {USER: PROFILE, PROFILE: USER}
PAIR_COLUMNS = ("user_id", "profile_id")
RATING_COLUMNS = ("rating_id", *PAIR_COLUMNS, "rating")


def explode_by_side(ratings: DataFrame, *keep_columns: str) -> DataFrame:
    """Unpivot each rating into two rows with ``side`` and ``member_id``, so one aggregation covers both sides."""
    return ratings.unpivot(
        list(keep_columns),
        [col(f"{side}_id").alias(side) for side in SIDES],
        "side",
        "member_id",
    )


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating matrix's size, duplicate pair count, density and most rated profile.

    Ratings are aggregated by pair and then by member, so each step shuffles less data than the previous one.
    ``ratings`` is scanned more than once, so it should be materialized.
    """
    agg_exprs = [count("*").alias("n"), F.sum("rating").alias("rating_sum")]
    pair_stats = aggregate_in_shards(
        ratings, PAIR_COLUMNS, lambda df: df.groupBy(*PAIR_COLUMNS).agg(*agg_exprs)
    )
    member_stats = (
        explode_by_side(pair_stats, "n", "rating_sum")
        .groupBy("side", "member_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_pairs"),
            count_if(col("n") > 1).alias("n_repeated_pairs"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    profile_filter = f"FILTER (WHERE side = '{PROFILE}')"
    sum_columns = ("n_ratings", "n_pairs", "n_repeated_pairs", "rating_sum")
    return member_stats.selectExpr(
        *(f"count_if(side = '{side}') AS n_{side}s" for side in SIDES),
        *(
            f"coalesce(sum({name}) {profile_filter}, 0) AS {name}"
            for name in sum_columns
        ),
        f"min_by(struct(member_id, n_ratings), struct(-n_ratings, member_id)) {profile_filter} AS top",
    ).selectExpr(
        "n_ratings",
        "n_users",
        "n_profiles",
        "n_pairs",
        "n_repeated_pairs",
        "try_divide(n_pairs, double(n_users) * n_profiles) AS density",
        "try_divide(rating_sum, n_ratings) AS mean_rating",
        "top.member_id AS top_profile_id",
        "try_divide(top.n_ratings, n_ratings) AS top_profile_share",
    )


def count_raters(ratings: DataFrame) -> DataFrame:
    """Count the ratings (``n_rows``) and distinct users (``n_raters``) for each profile."""
    pair_counts = ratings.groupBy(*PAIR_COLUMNS).agg(count("*").alias("n_rows"))
    return pair_counts.groupBy("profile_id").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_raters")
    )


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join ratings with ``predicted`` values from any system on the user-profile pair, dropping unmatched rows.

    Duplicate predictions for a pair are averaged first, so a pair rated m times yields m rows rather than m squared.
    Both inputs are scanned more than once, so they should be materialized.
    """
    mean = avg("predicted").alias("predicted")
    joined = join_aggregated(
        ratings,
        predictions,
        PAIR_COLUMNS,
        lambda df: df.groupBy(*PAIR_COLUMNS).agg(mean),
    )
    return joined.select(*ratings.columns, "predicted")


@dataclass(frozen=True)
class MeanModel:
    """Baseline model: the global training mean, plus ``n_ratings`` and ``rating_sum`` by ``side`` and ``member_id``."""

    members: DataFrame
    global_mean: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> MeanModel:
        agg_exprs = [count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")]
        member_stats = materialize(
            explode_by_side(train_df, "rating")
            .groupBy("side", "member_id")
            .agg(*agg_exprs)
        )
        user_stats = member_stats.filter(col("side") == USER)
        return cls(
            member_stats,
            user_stats.selectExpr("sum(rating_sum) / sum(n_ratings)").first()[0],
        )

    def attach(self, ratings: DataFrame, how: str) -> DataFrame:
        """Join ratings with ``user_mean`` and ``profile_mean``. A ``left`` join yields null for unseen members."""
        mean_lookups = {
            f"{side}_id": self.members.filter(col("side") == side).selectExpr(
                f"member_id AS {side}_id", f"rating_sum / n_ratings AS {side}_mean"
            )
            for side in SIDES
        }
        return join_lookups(ratings, "rating_id", mean_lookups, how)

    def predictors(self) -> dict[str, Column]:
        """Return four prediction expressions over the output of :meth:`attach`; null where a mean is unknown."""
        mean = lit(self.global_mean).cast("double")
        user_mean = col("user_mean")
        profile_mean = col("profile_mean")
        return {
            "global": mean,
            USER: user_mean,
            PROFILE: profile_mean,
            "combined": user_mean + profile_mean - mean,
        }
