"""Incremental recommendation refresh from streams of ratings and profile updates."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fitloom.operators.factorization import (
    FactorModel,
    FactorSettings,
    RatingMatrix,
    fold_in,
)
from fitloom.operators.ratings import PROFILE, RATING_COLUMNS
from fitloom.operators.recommend import get_requester_ratings, recommend
from fitloom.plans.dating import data
from fitloom.plans.dating.stores import open_member_table
from fitloom.session import run_concurrently
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.scratch import materialize, scratch_scope
from fitloom.sources.workspace import Workspace
from fitloom.streaming.feeds import MIN_BATCHES, for_each_batch, read_table_stream
from fitloom.streaming.seen_ids import SeenIds


def stream_recommendation_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
    refit_growth: float = 1.5,
    refit_iterations: int = 3,
    k: int = data.LIST_LENGTH,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Refresh requesters' top-k recommendations from streamed ratings and profile updates, refitting as needed.

    Each batch appends its new ``ratings`` and upserts ``members``. After processing the backlog, whatever its size,
    a run commits and returns one version of ``recommendations``. The ``factors`` are refitted only when the rating
    count has grown ``refit_growth``-fold, warm-starting from the stored factors for ``refit_iterations``, so the total
    training cost is a small multiple of the last fit. Between refits, only the requesters' vectors are recomputed, so
    their latest ratings and all members' gender updates take effect immediately. ``batch_no`` and ``model_batch_no``
    indicate the freshness of the recommendations and the model.
    """
    workspace = Workspace(spark, out_dir)
    ratings = BatchTable(workspace, "ratings", combine=lambda df: df)
    members = open_member_table(workspace)
    seen = SeenIds(workspace, "seen_rating_ids", "rating_id")

    def ingest_batch(events: DataFrame, batch_id: int) -> None:
        rating_events = events.filter(isnotnull("rating_id")).select(*RATING_COLUMNS)
        profile_events = events.filter(isnotnull("record_id")).select(
            "profile_id", "gender", "record_id"
        )
        append_new_ratings = partial(
            seen.pass_on_new, batch_id, rating_events, partial(ratings.add, batch_id)
        )
        run_concurrently(
            spark, [append_new_ratings, partial(members.add, batch_id, profile_events)]
        )

    rating_stream = read_table_stream(
        workspace, data_dir, "ratings", min_batches
    ).filter(data.is_complete_rating())
    profile_stream = read_table_stream(
        workspace, data_dir, "profiles", min_batches
    ).filter(isnotnull("profile_id"))
    events = rating_stream.select(*RATING_COLUMNS).unionByName(
        profile_stream, allowMissingColumns=True
    )
    for_each_batch(workspace, events, ingest_batch)

    batch_no = ratings.next_batch_id()
    history = ratings.read()
    requests = data.read_requests(spark, data_dir)
    with scratch_scope(spark):
        n_ratings = history.count()
        model_version = workspace.latest("factors")
        n_fitted = model_version.manifest["n_ratings"] if model_version else 0
        if not model_version or n_ratings > refit_growth * n_fitted:
            initial_model = FactorModel.load(workspace) if n_fitted else None
            iterations = refit_iterations if initial_model else settings.iterations
            refitted = RatingMatrix(history).factorize(
                replace(settings, iterations=iterations), initial_model
            )
            refitted.save(workspace, batch_no=batch_no, n_ratings=n_ratings)
        model, model_batch_no = (
            FactorModel.load(workspace),
            workspace.require("factors").manifest["batch_no"],
        )
        if model_batch_no < batch_no:
            model = _refresh_requester_factors(
                model, requests, history, settings.penalty
            )

        recommendations = recommend(requests, data.as_members(members.read()), model, k)
        versioned = recommendations.selectExpr(
            "*", f"{batch_no}L AS batch_no", f"{model_batch_no}L AS model_batch_no"
        )
        return workspace.write("recommendations", versioned)


def _refresh_requester_factors(
    model: FactorModel, requests: DataFrame, ratings: DataFrame, penalty: float
) -> FactorModel:
    """Return a model with the existing profile factors and requester factors recomputed from all their ratings."""
    requester_ratings = materialize(get_requester_ratings(ratings, requests))
    profile_model = FactorModel(
        model.factors.filter(col("side") == PROFILE), model.rank
    )
    return profile_model.with_members(fold_in(requester_ratings, model, penalty))
