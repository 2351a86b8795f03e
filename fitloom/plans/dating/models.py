"""Jobs that fit, validate and extend the factor model. Use ``FactorModel.load`` to load the saved models."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fitloom.operators.factorization import (
    FactorModel,
    FactorSettings,
    RatingMatrix,
    fold_in,
)
from fitloom.operators.metrics import errors_by_value, rating_errors
from fitloom.operators.parcels import small_batches
from fitloom.operators.profiling import table_fingerprint
from fitloom.operators.ratings import RATING_COLUMNS, USER, join_predictions
from fitloom.operators.skew import join_lookups
from fitloom.plans.common import report_metrics
from fitloom.plans.dating import data
from fitloom.session import run_concurrently
from fitloom.sources.scratch import materialize, scratch_scope
from fitloom.sources.tables import as_table, create_small_table
from fitloom.sources.workspace import Workspace


def rating_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Factorize all ratings and write a latent factor vector for every user and profile to ``factors``."""
    model = RatingMatrix(data.materialize_ratings(spark, data_dir)).factorize(settings)
    return model.save(Workspace(spark, out_dir)).factors


def rating_validation_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit a model on the training split and return predicted and actual ratings for the validation split.

    Writes ``factors`` and ``scores``, and reports ``validation_error``. Ratings with an unseen user or profile
    are counted in that report but not returned.
    """
    workspace = Workspace(spark, out_dir)
    ratings = data.materialize_ratings(spark, data_dir, data.is_training_by_timestamp())
    model = (
        RatingMatrix(ratings.filter("in_training")).factorize(settings).save(workspace)
    )
    validation = RatingMatrix(
        ratings.filter("NOT in_training"), held_out=True, carry=["rating_id"]
    )
    with small_batches(spark):
        scores = workspace.write(
            "scores", model.predict(validation, keep_unscored=True)
        )
    report_metrics(
        workspace,
        "validation_error",
        scores.agg(*rating_errors(col("predicted"))).first().asDict(),
    )
    return scores.filter(col("predicted").isNotNull())


def rating_prediction_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    predictions: DataFrame | str | None = None,
) -> DataFrame:
    """Evaluate predictions against the validation ratings, grouped by actual rating value.

    ``predictions`` is a DataFrame or table path with ``user_id``, ``profile_id`` and ``predicted``, such as a
    serving log. It defaults to the output of :func:`rating_validation_scores`. A low overall error can hide that
    the highest ratings, which recommendations depend on, have the largest errors.
    """
    if predictions is None:
        predictions = rating_validation_scores(spark, data_dir, out_dir=out_dir)
    raw_validation = data.read_raw_ratings(spark, data_dir).filter(
        ~data.is_training_by_timestamp()
    )
    validation = materialize(
        data.deduplicate_ratings(raw_validation.select(*RATING_COLUMNS))
    )
    return errors_by_value(
        join_predictions(validation, as_table(spark, predictions)),
        "rating",
        "predicted",
    )


def rating_model_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    ranks: Sequence[int] = (4, 8),
    penalties: Sequence[float] = (0.01, 0.1, 1.0),
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Grid search over rank and penalty, and save the model with the lowest validation RMSE as ``factors``.

    Each trial checkpoints its model and result under ``trials`` as it finishes. A rerun with the same ``out_dir``
    fits only the trials that are missing, or whose ratings or settings have changed.
    """
    workspace = Workspace(spark, out_dir)
    ratings = data.materialize_ratings(spark, data_dir, data.is_training_by_timestamp())
    fingerprint, n_validation = ratings.agg(
        table_fingerprint(), expr("count_if(NOT in_training)")
    ).first()
    training = RatingMatrix(ratings.filter("in_training"))
    validation = RatingMatrix(ratings.filter("NOT in_training"), held_out=True)
    grid = (
        replace(settings, rank=rank, penalty=float(penalty))
        for rank, penalty in product(ranks, penalties)
    )
    trials = dict(enumerate(grid, 1))

    def run_trial(trial_no: int) -> list:
        model = training.factorize(trials[trial_no]).save(
            workspace, f"trials/{trial_no}/factors"
        )
        with scratch_scope(spark), small_batches(spark):
            return _evaluate_trial(model, training, validation)

    tasks = [
        partial(
            workspace.resume,
            f"trials/{trial_no}/result",
            [fingerprint, asdict(trial)],
            partial(run_trial, trial_no),
        )
        for trial_no, trial in trials.items()
    ]
    results = dict(zip(trials, run_concurrently(spark, tasks, at_once=3)))
    validation_errors = {
        trial_no: error
        for trial_no, (*_, error) in results.items()
        if error is not None
    }
    best_trial_no = min(validation_errors, key=validation_errors.get, default=None)
    if best_trial_no is not None:
        FactorModel.load(workspace, f"trials/{best_trial_no}/factors").save(workspace)
    rows = [
        (
            trial_no,
            trial.rank,
            trial.penalty,
            training.n_ratings,
            n_validation,
            *results[trial_no],
            trial_no == best_trial_no,
        )
        for trial_no, trial in trials.items()
    ]
    return create_small_table(
        spark,
        rows,
        "trial_no int, n_factors int, penalty double, n_train bigint, n_validation bigint, n_scored bigint, "
        "train_rmse double, validation_rmse double, is_best boolean",
    )


def new_user_fold_in(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    fitted_before: str = "2025-06-01",
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fold in users first seen after the training cutoff, computing factors from their ratings without refitting.

    Saves the model fitted on the earlier ratings as ``factors``, writes ``new_users``, and then publishes a second
    version of ``factors`` that contains both.
    """
    workspace = Workspace(spark, out_dir)
    ratings = data.materialize_ratings(
        spark, data_dir, col("rated_at") < lit(fitted_before).cast("timestamp_ntz")
    )
    model = (
        RatingMatrix(ratings.filter("in_training")).factorize(settings).save(workspace)
    )

    known_users = {"user_id": model.vectors(USER).select("user_id")}
    new_user_ratings = materialize(
        join_lookups(
            ratings.filter("NOT in_training"), "rating_id", known_users, "left_anti"
        )
    )
    new_users = workspace.write(
        "new_users", fold_in(new_user_ratings, model, settings.penalty)
    )
    model.with_members(new_users).save(workspace)
    return new_users.selectExpr("member_id AS user_id", "n_ratings", "factors", "rmse")


def _evaluate_trial(
    model: FactorModel, training: RatingMatrix, validation: RatingMatrix
) -> list:
    """Return the number of scored validation ratings, the training RMSE and the validation RMSE."""
    (_, train_rmse), (n_scored, validation_rmse) = (
        model.predict(matrix)
        .selectExpr("count(*)", "sqrt(avg(pow(predicted - rating, 2)))")
        .first()
        for matrix in (training, validation)
    )
    return [n_scored, train_rmse, validation_rmse]
