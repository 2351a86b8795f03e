"""Linear regression with an elastic-net penalty on standardized weights."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.names import quoted
from fitloom.functions.numeric import double_sql
from fitloom.operators.correlation import means_and_covariances
from fitloom.operators.features import FeatureSet
from fitloom.sources.tables import create_small_table

log = logging.getLogger(__name__)

COEFFICIENT_SCHEMA = "term string, coefficient double"

_MAX_SWEEPS = 10_000
_OPTIMALITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per column, on the original feature scale."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the prediction expression. Columns with zero weight are not read."""
        terms = [
            f"{double_sql(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
            if weight
        ]
        return expr(" + ".join([double_sql(self.intercept), *terms]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark,
            [*self.weights.items(), ("intercept", self.intercept)],
            COEFFICIENT_SCHEMA,
        )


@dataclass(frozen=True)
class PathStep:
    """The optimal model for one penalty on the regularization path, with its ``objective`` and training ``rmse``."""

    penalty: float
    model: LinearModel
    objective: float
    rmse: float


def fit_elastic_net(
    examples: DataFrame,
    feature_set: FeatureSet,
    penalty: float,
    l1_share: float,
    iterations: int,
) -> LinearModel:
    """Regress ``label`` on the features with Spark ML, stopping after ``iterations`` even if not converged."""
    if examples.isEmpty():
        log.warning("There are no complete rows to learn %s from", feature_set.label)
        return LinearModel(0.0, dict.fromkeys(feature_set.features, 0.0))
    estimator = LinearRegression(
        maxIter=iterations, regParam=penalty, elasticNetParam=l1_share
    )
    model = estimator.fit(feature_set.training_table(examples))
    return LinearModel(
        model.intercept,
        dict(zip(feature_set.features, model.coefficients.toArray().tolist())),
    )


def fit_elastic_net_path(
    examples: DataFrame,
    feature_set: FeatureSet,
    penalties: Sequence[float],
    l1_share: float,
) -> list[PathStep]:
    """Minimize the :func:`fit_elastic_net` objective exactly for each penalty. Return an empty list for empty input.

    With ``b`` a weight times its feature's standard deviation and ``s`` that of the label, the objective is
    ``mse / 2 + penalty * (l1_share * sum(|b|) + (1 - l1_share) * sum(b**2) / (2 * s))``. Means and covariances
    are sufficient statistics for it, so a single pass over the data covers any number of penalties.
    """
    moments = means_and_covariances(examples, [*feature_set.features, "label"])
    if moments is None:
        return []
    means, covariances = moments
    stddevs = np.sqrt(covariances.diagonal())
    scales = np.divide(
        1.0, stddevs[:-1], out=np.zeros(len(means) - 1), where=stddevs[:-1] > 0
    )
    gram = covariances[:-1, :-1] * np.outer(scales, scales)
    cross_cov = covariances[:-1, -1] * scales

    steps = []
    for penalty in penalties:
        l1_reg = penalty * l1_share
        l2_reg = penalty * (1 - l1_share) / stddevs[-1] if stddevs[-1] else 0.0
        b = _minimize(gram + l2_reg * np.eye(len(cross_cov)), cross_cov, l1_reg)
        mse = max(covariances[-1, -1] - 2 * b @ cross_cov + b @ gram @ b, 0.0)
        objective = mse / 2 + l1_reg * np.abs(b).sum() + l2_reg / 2 * b @ b
        weights = b * scales + 0.0
        model = LinearModel(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(feature_set.features, weights.tolist())),
        )
        steps.append(
            PathStep(float(penalty), model, float(objective), float(np.sqrt(mse)))
        )
    return steps


def _minimize(gram: np.ndarray, cross_cov: np.ndarray, l1_reg: float) -> np.ndarray:
    """Return the ``b`` that minimizes ``b @ gram @ b / 2 - b @ cross_cov + l1_reg * sum(|b|)``.

    Coordinate descent identifies the active set (the nonzero weights) and its signs. Given those, the minimizer
    solves a linear system, which avoids slow convergence when features are nearly collinear.
    """
    b = np.zeros(len(cross_cov))
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(gram.diagonal()):
            residual_cov = cross_cov[j] - gram[j] @ b + gram[j, j] * b[j]
            b[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1_reg, 0.0)
                / gram[j, j]
            )
        active, refined = b != 0, np.zeros(len(cross_cov))
        refined[active] = np.linalg.lstsq(
            gram[np.ix_(active, active)],
            cross_cov[active] - l1_reg * np.sign(b[active]),
        )[0]
        for candidate in (refined, b):
            neg_grad = cross_cov - gram @ candidate
            kkt_error = np.where(
                candidate != 0,
                np.abs(neg_grad - l1_reg * np.sign(candidate)),
                np.abs(neg_grad) - l1_reg,
            )
            if kkt_error.max() <= _OPTIMALITY_TOLERANCE * (
                np.abs(cross_cov).max() + np.abs(candidate).max()
            ):
                return candidate
    raise ArithmeticError(
        f"The elastic net has not converged after {_MAX_SWEEPS} sweeps"
    )
