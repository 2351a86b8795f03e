"""Spark ML binary classifiers: random forests and linear support vector machines."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    LinearSVC,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.features import FeatureSet
from fitloom.operators.regression import LinearModel

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_forest(
    train_df: DataFrame,
    feature_set: FeatureSet,
    n_trees: int,
    max_depth: int,
    seed: int = DEFAULT_SEED,
) -> RandomForestClassificationModel:
    """Fit a random forest (Gini impurity, 32 bins, bootstrap sampling). Requires non-empty data with 0/1 labels."""
    estimator = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, impurity="gini", maxBins=32, seed=seed
    )
    return estimator.fit(
        feature_set.training_table(train_df).withMetadata(
            "label", _BINARY_LABEL_METADATA
        )
    )


def score_forest(
    model: RandomForestClassificationModel,
    df: DataFrame,
    feature_set: FeatureSet,
    keep: Sequence[str],
) -> DataFrame:
    """Score encoded rows with valid features.

    Returns the ``keep`` columns, ``label`` and ``probability``, the probability of label 1 averaged over all trees.
    """
    scored_df = model.transform(feature_set.training_table(df, keep))
    return scored_df.select(
        *keep, "label", vector_to_array("probability")[1].alias("probability")
    )


def fit_svm(
    train_df: DataFrame, feature_set: FeatureSet, penalty: float, iterations: int = 100
) -> LinearModel:
    """Fit a linear SVM that minimizes mean hinge loss plus ``penalty`` times the squared standardized weights.

    A positive margin predicts label 1. Empty input returns an all-zero model.
    """
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(feature_set.features, 0.0))
    estimator = LinearSVC(regParam=2 * penalty, maxIter=iterations, tol=1e-4)
    model = estimator.fit(
        feature_set.training_table(train_df).withMetadata(
            "label", _BINARY_LABEL_METADATA
        )
    )
    return LinearModel(
        model.intercept,
        dict(zip(feature_set.features, model.coefficients.toArray().tolist())),
    )
