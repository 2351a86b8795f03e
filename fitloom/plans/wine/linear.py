"""Train linear models of wine grade and monitor the production model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, least, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.classifiers import fit_svm
from fitloom.operators.metrics import (
    class_metrics,
    confusion_matrix,
    errors_by_value,
    binary_metrics,
)
from fitloom.operators.regression import (
    COEFFICIENT_SCHEMA,
    LinearModel,
    fit_elastic_net_path,
    fit_elastic_net,
)
from fitloom.plans.common import report_metrics
from fitloom.plans.inputs import WINE_FEATURE_SET
from fitloom.plans.wine.prepare import (
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    read_examples,
    with_split,
)
from fitloom.sources.tables import create_small_table
from fitloom.sources.workspace import Workspace

PENALTY, L1_SHARE, QUICK_ITERATIONS = 0.3, 0.8, 3
LOWEST_GRADE, HIGHEST_GRADE = 0, 10

# The grading model in production.
DEPLOYED_MODEL = LinearModel(
    0.8505, {"alcohol": 0.55, "volatile_acidity": -4.5, "free_sulfur_dioxide": 0.028}
)


def wine_elastic_net_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = PENALTY,
    l1_share: float = L1_SHARE,
) -> DataFrame:
    """Fit an elastic net regression of wine grade to convergence, and return its weights and intercept."""
    steps = fit_elastic_net_path(
        read_examples(spark, data_dir), WINE_FEATURE_SET, [penalty], l1_share
    )
    return (
        steps[0].model.to_table(spark)
        if steps
        else create_small_table(spark, [], COEFFICIENT_SCHEMA)
    )


def wine_penalty_path(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0, 0.01, 0.03, 0.1, 0.3, 1),
    l1_share: float = L1_SHARE,
) -> DataFrame:
    """Compute the elastic net regularization path, with the training error and sparsity at each penalty."""
    rows = []
    for step_no, step in enumerate(
        fit_elastic_net_path(
            read_examples(spark, data_dir), WINE_FEATURE_SET, penalties, l1_share
        ),
        1,
    ):
        weights = list(step.model.weights.values())
        n_nonzero = sum(weight != 0 for weight in weights)
        rows.append(
            (
                step_no,
                step.penalty,
                step.objective,
                step.rmse,
                n_nonzero,
                weights,
                step.model.intercept,
            )
        )
    return create_small_table(
        spark,
        rows,
        "step_no int, penalty double, objective double, rmse double, n_nonzero int, weights array<double>, "
        "intercept double",
    )


def wine_regression_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
    penalty: float = PENALTY,
    l1_share: float = L1_SHARE,
    iterations: int = QUICK_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit an iteration-capped elastic net on the training split, write ``weights`` and score all complete samples."""
    wines_df = with_split(
        read_examples(spark, data_dir), "sample_id", train_share, seed
    )
    model = fit_elastic_net(
        wines_df.filter(col("split_name") == TRAIN),
        WINE_FEATURE_SET,
        penalty,
        l1_share,
        iterations,
    )
    Workspace(spark, out_dir).write("weights", model.to_table(spark).coalesce(1))
    return wines_df.select(
        "sample_id", "quality", "split_name", model.predict().alias("predicted_quality")
    )


def wine_regression_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Compute elastic net test error by grade, showing how the penalty shrinks rare grades toward the mean."""
    scores_df = wine_regression_scores(
        spark, data_dir, out_dir=out_dir, penalty=penalty
    )
    return errors_by_value(
        scores_df.filter(col("split_name") == TEST), "quality", "predicted_quality"
    )


def wine_svm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    high_grade: int = 7,
    train_share: float = TRAIN_FRACTION,
    penalty: float = 0.005,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every complete sample with a linear SVM that classifies high grades versus the rest.

    Fits the model on the training split, writes its ``weights`` and reports ``test_metrics``.
    """
    workspace = Workspace(spark, out_dir)
    wines_df = with_split(
        read_examples(spark, data_dir), "sample_id", train_share, seed
    )
    wines_df = wines_df.withColumn("label", (col("quality") >= high_grade).cast("int"))
    model = fit_svm(
        wines_df.filter(col("split_name") == TRAIN), WINE_FEATURE_SET, penalty
    )
    workspace.write("weights", model.to_table(spark).coalesce(1))

    scores_df = wines_df.select(
        "sample_id", "label", "split_name", model.predict().alias("margin")
    )
    scores_df = scores_df.withColumn("prediction", (col("margin") > 0).cast("int"))
    report_metrics(
        workspace,
        "test_metrics",
        binary_metrics(scores_df.filter(col("split_name") == TEST)).first().asDict(),
    )
    return scores_df


def wine_confusion_matrix(
    spark: SparkSession, data_dir: str, *, model: LinearModel = DEPLOYED_MODEL
) -> DataFrame:
    """Return the dense confusion matrix of actual versus predicted grades for a linear grading model."""
    matrix_df = confusion_matrix(_predict_grades(spark, data_dir, model))
    return matrix_df.withColumnsRenamed(
        {"label": "quality", "prediction": "predicted_quality"}
    )


def wine_class_metrics(
    spark: SparkSession, data_dir: str, *, model: LinearModel = DEPLOYED_MODEL
) -> DataFrame:
    """Report precision and recall per grade, and the micro-averaged F1, for a linear grading model."""
    return class_metrics(_predict_grades(spark, data_dir, model)).withColumnRenamed(
        "label", "grade"
    )


def _predict_grades(
    spark: SparkSession, data_dir: str, model: LinearModel
) -> DataFrame:
    """Return the complete samples with a ``prediction`` column, clipped to the grade range and rounded down."""
    clipped_prediction = least(
        greatest(model.predict(), lit(LOWEST_GRADE)), lit(HIGHEST_GRADE)
    )
    return read_examples(spark, data_dir).withColumn(
        "prediction", floor(clipped_prediction).cast("int")
    )
