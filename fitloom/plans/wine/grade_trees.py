"""Decision trees that predict a wine's grade from its measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.features import class_sizes, validate_labels
from fitloom.operators.metrics import confusion_matrix
from fitloom.operators.sampling import is_held_out
from fitloom.operators.trees import fit_tree, save_tree
from fitloom.plans.inputs import WINE_FEATURE_SET
from fitloom.plans.wine.prepare import TRAIN, TRAIN_FRACTION, read_examples, with_split
from fitloom.sources.workspace import Workspace

TREE_DEPTH = 3
LOW, MIDDLE, HIGH = GRADE_BANDS = (0, 1, 2)


def wine_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_depth: int = TREE_DEPTH,
) -> DataFrame:
    """Train a decision tree and export its rules, with predictions as grades rather than class indexes.

    Writes the node table, the rules as text and the tree's shape under ``tree``.
    """
    nodes_df = save_tree(
        Workspace(spark, out_dir),
        "tree",
        fit_tree(read_examples(spark, data_dir), WINE_FEATURE_SET, max_depth),
    )
    return nodes_df.filter("n_rows > 0").selectExpr(
        "node_id",
        "node_depth",
        "feature",
        "threshold",
        "n_rows",
        "prediction AS predicted_quality",
        "n_correct",
    )


def wine_tree_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    max_depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a decision tree on the training split and predict the grade of every complete sample."""
    wines_df = with_split(
        read_examples(spark, data_dir), "sample_id", train_share, seed
    )
    tree = fit_tree(
        wines_df.filter(col("split_name") == TRAIN),
        WINE_FEATURE_SET,
        max_depth,
        seed=seed,
    )
    return wines_df.select(
        "sample_id", "quality", "split_name", tree.predict().alias("predicted_quality")
    )


def wine_three_class_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    middle_grade: int = 6,
    holdout: float = 0.2,
    max_depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a tree to classify grades as low (0), middle (1) or high (2), and return its holdout confusion matrix."""
    grade = col("quality")
    grade_band = (
        when(grade < middle_grade, LOW)
        .when(grade == middle_grade, MIDDLE)
        .otherwise(HIGH)
    )
    wines_df = read_examples(spark, data_dir).withColumn("label", grade_band)
    class_counts = class_sizes(wines_df, "label")
    validate_labels(class_counts, GRADE_BANDS)

    is_test = is_held_out("sample_id", holdout, seed)
    tree = fit_tree(
        wines_df.filter(~is_test),
        WINE_FEATURE_SET,
        max_depth,
        classes=GRADE_BANDS,
        seed=seed,
    )
    matrix_df = confusion_matrix(
        wines_df.filter(is_test).withColumn("prediction", tree.predict()), GRADE_BANDS
    )
    n_label_rows = lit([class_counts.get(label, 0) for label in GRADE_BANDS])[
        col("label")
    ].cast("bigint")
    return matrix_df.select(
        "label",
        "prediction",
        n_label_rows.alias("n_label_rows"),
        col("n_rows").alias("n_test"),
    )
