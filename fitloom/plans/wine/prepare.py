"""Train/test splitting and feature preparation for the wine dataset."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.features import fit_preparation, index_labels
from fitloom.operators.quarantine import filter_incomplete
from fitloom.operators.sampling import split_name
from fitloom.plans.common import save_split
from fitloom.plans.inputs import WINE_FEATURE_SET
from fitloom.session import run_concurrently
from fitloom.sources.tables import read_table
from fitloom.sources.workspace import Workspace

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wine samples that have no missing values, with the grade as ``label``."""
    return WINE_FEATURE_SET.examples(read_table(spark, data_dir, "wines"))


def with_split(
    wines_df: DataFrame, key_col: str, train_share: float, seed: int
) -> DataFrame:
    """Add ``split_name``. For a given seed, a key is assigned to the same split in every job."""
    return wines_df.withColumn(
        "split_name",
        split_name(key_col, {TRAIN: train_share, TEST: 1 - train_share}, seed),
    )


def wine_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the wines into reproducible, disjoint training and test sets.

    Writes both sets with all columns to ``wines`` and reports ``split_sizes``.
    """
    wines_df = with_split(
        read_table(spark, data_dir, "wines"), "sample_id", train_share, seed
    )
    saved_df = save_split(Workspace(spark, out_dir), "wines", wines_df, [TRAIN, TEST])
    return saved_df.select("sample_id", "quality", "split_name")


def wine_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the grades by descending frequency for use as class labels."""
    return index_labels(read_table(spark, data_dir, "wines"), "quality")


def wine_indexed_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit and apply a reusable preprocessing pipeline that indexes grades and assembles feature vectors.

    Saves the fitted ``pyspark.ml`` model as ``preparation`` and writes incomplete rows to ``quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    wines_df = read_table(spark, data_dir, "wines")
    complete_df = wines_df.filter(WINE_FEATURE_SET.is_complete())
    pipeline_model = fit_preparation(complete_df, WINE_FEATURE_SET)
    run_concurrently(
        spark,
        [
            lambda: workspace.save_model("preparation", pipeline_model),
            lambda: workspace.write(
                "quarantine",
                filter_incomplete(wines_df, WINE_FEATURE_SET.is_complete()),
            ),
        ],
    )
    return pipeline_model.transform(complete_df).select(
        "sample_id", "label", vector_to_array("features").alias("features")
    )
