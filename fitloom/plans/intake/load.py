"""Ingest text files into typed tables.

Each load parses its lines once and writes the typed rows and the quarantined lines (with file name and raw
text) in a single commit. A rerun publishes a new version, so it never duplicates rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from fitloom.operators.ordering import latest_by_key
from fitloom.operators.quarantine import validate_lines, store_validated
from fitloom.plans.inputs import LINE_FORMATS
from fitloom.sources.lines import read_lines
from fitloom.sources.tables import repartition_for_parallelism
from fitloom.sources.workspace import Workspace

# Subscriber files are classified by file name prefix.
TRAINING_FILES = "train"
FINAL_FILES = "final"
OTHER_FILES = "other"


def load_lines(
    workspace: Workspace, data_dir: str, name: str, usable: Column | None = None
) -> DataFrame:
    """Parse the line table ``name``, write the typed and quarantined rows, and return the valid rows."""
    return store_validated(
        workspace,
        name,
        _read_and_validate_lines(workspace.spark, data_dir, name, usable),
    )


def load_subscriber_lines(
    workspace: Workspace, data_dir: str, usable: Column | None = None
) -> DataFrame:
    """Load ``churn_lines`` like :func:`load_lines`, separating training and final-test files by ``file_set``."""
    prefix_cases = (
        when(col("file_name").startswith(prefix), prefix)
        for prefix in (TRAINING_FILES, FINAL_FILES)
    )
    validated_df = _read_and_validate_lines(
        workspace.spark, data_dir, "churn_lines", usable
    )
    validated_df = validated_df.withColumn(
        "file_set", coalesce(*prefix_cases, lit(OTHER_FILES))
    )
    return store_validated(workspace, "churn_lines", validated_df, "file_set")


def load_gender_lookup(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load ``gender_lines`` and return the latest record for each profile, with its line count as ``n_lines``."""
    lines_df = load_lines(workspace, data_dir, "gender_lines").select(
        "profile_id", "gender", "line_id"
    )
    return latest_by_key(
        lines_df, ["profile_id"], ["line_id"], count("*").alias("n_lines")
    )


def churn_csv_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the comma-separated subscriber files into a typed table, quarantining malformed lines."""
    return load_subscriber_lines(Workspace(spark, out_dir), data_dir).drop("file_set")


def wine_csv_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the semicolon-separated laboratory files into a typed table, quarantining malformed lines."""
    return load_lines(Workspace(spark, out_dir), data_dir, "wine_lines")


def rating_lines_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the rating files into a table of user, profile and rating, quarantining malformed lines."""
    return load_lines(Workspace(spark, out_dir), data_dir, "rating_lines").drop(
        "file_name"
    )


def gender_lookup_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the ``gender_lookup`` table from the gender files, keeping the latest well-formed line per profile."""
    workspace = Workspace(spark, out_dir)
    return workspace.write("gender_lookup", load_gender_lookup(workspace, data_dir))


def flower_lines_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load point files of any dimension into coordinate arrays, dropping headers and each line's last field."""
    points_df = load_lines(Workspace(spark, out_dir), data_dir, "flower_lines")
    return points_df.select("line_id", size("coords").alias("n_dims"), "coords")


def _read_and_validate_lines(
    spark: SparkSession, data_dir: str, name: str, usable: Column | None
) -> DataFrame:
    return validate_lines(
        repartition_for_parallelism(read_lines(spark, data_dir, name), "line_id"),
        LINE_FORMATS[name],
        usable,
    )
