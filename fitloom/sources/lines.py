"""Read text files as line tables, with one row per line: ``line_id``, ``file_name`` and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    xxhash64,
)

from fitloom.operators.ordering import running_totals
from fitloom.operators.skew import join_lookups
from fitloom.sources.files import SharedPath
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import read_table

_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the text files in the directory ``<data_dir>/<name>``, falling back to the line table of that name."""
    input_dir = SharedPath(spark, f"{data_dir}/{name}")
    if input_dir.is_folder():
        return read_text_files(spark, str(input_dir))
    return read_table(spark, data_dir, name).select("line_id", "file_name", "line_text")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a line table. ``line_id`` starts at 1 and runs across the files in path order."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to each row of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
    )


def number_lines(text_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign sequential line IDs to the output of :func:`with_file_metadata` in read order, from ``after + 1``.

    A line's ID is its position within its input split plus the line count of all earlier splits, so large files
    are numbered in parallel and the IDs do not depend on split boundaries. A first pass counts the lines per
    split. Only those counts are materialized, so the files must not change until the result has been read.
    """
    spark = text_df.sparkSession
    # Splits would otherwise depend on the core count, which changes as executors are added or removed.
    if spark.conf.get(_MIN_PARTITIONS, None) is None:
        spark.conf.set(_MIN_PARTITIONS, spark.sparkContext.defaultParallelism)

    split_cols = ["file_path", "file_block_start", "file_block_length"]
    indexed_df = text_df.withColumns(
        {
            "split": xxhash64(*split_cols, spark_partition_id()),
            "place": monotonically_increasing_id(),
        }
    )
    counts_df = indexed_df.groupBy(*split_cols, "split").agg(
        count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    totals_df = running_totals(
        materialize(counts_df), order_by=split_cols, amounts=["n_lines"]
    )
    offsets_df = materialize(
        totals_df.selectExpr(
            "split", f"running_n_lines - last_place + {after} AS offset"
        )
    )
    offset = coalesce(
        "offset",
        raise_error("The text files were split differently when they were counted"),
    )
    joined_df = join_lookups(indexed_df, "place", {"split": offsets_df}, "left")
    return joined_df.select(
        (col("place") + offset).alias("line_id"), "file_name", "line_text"
    )


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` per file and a surrogate ``row_key`` for sampling rows that have no key column.

    The key hashes only the file name and row number, so it is independent of other files and of the global
    line numbering, and duplicate rows get distinct keys.
    """
    numbered_df = running_totals(
        df.withColumn("row", lit(1)), ["line_id"], ["row"], within=["file_name"]
    )
    row_no = col("running_row")
    return numbered_df.select(
        *df.columns,
        row_no.alias("row_no"),
        xxhash64("file_name", row_no).alias("row_key"),
    )
