"""Read typed input tables and create small DataFrames from Python values."""

import math
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.files import SharedPath, count_files

_SMALL_TABLE_MAX_FILES = 64
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_MIN_BYTES_PER_SPLIT = 4 * 2**20
_MIN_BYTES_PER_PART = 2**17


def read_table(
    spark: SparkSession, data_dir: str, name: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to ``<name>.csv``. Either may be a directory.

    ``only`` restricts a directory read to a subset of the paths returned by :func:`list_files`.
    """
    table_path = _resolve_table_path(spark, data_dir, name)
    reader, paths = spark.read, [str(table_path)]
    if only and table_path.is_folder():
        reader = reader.option("basePath", paths[0])
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in only]
    return (
        read_csv(spark, paths)
        if str(table_path).endswith(".csv")
        else reader.parquet(*paths)
    )


def list_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of a table's files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        str(_resolve_table_path(spark, data_dir, name))
    )
    return files_df.select("path", "length", "modificationTime")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    separator: str = ",",
    schema: str | None = None,
) -> DataFrame:
    """Read trusted CSV files with a header, failing on the first malformed line.

    If ``schema`` is omitted it is inferred, which costs an extra pass. For input that may be malformed,
    use :func:`fitloom.sources.lines.read_lines` with a line format instead.
    """
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        header=True,
        inferSchema=schema is None,
        mode="FAILFAST",
    )


def get_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return each input file's size in bytes. Files are queried sequentially, so use this only for a few files."""
    return {
        path: SharedPath(df.sparkSession, unquote(path)).size()
        for path in df.inputFiles()
    }


def repartition_for_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row processing.

    Spark assigns each task at least a few megabytes of input, which for highly compressed text can be half a
    million lines while other cores sit idle. Inputs that already have enough parallelism are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if count_files(df) > min(n_cores // 2, _SMALL_TABLE_MAX_FILES):
        return df
    n_bytes = sum(get_file_sizes(df).values())
    n_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_PART)
    return (
        df.repartition(n_partitions, partition_key)
        if n_partitions > 1.5 * math.ceil(n_bytes / _MIN_BYTES_PER_SPLIT)
        else df
    )


def as_table(spark: SparkSession, df_or_path: DataFrame | str) -> DataFrame:
    """Read a Parquet path into a DataFrame, or return an existing DataFrame unchanged."""
    return spark.read.parquet(df_or_path) if isinstance(df_or_path, str) else df_or_path


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    parquet_path, csv_path = (
        SharedPath(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )
    return csv_path if not parquet_path.exists() and csv_path.exists() else parquet_path
