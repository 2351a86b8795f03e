"""Helpers for reading inputs as streams and running streaming queries over all available data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from fitloom.sources.files import SharedPath, count_files
from fitloom.sources.lines import number_lines, with_file_metadata
from fitloom.sources.tables import get_file_sizes, read_table
from fitloom.sources.workspace import Workspace

MIN_BATCHES = 3

BatchHandler = Callable[[DataFrame, int], None]

_MIN_ROWS_PER_FILE = 20_000
_MAX_FILES_PER_BATCH = 10_000
_LINE_IDS_PER_BATCH = 2**42


def read_table_stream(
    workspace: Workspace, data_dir: str, name: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Read a table as a streaming DataFrame.

    A Parquet directory is streamed in place regardless of its file count, and later runs pick up new files.
    Existing files are split over at least ``min_batches`` batches, or read one per batch if there are too few.
    A single-file table cannot grow; it is replayed from a multi-file copy stored in the workspace.
    """
    spark = workspace.spark
    df = read_table(spark, data_dir, name)
    folder = SharedPath(spark, f"{data_dir}/{name}.parquet")
    if workspace.has(_replay_name(name)) or not folder.is_folder():
        folder = _write_replay_files(workspace, name, df, min_batches)
        df = workspace.read(_replay_name(name))
    return (
        _build_rate_limited_reader(df, min_batches)
        .schema(df.schema)
        .parquet(str(folder))
    )


def process_line_stream(
    workspace: Workspace,
    data_dir: str,
    name: str,
    min_batches: int,
    handler: BatchHandler,
) -> None:
    """Call ``handler`` on each micro-batch of a line table, or of the text files in the directory ``name``.

    Text file lines are numbered on arrival, so ``line_id`` always increases from one batch to the next.
    """
    folder = SharedPath(workspace.spark, f"{data_dir}/{name}")
    if not folder.is_folder():
        for_each_batch(
            workspace,
            read_table_stream(workspace, data_dir, name, min_batches),
            handler,
        )
        return

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(number_lines(batch_df, after=batch_id * _LINE_IDS_PER_BATCH), batch_id)

    text_stream = _build_rate_limited_reader(
        workspace.spark.read.text(str(folder)), min_batches
    ).text(str(folder))
    for_each_batch(workspace, with_file_metadata(text_stream), process_batch)


def for_each_batch(
    workspace: Workspace, stream: DataFrame, handler: BatchHandler
) -> None:
    """Call ``handler`` on each micro-batch. An interrupted batch is replayed with the same rows and batch ID."""
    run_available_now(workspace, stream.writeStream.foreachBatch(handler))


def run_available_now(workspace: Workspace, writer: DataStreamWriter) -> None:
    """Process all data available since the workspace's checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", str(workspace.root / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_rate_limited_reader(df: DataFrame, min_batches: int) -> DataStreamReader:
    n_files = count_files(df)
    files_per_batch = math.ceil(n_files / min_batches)
    if files_per_batch * (min_batches - 1) >= n_files:
        files_per_batch -= 1
    return df.sparkSession.readStream.option(
        "maxFilesPerTrigger", min(max(files_per_batch, 1), _MAX_FILES_PER_BATCH)
    )


def _replay_name(name: str) -> str:
    return f"replay/{name}"


def _write_replay_files(
    workspace: Workspace, name: str, df: DataFrame, min_batches: int
) -> SharedPath:
    """Copy the table once, without a shuffle, into enough files to keep the cluster busy in every batch."""
    source_sizes = get_file_sizes(df)
    if not workspace.has(_replay_name(name)):
        rows_per_batch = df.count() / min_batches
        parallelism = workspace.spark.sparkContext.defaultParallelism
        files_per_batch = min(parallelism, max(1, rows_per_batch // _MIN_ROWS_PER_FILE))
        rows_per_file = max(1, math.ceil(rows_per_batch / files_per_batch))
        workspace.write(
            _replay_name(name), df, max_rows_per_file=rows_per_file, source=source_sizes
        )
    replay = workspace.latest(_replay_name(name))
    if replay.manifest["source"] != source_sizes:
        raise ValueError(
            f"{name} has changed since its replay into {workspace.root} began; use a new out_dir"
        )
    return replay.folder
