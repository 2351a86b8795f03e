"""Incremental batch upserts into persisted tables with one row per key."""

import hashlib
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from fitloom.operators.ordering import latest_by_key
from fitloom.operators.quarantine import filter_incomplete
from fitloom.session import run_concurrently
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.tables import list_files, read_table, create_small_table
from fitloom.sources.workspace import Workspace

_FILE_SCHEMA = "path string, length bigint, modified bigint"


def open_latest_table(
    workspace: Workspace, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> BatchTable:
    """Open a table that keeps the latest row per key, replacing it only when ``order_by`` is greater.

    The result is therefore independent of batch boundaries, arrival order and duplicates.
    """
    return BatchTable(workspace, name, lambda df: latest_by_key(df, keys, order_by))


def open_totals_table(
    workspace: Workspace, name: str, key: str, **measures: str
) -> BatchTable:
    """Open a table of aggregates per key. ``measures`` maps each column to sum, min, max or bit_or."""
    agg_exprs = [
        expr(f"{aggregate}({column}) AS {column}")
        for column, aggregate in measures.items()
    ]
    return BatchTable(workspace, name, lambda df: df.groupBy(key).agg(*agg_exprs))


def merge_log(
    workspace: Workspace,
    data_dir: str,
    name: str,
    target: BatchTable,
    *,
    columns: Sequence[str],
    sequence: str,
    usable: Column,
    n_batches: int,
) -> DataFrame:
    """Merge new or modified log files into the target table and return its contents.

    Rows matching ``usable`` are split into evenly sized batches at quantiles of ``sequence``. The boundaries are
    checkpointed as ``delivery``, so an interrupted run resumes from its first unfinished batch. Other rows go to
    ``quarantine``, deduplicated on ``sequence``. Finally, the files are recorded in ``merged_files`` so later runs
    skip them. The initial load is compacted into one plain Parquet directory; incremental loads append parts
    without rewriting it.
    """
    spark = workspace.spark
    merged_files = BatchTable(workspace, "merged_files", combine=lambda df: df)
    files = list_files(spark, data_dir, name).selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )
    if load_id := merged_files.next_batch_id():
        files = files.join(merged_files.read(), files.columns, "left_anti")
    new_files = sorted(map(tuple, files.collect()))
    if load_id and not new_files:
        return target.read()

    log_df = read_table(
        spark, data_dir, name, only=[path for path, *_ in new_files]
    ).select(*columns)

    def quarantine_invalid_rows() -> None:
        quarantine = BatchTable(workspace, "quarantine", combine=lambda df: df)
        invalid_df = filter_incomplete(log_df, usable).dropDuplicates([sequence])
        if batch_id := quarantine.next_batch_id():
            invalid_df = invalid_df.join(
                quarantine.read(), sequence, "left_anti"
            ).select(*invalid_df.columns)
        quarantine.add(batch_id, invalid_df)

    def plan_batches() -> list:
        quantiles = [i / n_batches for i in range(1, n_batches + 1)]
        boundaries = (
            log_df.filter(usable).agg(percentile_approx(sequence, quantiles)).first()[0]
            or [0] * n_batches
        )
        return [target.next_batch_id(), boundaries[:-1]]

    def merge_batches() -> None:
        digest = hashlib.sha256(repr(new_files).encode()).hexdigest()
        first_batch_id, boundaries = workspace.resume(
            "delivery", [digest, n_batches], plan_batches
        )
        for batch_id, (lower_bound, upper_bound) in enumerate(
            pairwise([None, *boundaries, None]), first_batch_id
        ):
            batch_df = log_df.filter(usable)
            if lower_bound is not None:
                batch_df = batch_df.filter(col(sequence) > lower_bound)
            if upper_bound is not None:
                batch_df = batch_df.filter(col(sequence) <= upper_bound)
            target.add(batch_id, batch_df, compact=load_id == 0 and upper_bound is None)

    run_concurrently(spark, [merge_batches, quarantine_invalid_rows])
    merged_files.add(load_id, create_small_table(spark, new_files, _FILE_SCHEMA))
    return target.read()
