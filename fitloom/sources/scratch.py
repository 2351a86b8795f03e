"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.files import SharedPath

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[SharedPath] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss.

    If none is configured, only local mode falls back to a temporary directory; on a cluster that would lose data.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(table: DataFrame, n_files: int | None = None) -> DataFrame:
    """Write the table to scratch Parquet files and read it back.

    This truncates the lineage in a way that survives executor loss, enables downstream column pruning, and
    gives the optimizer accurate sizes for join planning. The files are deleted when the enclosing
    :func:`scratch_scope` exits or, if there is none, when the application exits.

    Set ``n_files`` for small results of highly parallel stages, where each task would otherwise write a tiny file.
    """
    return _write_scratch_table(
        table.repartition(n_files) if n_files else table, _scope.get()
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Limit the disk usage of a multi-step job by cleaning up intermediate data.

    Within the scope, Spark deletes each query's shuffle files when it completes. Tables materialized in the
    scope are deleted on exit. Yields a function that materializes a result in the parent scope so it is retained.
    """
    parent_scope, scratch_dirs = _scope.get(), []
    token = _scope.set(scratch_dirs)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield lambda table: _write_scratch_table(table, parent_scope)
    finally:
        if previous_cleanup != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove_temporary_folder()


def _write_scratch_table(table: DataFrame, scope: list[SharedPath] | None) -> DataFrame:
    spark = table.sparkSession
    scratch_dir = SharedPath(
        spark, f"{get_shared_folder(spark)}/fitloom-scratch/{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    if scope is not None:
        scope.append(scratch_dir)
    table.write.parquet(str(scratch_dir), mode="append")
    return spark.read.schema(table.schema).parquet(str(scratch_dir))
